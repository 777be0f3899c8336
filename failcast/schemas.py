"""Declared table schemas and the fixed names of the training definition."""

from __future__ import annotations

from pyspark.sql import types as T

# The six sensor columns of the readings table, in table order.
SENSORS = ["temp_c", "pressure_kpa", "vib_x", "vib_y", "vib_z", "freq_hz"]

# The seven model inputs, in the order of the model's coefficient vector.
MODEL_INPUTS = [
    "Sum_of_variables",
    "Sum_of_variables_MA",
    "N_equip_feats_abv_85_pct",
    "Max_value_among_feat",
    "Sum_of_variables_std",
    "Diff_Median_Sum_of_variables_Preset",
    "Diff_Median_Sum_of_variables",
]

# Model inputs whose missing warm-up values are filled with -1 before fitting or scoring.
WARMUP_INPUTS = ["Sum_of_variables_MA", "Sum_of_variables_std"]

LABEL = "Verge_of_failing"

# The header row every usable equipment workbook starts with.
WORKBOOK_HEADER = ["Cycle", "Preset_1", "Preset_2", "Temp_C", "Pressure_kPa", "Vib_X",
                   "Vib_Y", "Vib_Z", "Freq_Hz", "RPM", "Fail", "Note"]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "string": T.StringType(), "binary": T.BinaryType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


READINGS = _schema(
    "reading_id bigint, unit_id bigint, cycle bigint, read_at timestamp, preset_1 int, "
    "preset_2 int, temp_c double, pressure_kpa double, vib_x double, vib_y double, "
    "vib_z double, freq_hz double, rpm int, fail boolean, note string, source_file string, "
    "sheet_row int, ingested_at timestamp")

UNITS = _schema(
    "unit_id bigint, site_code string, equipment_model string, serial_no string, "
    "commissioned_at timestamp, retired_at timestamp")

REPAIRS = _schema(
    "repair_id bigint, unit_id bigint, started_at timestamp, ended_at timestamp, kind string")

PRESETS = _schema(
    "regime_id int, preset_1 int, preset_2 int, regime_name string, max_load_pct int")

WORKBOOKS = _schema("path string, modified_at timestamp, length bigint, content binary")

SCORED_READINGS = _schema(
    "score_id bigint, model_id bigint, unit_id bigint, scored_at timestamp, target int, "
    "prob_pos double")

MODEL_TERMS = _schema(
    "model_id bigint, kind string, name string, position int, center double, scale double, "
    "weight double, threshold double")

MODEL_MEDIANS = _schema("model_id bigint, preset_1 int, preset_2 int, median_total double")

EVENTS = _schema(
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string")

TABLES: dict[str, T.StructType] = {
    "readings": READINGS,
    "units": UNITS,
    "repairs": REPAIRS,
    "presets": PRESETS,
    "workbooks": WORKBOOKS,
    "scored_readings": SCORED_READINGS,
    "model_terms": MODEL_TERMS,
    "model_medians": MODEL_MEDIANS,
    "events": EVENTS,
}

# Rows parsed from one workbook sheet, keyed by file path and data-row number.
INGESTED = _schema(
    "path string, unit_id bigint, row_number int, cycle bigint, preset_1 int, preset_2 int, "
    "temp_c double, pressure_kpa double, vib_x double, vib_y double, vib_z double, "
    "freq_hz double, rpm int, fail boolean, note string")

QUARANTINE = _schema("path string, length bigint, reason string")
