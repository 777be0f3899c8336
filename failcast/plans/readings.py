"""Queries over the readings table: curation, features and history reports.

Each function takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame, apart from the
small statistics (thresholds, medians) that are computed eagerly because
everything downstream needs them as constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import cleaning, features, history
from failcast.operators.features import TOTAL
from failcast.operators.quantiles import approx_quantile, exact_quantile
from failcast.operators.series import DEFAULT_WIDTH
from failcast.sources.tables import materialise, read_table

SERIES = (["unit_id"], "cycle")


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings as loaded, repeated loads and re-measurements included."""
    return read_table(spark, data_dir, "readings")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per unit and cycle, NaN sensors read as NULL."""
    return cleaning.clean_readings(raw_readings(spark, data_dir))


def curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings written once to the shared scratch folder.

    Jobs that read the clean rows several times (statistics, window edges, the
    main pass) read the columns they need from this copy instead of repeating the
    de-duplication shuffle.
    """
    return materialise(clean_readings(spark, data_dir), "curated-readings")


def recode_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure flag of each clean reading as 1, 0 or NULL."""
    return cleaning.recode_failure(clean_readings(spark, data_dir))


def sensor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floating-point columns of the readings schema, with their 1-based positions."""
    fields = raw_readings(spark, data_dir).schema.fields
    rows = [(f.name, i + 1) for i, f in enumerate(fields)
            if f.dataType.typeName() in ("double", "float")]
    return spark.createDataFrame(rows, "column_name string, position int")


def flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the feature table whose name contains ``FLAG`` (case-sensitive).

    Only the feature table's schema is needed, so its statistics are given as
    placeholders and no Spark job runs.
    """
    empty = spark.createDataFrame([], "preset_1 int, preset_2 int, median double")
    plan = features.build_features(clean_readings(spark, data_dir), *SERIES,
                                   thresholds={s: None for s in schemas.SENSORS},
                                   median=0.0, medians=empty)
    cols = plan.select(*FEATURE_TABLE_COLUMNS).columns
    rows = [(c, i + 1) for i, c in enumerate(cols) if "FLAG" in c]
    return spark.createDataFrame(rows, "column_name string, position int")


def _row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_row_features(clean_readings(spark, data_dir))


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the present sensor values of each clean reading (0 when none)."""
    return _row_features(spark, data_dir).select("reading_id", TOTAL)


def row_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest present sensor value of each clean reading."""
    return _row_features(spark, data_dir).select("reading_id", "Max_value_among_feat")


def row_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of the present sensor values of each clean reading."""
    return _row_features(spark, data_dir).select("reading_id", "Std_equip_features")


def verge_label(spark: SparkSession, data_dir: str, *,
                width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Look-ahead label: 1 when the unit fails now or at its next reading."""
    out = features.with_verge_label(clean_readings(spark, data_dir), *SERIES, width=width)
    return out.select("reading_id", "unit_id", "cycle", "next_fail", schemas.LABEL)


def _rolling(spark: SparkSession, data_dir: str, width: int | None) -> DataFrame:
    rows = _row_features(spark, data_dir).select("reading_id", "unit_id", "cycle", TOTAL)
    return features.with_series_features(rows, *SERIES, width=width, label=False)


def first_difference(spark: SparkSession, data_dir: str, *,
                     width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Change of the sensor total from the unit's previous reading."""
    return _rolling(spark, data_dir, width).select("reading_id", "unit_id", "cycle",
                                                   "Diff_Sum_of_variables")


def rolling_diff_sum(spark: SparkSession, data_dir: str, *,
                     width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Sum of the last four first differences within each unit (at least two)."""
    return _rolling(spark, data_dir, width).select("reading_id", "unit_id", "cycle",
                                                   "Diff_acum_Sum_of_variables")


def rolling_mean(spark: SparkSession, data_dir: str, *,
                 width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Trailing four-reading mean of the sensor total within each unit."""
    return _rolling(spark, data_dir, width).select("reading_id", "unit_id", "cycle",
                                                   "Sum_of_variables_MA")


def rolling_std(spark: SparkSession, data_dir: str, *,
                width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Trailing three-reading sample deviation of the sensor total within each unit."""
    return _rolling(spark, data_dir, width).select("reading_id", "unit_id", "cycle",
                                                   "Sum_of_variables_std")


def global_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the sensor total over all readings and each reading's distance from it."""
    rows = _row_features(spark, data_dir).select("reading_id", TOTAL)
    med = features.global_median(rows)
    return features.with_median_deviation(rows, med)


def regime_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the sensor total per regime and each reading's distance from it."""
    rows = _row_features(spark, data_dir).select("reading_id", "preset_1", "preset_2", TOTAL)
    meds = features.regime_medians(rows)
    return features.with_regime_deviation(rows, meds).select(
        "reading_id", "preset_1", "preset_2", TOTAL, "Median_Sum_of_variables_Preset",
        "Diff_Median_Sum_of_variables_Preset")


def sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 85th percentile of each sensor: the flag thresholds of training."""
    return features.sensor_thresholds(clean_readings(spark, data_dir))


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, which sensors are at or above their threshold, and how many."""
    clean = clean_readings(spark, data_dir)
    th = features.thresholds_by_sensor(features.sensor_thresholds(clean))
    flagged = features.with_flags(clean.select("reading_id", *schemas.SENSORS), th)
    return flagged.select("reading_id", *[f"FLAG_{s}" for s in schemas.SENSORS],
                          "N_equip_feats_abv_85_pct")


FEATURE_TABLE_COLUMNS = ["reading_id", "unit_id", "cycle", "preset_1", "preset_2", "fail",
                         *features.FEATURE_COLUMNS,
                         *[f"FLAG_{s}" for s in schemas.SENSORS], "N_equip_feats_abv_85_pct"]


def feature_table(spark: SparkSession, data_dir: str, *,
                  width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Label and every derived feature of each clean reading."""
    clean = curated_readings(spark, data_dir)
    return features.build_features(clean, *SERIES, width=width).select(*FEATURE_TABLE_COLUMNS)


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, the seven filled model inputs, and whether the row can be used for training."""
    return features.model_input_matrix(feature_table(spark, data_dir))


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows training can use, and rows it leaves out by reason."""
    return features.training_row_counts(model_input_matrix(spark, data_dir))


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, range, mean and exact 85th percentile of each sensor."""
    clean = clean_readings(spark, data_dir)
    long = clean.select(*schemas.SENSORS).unpivot([], schemas.SENSORS, "sensor", "value")
    basic = long.groupBy("sensor").agg(
        F.count("value").alias("n_present"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))
    p85 = exact_quantile(long, ["sensor"], "value", 0.85, out="p85").select("sensor", "p85")
    return basic.join(p85, "sensor", "left").select(
        "sensor", "n_present", "n_missing", "min_value", "max_value", "mean_value", "p85")


def cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cycle numbers between consecutive clean readings of each unit."""
    return history.cycle_gaps(clean_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings loaded after a later-cycle reading of the same unit."""
    return history.late_readings(clean_readings(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive failing readings per unit."""
    return history.failure_episodes(curated_readings(spark, data_dir))


def unit_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: readings, failures, unknown states, episodes, first and last cycle."""
    return history.unit_failure_summary(curated_readings(spark, data_dir))


def features_by_distance_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features of non-failing readings by readings left until the next failure."""
    return features.rows_to_next_failure(feature_table(spark, data_dir), *SERIES)


def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operating regime, known or not: readings, failures and exact median total."""
    rows = _row_features(spark, data_dir).select("preset_1", "preset_2", "fail", TOTAL)
    return history.regime_profile(rows, read_table(spark, data_dir, "presets"))


def site_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure share of readings per normalised site code."""
    return history.site_failure_rates(clean_readings(spark, data_dir),
                                      read_table(spark, data_dir, "units"))


def unregistered_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that send readings but are missing from the unit register."""
    return history.unregistered_units(clean_readings(spark, data_dir),
                                      read_table(spark, data_dir, "units"))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per source workbook."""
    raw = raw_readings(spark, data_dir)
    return cleaning.quality_report(raw, cleaning.clean_readings(raw),
                                   read_table(spark, data_dir, "presets"))


# --- approximate statistics for very large inputs --------------------------------------

def approx_sensor_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 85th percentile of each sensor, rank error at most 1e-4 of the count."""
    clean = clean_readings(spark, data_dir)
    long = clean.select(*schemas.SENSORS).unpivot([], schemas.SENSORS, "sensor", "value")
    present = approx_quantile(long, ["sensor"], "value", 0.85, out="threshold")
    # Sensors with no present value still get a row.
    names = spark.createDataFrame([(s,) for s in schemas.SENSORS], "sensor string")
    return names.join(present, "sensor", "left").select(
        "sensor", F.coalesce("n", F.lit(0)).cast("long").alias("n_present"), "threshold")


def approx_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median of the sensor total over all readings."""
    rows = _row_features(spark, data_dir).select(TOTAL)
    return approx_quantile(rows, [], TOTAL, 0.5, out="median_total")


def approx_regime_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median of the sensor total per regime."""
    rows = (_row_features(spark, data_dir).select("preset_1", "preset_2", TOTAL)
            .where(F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull()))
    return approx_quantile(rows, ["preset_1", "preset_2"], TOTAL, 0.5, out="median_total")
