"""The training definition's label and features, as DataFrame operators.

Every function takes a table of readings (one row per reading, sensors with
NaN already read as NULL) and returns it with derived columns.  Series
operators take the series key columns and an integral order column, so the
same code serves per-unit series (``["unit_id"], "cycle"``), one global series
(``[], "seq"``) and per-file series (``["path"], "row_number"``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import schemas
from failcast.functions.columns import (fail_code, present_count, row_max, row_std_pop, row_sum,
                                        true_count)
from failcast.operators.joins import join_small
from failcast.operators.quantiles import exact_quantile
from failcast.operators.series import DEFAULT_WIDTH, with_series_columns

TOTAL = "Sum_of_variables"


# --- row-wise -------------------------------------------------------------------------

def with_row_features(df: DataFrame, sensors: Sequence[str] = schemas.SENSORS) -> DataFrame:
    """Add ``Sum_of_variables``, ``Max_value_among_feat`` and ``Std_equip_features``.

    The count and mean of the present values are projected first and then
    referenced, so the deviation does not repeat the whole sum inside each
    squared term (smaller generated code).
    """
    first = df.select("*", row_sum(sensors).alias(TOTAL), present_count(sensors).alias("_npres"),
                      row_max(sensors).alias("Max_value_among_feat"))
    mean = first.select("*", F.try_divide(F.col(TOTAL), F.col("_npres").cast("double")).alias("_mean"))
    return mean.select(*df.columns, TOTAL, "Max_value_among_feat",
                       row_std_pop(sensors, n=F.col("_npres"), mean=F.col("_mean"))
                       .alias("Std_equip_features"))


# --- ordered windows ------------------------------------------------------------------

def _next_fail(w):
    return F.lead(fail_code("fail"), 1).over(w)


def _diff(w):
    return F.col(TOTAL) - F.lag(TOTAL, 1).over(w)


def _guarded(agg, col, w, rows):
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(col).over(frame) >= 2, agg(col).over(frame))


def with_verge_label(df: DataFrame, keys: Sequence[str], order_col: str, *,
                     width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Add ``next_fail`` (next row's fail as 0/1) and ``Verge_of_failing``.

    The label is 1 when the row itself is failing, else the next row's code:
    NULL on a non-failing last row or when the next fail is unknown.
    """
    out = with_series_columns(df, keys, order_col, before=0, after=1, carry=["fail"],
                              stages=[{"next_fail": _next_fail}], width=width)
    return out.withColumn(schemas.LABEL,
                          F.when(F.col("fail"), F.lit(1)).otherwise(F.col("next_fail")))


def with_series_features(df: DataFrame, keys: Sequence[str], order_col: str, *,
                         width: int | None = DEFAULT_WIDTH, label: bool = True,
                         ahead: Sequence[str] = ()) -> DataFrame:
    """Add the label (optional) and the four rolling features of the sensor total.

    * ``Diff_Sum_of_variables``: total minus the previous row's total;
    * ``Diff_acum_Sum_of_variables``: sum of the last 4 differences, needing 2;
    * ``Sum_of_variables_MA``: mean of the last 4 totals, needing 2;
    * ``Sum_of_variables_std``: sample deviation of the last 3 totals, needing 2.

    For each column of ``ahead``, ``next_<column>`` is its value on the next row.
    One shuffle and sort serve every window; the deepest frame reaches 4 rows back.
    """
    first = {"Diff_Sum_of_variables": _diff,
             "Sum_of_variables_MA": lambda w: _guarded(F.avg, TOTAL, w, 4),
             "Sum_of_variables_std": lambda w: _guarded(F.stddev_samp, TOTAL, w, 3)}
    carry = [TOTAL]
    if label:
        first["next_fail"] = _next_fail
        carry.append("fail")
    for c in ahead:
        first[f"next_{c}"] = lambda w, c=c: F.lead(c, 1).over(w)
        carry.append(c)
    second = {"Diff_acum_Sum_of_variables":
              lambda w: _guarded(F.sum, "Diff_Sum_of_variables", w, 4)}
    out = with_series_columns(df, keys, order_col, before=4, after=1 if label or ahead else 0,
                              carry=carry, stages=[first, second], width=width)
    if label:
        out = out.withColumn(schemas.LABEL,
                             F.when(F.col("fail"), F.lit(1)).otherwise(F.col("next_fail")))
    return out


# --- medians and thresholds -----------------------------------------------------------

def global_median(df: DataFrame, value: str = TOTAL) -> DataFrame:
    """One row: ``n`` and the exact median of ``value`` over all rows."""
    return exact_quantile(df, [], value, 0.5, out="median")


def regime_medians(df: DataFrame, value: str = TOTAL,
                   keys: Sequence[str] = ("preset_1", "preset_2")) -> DataFrame:
    """Exact median of ``value`` per regime; rows with a NULL key form no regime."""
    keys = list(keys)
    known = df
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    return exact_quantile(known, keys, value, 0.5, out="median")


def sensor_thresholds(df: DataFrame, sensors: Sequence[str] = schemas.SENSORS,
                      q: float = 0.85) -> DataFrame:
    """``sensor``, ``n_present`` and ``threshold``: the exact q-quantile of each sensor."""
    long = df.select(*sensors).unpivot([], list(sensors), "sensor", "value")
    res = exact_quantile(long, ["sensor"], "value", q, out="threshold")
    present = res.select("sensor", F.col("n").alias("n_present"), "threshold")
    # Sensors with no present value still get a row.
    names = df.sparkSession.createDataFrame([(s,) for s in sensors], "sensor string")
    return (names.join(present, "sensor", "left")
            .select("sensor", F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
                    "threshold"))


def statistics_table(rows: DataFrame, sensors: Sequence[str] = schemas.SENSORS, q: float = 0.85,
                     by: Sequence[str] = ()) -> DataFrame:
    """Sensor thresholds, global median and regime medians of the total, for each group of ``by``.

    Columns: ``by``, ``_stat`` (``sensor:<name>``, ``global`` or ``regime``), preset_1, preset_2,
    n and value.  The three families become one long table, so a single quantile pass
    serves all of them.
    """
    zero = F.lit(0).cast("int")

    def item(stat, p1, p2, value, level):
        return F.struct(F.lit(stat).alias("_stat"), p1.alias("preset_1"), p2.alias("preset_2"),
                        value.cast("double").alias("_v"), F.lit(level).alias("_level"))

    known = F.col("preset_1").isNotNull() & F.col("preset_2").isNotNull()
    items = [item(f"sensor:{s}", zero, zero, F.col(s), q) for s in sensors]
    items.append(item("global", zero, zero, F.col(TOTAL), 0.5))
    items.append(item("regime", F.coalesce("preset_1", zero), F.coalesce("preset_2", zero),
                      F.when(known, F.col(TOTAL)), 0.5))
    # One scan: every row becomes one long row per statistic it feeds.
    long = rows.select(*by, F.explode(F.array(*items)).alias("_it")).select(*by, "_it.*")
    return exact_quantile(long, [*by, "_stat", "preset_1", "preset_2"], "_v", "_level", out="value")


def feature_statistics(rows: DataFrame, sensors: Sequence[str] = schemas.SENSORS,
                       q: float = 0.85) -> tuple[dict[str, float | None], float | None, DataFrame]:
    """The statistics of all rows: thresholds and global median as numbers, regime medians as a small table."""
    res = statistics_table(rows, sensors, q)
    scalars = {r["_stat"]: r["value"]
               for r in res.where(F.col("_stat") != F.lit("regime")).collect()}
    thresholds = {s: scalars.get(f"sensor:{s}") for s in sensors}
    medians = (res.where(F.col("_stat") == F.lit("regime"))
               .select("preset_1", "preset_2", "n", F.col("value").alias("median")))
    return thresholds, scalars.get("global"), medians


def with_median_deviation(df: DataFrame, median: DataFrame | float, value: str = TOTAL) -> DataFrame:
    """Add ``Median_Sum_of_variables`` and ``Diff_Median_Sum_of_variables``.

    ``median`` is a one-row frame with a ``median`` column (attached as a scalar
    subquery, evaluated once) or a number.
    """
    if median is None or isinstance(median, (int, float)):
        m = F.lit(None if median is None else float(median)).cast("double")
    else:
        m = median.select("median").scalar()
    return df.select("*", m.cast("double").alias("Median_Sum_of_variables"),
                     (F.col(value) - m).alias("Diff_Median_Sum_of_variables"))


def with_regime_deviation(df: DataFrame, medians: DataFrame, value: str = TOTAL,
                          keys: Sequence[str] = ("preset_1", "preset_2")) -> DataFrame:
    """Add ``Median_Sum_of_variables_Preset`` and its deviation; NULL without a regime."""
    keys = list(keys)
    m = medians.select(*keys, F.col("median").alias("Median_Sum_of_variables_Preset"))
    out = join_small(df, m, keys, "left")
    return out.withColumn("Diff_Median_Sum_of_variables_Preset",
                          F.col(value) - F.col("Median_Sum_of_variables_Preset"))


def flag_expressions(thresholds: dict[str, float | None], sensors: Sequence[str]) -> list:
    """``FLAG_<sensor>``: present and at least its threshold, else false (never NULL)."""
    out = []
    for s in sensors:
        t = thresholds.get(s)
        flag = F.lit(False) if t is None else F.coalesce(F.col(s) >= F.lit(float(t)), F.lit(False))
        out.append(flag.alias(f"FLAG_{s}"))
    return out


def thresholds_by_sensor(thresholds: DataFrame) -> dict[str, float | None]:
    """Collect a per-sensor threshold table (one row per sensor, so bounded) to a dict."""
    return {r["sensor"]: r["threshold"] for r in thresholds.collect()}


def with_flags(df: DataFrame, thresholds: dict[str, float | None],
               sensors: Sequence[str] = schemas.SENSORS) -> DataFrame:
    """Add one flag per sensor and ``N_equip_feats_abv_85_pct``, their true count."""
    flagged = df.select("*", *flag_expressions(thresholds, sensors))
    flag_cols = [c for c in flagged.columns if "FLAG" in c]
    return flagged.withColumn("N_equip_feats_abv_85_pct", true_count(flag_cols))


# --- the whole feature table ----------------------------------------------------------

FEATURE_COLUMNS = [
    schemas.LABEL, TOTAL, "Diff_Sum_of_variables", "Diff_acum_Sum_of_variables",
    "Sum_of_variables_MA", "Sum_of_variables_std", "Median_Sum_of_variables",
    "Diff_Median_Sum_of_variables", "Median_Sum_of_variables_Preset",
    "Diff_Median_Sum_of_variables_Preset", "Max_value_among_feat", "Std_equip_features",
]


def build_features(clean: DataFrame, keys: Sequence[str], order_col: str, *,
                   sensors: Sequence[str] = schemas.SENSORS,
                   thresholds: dict[str, float | None] | None = None,
                   median: DataFrame | float | None = None,
                   medians: DataFrame | None = None,
                   label: bool = True,
                   width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Label plus every derived column, one row per input row, NULLs kept.

    Statistics not given are computed from ``clean``: thresholds (exact 85th
    percentiles), the global median and the regime medians.  Scoring passes a
    saved model's thresholds or medians instead.
    """
    rows = with_row_features(clean, sensors)
    if thresholds is None or median is None or medians is None:
        th, med, meds = feature_statistics(rows, sensors if thresholds is None else [])
        thresholds = th if thresholds is None else thresholds
        median = med if median is None else median
        medians = meds if medians is None else medians
    featured = with_series_features(rows, keys, order_col, width=width, label=label)
    featured = with_median_deviation(featured, median)
    featured = with_regime_deviation(featured, medians)
    return with_flags(featured, thresholds, sensors)


def model_inputs(features: DataFrame, fill: float = -1.0) -> list:
    """The seven model inputs in order, warm-up gaps filled with ``fill``."""
    out = []
    for c in schemas.MODEL_INPUTS:
        e = F.coalesce(F.col(c), F.lit(fill)) if c in schemas.WARMUP_INPUTS else F.col(c)
        out.append(e.alias(c))
    return out


def model_input_matrix(features: DataFrame, id_col: str = "reading_id") -> DataFrame:
    """Label, the seven filled inputs, and ``eligible`` (label and inputs all present)."""
    inputs = model_inputs(features)
    m = features.select(id_col, F.col(schemas.LABEL).cast("int").alias(schemas.LABEL), *inputs)
    ok = F.col(schemas.LABEL).isNotNull()
    for c in schemas.MODEL_INPUTS:
        ok = ok & F.col(c).isNotNull()
    return m.withColumn("eligible", ok)


def training_row_counts(matrix: DataFrame) -> DataFrame:
    """Rows training can use, rows without a label, and labelled rows missing an input."""
    agg = matrix.agg(
        F.count_if(F.col("eligible")).alias("eligible"),
        F.count_if(F.col(schemas.LABEL).isNull()).alias("no_label"),
        F.count_if(F.col(schemas.LABEL).isNotNull() & ~F.col("eligible")).alias("no_input"))
    return agg.unpivot([], ["eligible", "no_label", "no_input"], "reason", "n_rows") \
        .select("reason", F.col("n_rows").cast("long"))


def rows_to_next_failure(features: DataFrame, keys: Sequence[str], order_col: str, *,
                         width: int | None = DEFAULT_WIDTH, max_d: int = 10) -> DataFrame:
    """Average features of non-failing rows by rows left until the next failing row.

    ``d`` is the count of rows forward to the next ``fail = true`` row; only
    ``d <= max_d`` is reported, so each row looks ``max_d`` rows ahead through the
    segmented series windows and no window holds a whole series.
    """
    stages = [{f"_f{k}": (lambda w, k=k: F.lead(F.col("fail"), k).over(w))
               for k in range(1, max_d + 1)}]
    out = with_series_columns(features, keys, order_col, before=0, after=max_d,
                              carry=["fail"], stages=stages, width=width)
    d = F.lit(None).cast("int")
    for k in range(max_d, 0, -1):
        d = F.when(F.col(f"_f{k}") == F.lit(True), F.lit(k)).otherwise(d)
    scoped = out.withColumn("d", F.when(F.col("fail") == F.lit(False), d))
    return (scoped.where(F.col("d").isNotNull())
            .groupBy("d")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg(TOTAL).alias("mean_sum"),
                 F.avg("N_equip_feats_abv_85_pct").alias("mean_flags"),
                 F.avg("Max_value_among_feat").alias("mean_max"))
            .orderBy("d"))
