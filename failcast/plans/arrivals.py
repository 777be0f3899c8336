"""Daily scoring of the workbook files that arrived in a folder since the run before.

Runs take place every morning.  A file belongs to the first run at or after its arrival, and
a run scores only its own files, with the medians of its own rows.  So a day's
predictions never depend on other days, and many days can be scored in the same scans.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.operators import features
from failcast.operators.scoring import with_prediction
from failcast.plans.scoring import DEFAULT_MODEL, saved_model
from failcast.session import scratch_dir
from failcast.sources import workbooks as wb
from failcast.sources.bundles import ScoringModel
from failcast.sources.outputs import publish, read_published
from failcast.sources.tables import materialise

RUN_ZONE = "America/Sao_Paulo"
RUN_HOUR = 7


def run_date(arrived: str) -> Column:
    """The date, in the zone of the runs, of the first run at or after ``arrived``."""
    since_run = F.from_utc_timestamp(arrived, RUN_ZONE) - F.make_dt_interval(hours=F.lit(RUN_HOUR))
    just_before = since_run - F.expr("INTERVAL '0.000001' SECOND")
    return F.date_add(F.to_date(just_before), 1)


def score_runs(rows: DataFrame, model: ScoringModel) -> DataFrame:
    """Every input and derived column of ingested rows and the prediction, each ``run_date`` for itself."""
    rows = features.with_row_features(rows)
    medians = features.statistics_table(rows, [], by=["run_date"])
    overall = medians.where("_stat = 'global'").select("run_date", F.col("value").alias("Median_Sum_of_variables"))
    regimes = medians.where("_stat = 'regime'").select("run_date", "preset_1", "preset_2", F.col("value").alias("median"))
    # A file is read by one task, so its series is short enough for plain windows.
    found = features.with_series_features(rows, ["path"], "row_number", width=None, label=False)
    found = found.join(overall, "run_date", "left").withColumn(
        "Diff_Median_Sum_of_variables", F.col(features.TOTAL) - F.col("Median_Sum_of_variables"))
    found = features.with_regime_deviation(found, regimes, keys=["run_date", "preset_1", "preset_2"])
    return with_prediction(features.with_flags(found, model.thresholds), model, keep_raw=True).drop("_margin")


def score_folder(spark: SparkSession, folder: str, model: ScoringModel, out_dir: str,
                 day: datetime.date | None = None) -> DataFrame:
    """Score the ``.xlsx`` files below ``folder`` and publish each run's predictions below ``out_dir``.

    With ``day``, only the files of that day's run are read.  Returns all current predictions,
    those of earlier calls included.  Files that cannot be used are published in
    ``quarantine`` with the reason, next to ``predictions``.
    """
    files = wb.workbook_folder(spark, folder).withColumn("run_date", run_date("modified_at"))
    if day:
        files = files.where(F.col("run_date") == F.lit(day))
    arrived = materialise(files.select("path", "run_date"), "arrivals")
    parsed = materialise(wb.parse_workbooks(files), "parsed-workbooks")
    runs = arrived.select("run_date").distinct()
    publish(wb.quarantined(parsed).join(arrived, "path"), f"{out_dir}/quarantine", runs)
    scored = score_runs(materialise(wb.ingested_rows(parsed).join(arrived, "path"), "ingested"), model)
    publish(scored, f"{out_dir}/predictions", runs)
    return read_published(spark, f"{out_dir}/predictions", scored.schema)


def daily_folder_scoring(spark: SparkSession, data_dir: str, folder: str, out_dir: str | None = None,
                         model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Predictions of every morning's run over the files in ``folder``, with a model of the tables in ``data_dir``."""
    scored = score_folder(spark, folder, saved_model(spark, data_dir, model_id), out_dir or scratch_dir(spark, "arrivals"))
    return scored.select("run_date", "path", "row_number", "unit_id", "cycle", "prob_pos", "PRED")
