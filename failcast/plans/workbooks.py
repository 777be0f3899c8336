"""Queries over raw workbook files: ingestion, quarantine, schema inference, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast import schemas
from failcast.operators import features
from failcast.operators.scoring import with_prediction
from failcast.plans.scoring import DEFAULT_MODEL, saved_model
from failcast.sources import workbooks as wb
from failcast.sources.tables import materialise, read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reading rows of every usable workbook, keyed by path and data-row number."""
    return wb.ingested_rows(wb.parse_workbooks(_files(spark, data_dir)))


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files that cannot be ingested, with the reason."""
    return wb.quarantined(wb.parse_workbooks(_files(spark, data_dir)))


def workbook_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per header text across the first sheets of all workbooks."""
    return wb.infer_schema(_files(spark, data_dir))


def score_ingested(rows: DataFrame, model) -> DataFrame:
    """Features per file (each path one series by row number) and the model's prediction.

    A file is read by one task, so its series is short enough for plain windows.
    """
    feats = features.build_features(rows, ["path"], "row_number", thresholds=model.thresholds,
                                    label=False, width=None)
    scored = with_prediction(feats, model, keep_raw=True)
    return scored.select("path", "row_number", "unit_id", "cycle", *schemas.MODEL_INPUTS, "PRED")


def score_workbooks(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Daily scoring straight from workbooks: features per file and the model's prediction."""
    model = saved_model(spark, data_dir, model_id)
    return score_ingested(materialise(ingest_workbooks(spark, data_dir), "ingested"), model)


def run_workbook_ingest(spark: SparkSession, data_dir: str, out_dir: str, folder: str | None = None) -> None:
    """Batch job: decode all workbooks once, write the rows and the quarantine list.

    The files are those of the ``workbooks`` table, or the ``.xlsx`` files below ``folder``.
    """
    files = wb.workbook_folder(spark, folder) if folder else _files(spark, data_dir)
    parsed = materialise(wb.parse_workbooks(files), "parsed-workbooks")
    wb.ingested_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/ingested")
    wb.quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
