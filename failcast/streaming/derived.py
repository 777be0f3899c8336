"""Per-unit tables kept current by the curation stream, and the workbook ingest stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from failcast import schemas
from failcast.operators import features
from failcast.operators.scoring import with_prediction
from failcast.session import listing_session
from failcast.sources import workbooks as wb
from failcast.sources.bundles import ScoringModel

SERIES = (["unit_id"], "cycle")
BINARY_FILE = T.StructType([T.StructField("path", T.StringType()),
                            T.StructField("modificationTime", T.TimestampType()),
                            T.StructField("length", T.LongType()),
                            T.StructField("content", T.BinaryType())])


def verge_labels(curated: DataFrame) -> DataFrame:
    out = features.with_verge_label(curated, *SERIES)
    return out.select("reading_id", "unit_id", "cycle", "next_fail", schemas.LABEL)


def rolling_features(curated: DataFrame) -> DataFrame:
    rows = features.with_row_features(curated).select("reading_id", "unit_id", "cycle",
                                                      features.TOTAL)
    out = features.with_series_features(rows, *SERIES, label=False)
    return out.select("reading_id", "unit_id", "cycle", features.TOTAL, "Diff_Sum_of_variables",
                      "Diff_acum_Sum_of_variables", "Sum_of_variables_MA", "Sum_of_variables_std")


def threshold_alerts(model: ScoringModel, min_flags: int = 3):
    """Readings with at least ``min_flags`` sensors at or above the model's thresholds."""
    def build(curated: DataFrame) -> DataFrame:
        flagged = features.with_flags(curated, model.thresholds)
        return (flagged.where(F.col("N_equip_feats_abv_85_pct") >= min_flags)
                .select("reading_id", "unit_id", "cycle", "read_at",
                        F.col("N_equip_feats_abv_85_pct").alias("n_flags")))
    return build


def saved_median_scores(model: ScoringModel):
    """PRED of every curated reading, with the model's saved medians (nothing recomputed)."""
    def build(curated: DataFrame) -> DataFrame:
        spark = curated.sparkSession
        medians = spark.createDataFrame(model.regime_medians, "preset_1 int, preset_2 int, median double")
        feats = features.build_features(curated, *SERIES, thresholds=model.thresholds,
                                        median=model.global_median, medians=medians)
        return with_prediction(feats, model).select("reading_id", "unit_id", "cycle", "PRED")
    return build


def start_workbook_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Ingest ``.xlsx`` files as they land under ``landing``, each file exactly once.

    The file source records which files each batch took in the checkpoint.  A
    batch writes its rows and its quarantine list to folders named after the
    batch id (overwriting them), so a batch replayed after a stop rewrites the
    same output instead of adding to it.
    """
    reader = (listing_session(spark).readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing)
    def apply(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(wb.relative_to(landing).alias("path"), "length", "content")
        parsed = wb.parse_workbooks(named).persist()
        try:
            wb.ingested_rows(parsed).write.mode("overwrite").parquet(f"{out}/ingested/batch={batch_id}")
            wb.quarantined(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.IntegerType(), True)])


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """All rows ingested so far (every batch folder)."""
    return spark.read.schema(_with_batch(schemas.INGESTED)).parquet(f"{out}/ingested").drop("batch")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """All files set aside so far, with the reason."""
    return spark.read.schema(_with_batch(schemas.QUARANTINE)).parquet(f"{out}/quarantine").drop("batch")
