"""Keeping the curated readings and tables derived from them current as raw rows stream in.

Raw reading files land in a folder and are read with Structured Streaming's
file source (progress and exactly-once file tracking in the checkpoint).  Each
micro-batch is applied with ``foreachBatch`` as an upsert:

* every unit belongs to one of ``buckets`` hash buckets, and the curated table
  is stored partitioned by bucket;
* the batch's rows and the current rows of the buckets it touches are merged
  with the batch curation rule (latest ``ingested_at``, then larger
  ``reading_id``, per unit and cycle), so repeated loads change nothing and a
  re-measurement replaces the earlier row;
* the merged buckets are first written to a staging folder named after the
  checkpoint and the batch, and marked as complete; then they are copied over the
  touched buckets (dynamic partition overwrite), and the staging folder is
  removed.  If a run stops in between, the replayed batch finds its complete
  staging copy and only repeats the copy, so no row is lost or doubled;
* every touched bucket also gets an empty row, so that a bucket without any rows
  left is replaced too; readers leave these rows out;
* derived tables (labels, rolling features, alerts, scores) depend only on the
  rows of one unit, so after each upsert they are recomputed for the touched
  buckets only and overwritten the same way.

Late rows need no watermark: state lives in the bucketed tables, not in
memory, so a reading arriving a month late simply updates its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from failcast import schemas
from failcast.operators.cleaning import clean_readings

BUCKET = "unit_bucket"


def unit_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("unit_id")), F.lit(buckets)).cast("int")


@dataclass
class Derived:
    """A table recomputed per touched bucket from the curated rows of those buckets."""
    name: str
    path: str
    build: Callable[[DataFrame], DataFrame]


@dataclass
class CurationStream:
    landing: str
    table: str
    checkpoint: str
    buckets: int = 64
    files_per_batch: int | None = None
    derived: list[Derived] = field(default_factory=list)

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)

    def _overwrite(self, spark: SparkSession, df: DataFrame, path: str, batch_id: int,
                   touched: list[int]) -> None:
        """Stage ``df`` (unless this batch's complete copy is there), then replace ``touched`` in ``path``.

        A staging folder written by this run is removed once its copy is in
        place; one left by an interrupted earlier run is reused and kept.  The
        merge is idempotent, so a batch replayed after the removal recomputes
        the same buckets.
        """
        run = hashlib.sha256(self.checkpoint.encode()).hexdigest()[:16]
        stage = f"{path}/_staging/{run}-{batch_id}"
        made_here = not self._exists(spark, f"{stage}/_COMPLETE")
        if made_here:
            empty = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
            self._stage(spark, df.unionByName(empty, allowMissingColumns=True), stage)
        self._replace(spark, spark.read.schema(_nullable(df.schema)).parquet(stage), path)
        if made_here:
            p = spark._jvm.org.apache.hadoop.fs.Path(stage)
            p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)

    def _stage(self, spark: SparkSession, rows: DataFrame, stage: str) -> None:
        """Write ``rows`` and, once they are all there, the mark that says so."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(stage)
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{stage}/_COMPLETE")
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()

    def _replace(self, spark: SparkSession, staged: DataFrame, path: str) -> None:
        """Put the buckets of ``staged`` in place of those in ``path``."""
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(path))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(BUCKET, unit_bucket(self.buckets))
        touched = [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        schema = _nullable(rows.select(*schemas.READINGS.fieldNames(), BUCKET).schema)

        def current() -> DataFrame:
            table = spark.read.schema(schema).parquet(self.table)
            return table.where(F.col(BUCKET).isin(touched) & F.col("reading_id").isNotNull())

        known = rows.select(*schema.fieldNames())
        if self._exists(spark, self.table):
            known = current().unionByName(known)
        self._overwrite(spark, clean_readings(known), self.table, batch_id, touched)
        for d in self.derived:
            out = d.build(current().drop(BUCKET)).withColumn(BUCKET, unit_bucket(self.buckets))
            self._overwrite(spark, out, d.path, batch_id, touched)

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        # Landed files may sit in sub-folders; their names carry no columns.
        reader = spark.readStream.schema(schemas.READINGS).option("recursiveFileLookup", "true")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.parquet(self.landing)
        writer = (stream.writeStream.foreachBatch(self.apply_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a bucketed table, without the bucket column."""
    return spark.read.parquet(path).where("reading_id IS NOT NULL").drop(BUCKET)
