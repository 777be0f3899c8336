"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from failcast.session import scratch_dir


def read_columns(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet").select(*columns)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage: what follows is not recomputed from the source when an
    executor is lost, and several readers share one computation.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``limit`` bytes of column ``text``.

    Parts have one row at least, so a single very long text makes a part of its own.
    """
    for batch in batches:
        lo = size = 0
        lengths = batch.column(text)
        for i, n in enumerate(pc.binary_length(lengths).fill_null(0).to_pylist()):
            if size and size + n > limit:
                yield batch.slice(lo, i - lo)
                lo, size = i, 0
            size += n
        if lo < batch.num_rows:
            yield batch.slice(lo)


def texts_of(batch: pa.RecordBatch, name: str) -> list[str]:
    """The strings of a column, null as empty."""
    return [x or "" for x in batch.column(name).to_pylist()]


ArrowMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
