"""Parquet tables with declared schemas.

Every job reads through :func:`read_table`, which refuses a file whose columns
or types differ from the declaration instead of silently coercing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from failcast import schemas
from failcast.session import scratch_dir


class SchemaMismatch(ValueError):
    """A table's stored schema is not the declared one."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Return ``df`` unchanged if its columns and types equal ``declared``, else raise."""
    got, want = _shape(df.schema), _shape(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: stored schema differs from the declaration; "
                             f"missing {missing}, unexpected {extra}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and verify it against its declared schema.

    Column pruning and filter pushdown still reach the scan: the check only
    looks at the footer schema, and callers project and filter afterwards.
    """
    declared = declared if declared is not None else schemas.TABLES.get(name)
    df = spark.read.parquet(table_path(base_dir, name))
    if declared is not None:
        check_schema(df, declared, name)
    return df


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared scratch folder and read it back.

    What follows reads only the columns it needs, several readers share one
    computation, and a lost executor does not repeat it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
