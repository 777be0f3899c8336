"""Published results: readers see the last complete version, also while or after a write fails.

Every write goes to a folder of its own.  Once it is complete, one small file in the table of
commits names it, and readers follow that table.  A run that stops midway leaves its
folder behind without a commit, so what was published before stays readable.

With ``runs``, a version replaces only the results of the runs it covers (for example of
one day), and a repeated run replaces its own rows.  Old versions are kept.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(rows: DataFrame, root: str, runs: DataFrame | None = None) -> str:
    """Write ``rows`` below ``root`` as a new version and return the version's name.

    ``runs`` lists the keys of the runs covered, also of those without rows, in columns that
    ``rows`` has too.  Without it, the version replaces everything published before.
    """
    keys = runs.columns if runs else []
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.partitionBy(*keys) if keys else rows.write
    writer.parquet(f"{root}/versions/version={version}")
    covered = runs.distinct() if runs else rows.sparkSession.range(1).select()
    # One file, so that all runs of a version appear at once.
    covered.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return version


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows below ``root``: those of the last committed version of each run."""
    commits = spark.read.parquet(f"{root}/commits")
    keys = [c for c in commits.columns if c != "version"]
    current = commits.groupBy(*keys).agg(F.max("version").alias("version"))
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    found = spark.read.schema(stored).parquet(f"{root}/versions")
    return found.join(current, [*keys, "version"], "left_semi").select(*schema.names)
