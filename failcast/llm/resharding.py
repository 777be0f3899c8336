"""Moving documents from old shards to new ones at the least number of bytes moved.

Old shards are the files a table lies in.  From their sizes and the capacities
of the new shards follows a flow of least cost: bytes that stay in the shard of
the same number are free, every other byte costs one.  A flow takes a run of
consecutive rows from an old shard, so the new place of a row follows from its
file and its position there.  Only files that lose or gain rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import materialise
from failcast.operators.joins import join_small
from failcast.session import scratch_dir

ROWS_IN_BLOCK = 1024  # of a file, for running sums of sizes


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """Flow (old shard, new shard, bytes) from ``sizes`` into ``capacities`` that moves the fewest bytes.

    Successive shortest paths: the free ones first, which keep what fits in place;
    all others cost the same, so the rest is taken in order.  ``capacities`` must
    hold all bytes.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards are too small")
    room = list(capacities)
    flow, rest = [], []
    for old, size in enumerate(sizes):
        stay = min(size, room[old]) if old < len(room) else 0
        if stay:
            flow.append((old, old, stay))
            room[old] -= stay
        rest.append(size - stay)
    new = 0
    for old, size in enumerate(rest):
        while size:
            part = min(size, room[new])
            if part:
                flow.append((old, new, part))
                room[new] -= part
                size -= part
            new += not room[new]
    return sorted(flow)


def equal_capacities(total: int, shards: int) -> list[int]:
    """Sizes that differ by one byte at most."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def plan_moves(docs: DataFrame, shards: int) -> DataFrame:
    """Runs of rows and their new place: file, old_shard, first_row, last_row, shard, first_slot.

    ``docs`` has file, row and size.  A row goes where its middle byte belongs, so a
    new shard's size is off by half a row at either end of a run.  The result has one
    row per run: fewer than old and new shards together.
    """
    rows = docs.withColumn("block", F.expr(f"row DIV {ROWS_IN_BLOCK}"))
    blocks = rows.groupBy("file", "block").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    old = rows.groupBy("file").agg(F.sum("size").alias("size")).orderBy("file").collect()

    flow, taken = [], [0] * len(old)
    for shard, new, size in cheapest_transfers([r["size"] for r in old], equal_capacities(sum(r["size"] for r in old), shards)):
        flow.append((old[shard].file, shard, new, taken[shard], taken[shard] + size))
        taken[shard] += size
    spark = docs.sparkSession
    cuts = spark.createDataFrame(flow, "file string, old_shard int, shard int, from_byte long, to_byte long")

    inside = Window.partitionBy("file", "block").orderBy("row")
    placed = (rows.withColumn("end", F.sum("size").over(inside)).join(blocks, ["file", "block"])
              .selectExpr("file", "row", "before + end - size DIV 2 - 1 AS middle"))
    runs = (join_small(placed, cuts, ["file"], rows=len(flow)).where("middle >= from_byte AND middle < to_byte")
            .groupBy("file", "old_shard", "shard").agg(F.min("row").alias("first_row"), F.max("row").alias("last_row")))
    earlier = Window.partitionBy("shard").orderBy("old_shard").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("first_slot", F.coalesce(F.sum(F.expr("last_row - first_row + 1")).over(earlier), F.lit(0)))


def reshard(spark: SparkSession, path: str, out: str, shards: int) -> DataFrame:
    """Distribute the Parquet table at ``path`` (with column text) over ``shards`` shards of equal bytes.

    A row's size is that of its text in UTF-8 plus 1, with a null text as empty.
    Files that keep all their rows and gain none stay as they are; the others are
    rewritten below ``out``, one folder per shard.  Returns all rows with their
    columns, and with shard and slot (position in the shard, from 0).  An empty table
    gives no rows.  Columns named file, row, shard or slot are not supported.
    """
    table = spark.read.parquet(path)
    columns = table.columns
    if clash := {"file", "row", "shard", "slot"} & set(columns):
        raise ValueError(f"columns {sorted(clash)} would clash with those of the shards")
    docs = table.selectExpr(*[f"`{c}`" for c in columns], "_metadata.file_path AS file", "_metadata.row_index AS row")
    size = "CAST(coalesce(octet_length(text), 0) + 1 AS long) AS size"
    runs = materialise(plan_moves(materialise(docs.selectExpr("file", "row", size), "row-sizes"), shards), "moves")
    n_runs = runs.count()

    alone = (F.count("*").over(Window.partitionBy("file")) == 1) & (F.count("*").over(Window.partitionBy("shard")) == 1)
    runs = runs.withColumn("untouched", alone & (F.col("old_shard") == F.col("shard")))

    def placed(which: str) -> DataFrame:
        rows = join_small(docs, runs.where(which), ["file"], rows=n_runs).where("row BETWEEN first_row AND last_row")
        return rows.selectExpr(*[f"`{c}`" for c in columns], "shard", "first_slot + row - first_row AS slot")

    placed("NOT untouched").write.partitionBy("shard").parquet(out)
    schema = placed("untouched").schema
    return spark.read.schema(schema).parquet(out).select(schema.names).union(placed("untouched"))


def balance_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, read back from the rewritten files."""
    rows = reshard(spark, f"{sf_dir.rstrip('/')}/documents.parquet", scratch_dir(spark, "shards"), 8)
    return rows.selectExpr("doc_id", "CAST(coalesce(octet_length(text), 0) + 1 AS long) AS size",
                           "crc32(CAST(coalesce(text, '') AS binary)) AS text_crc32", "'bytes' AS law", "shard",
                           "slot", "CAST(NULL AS int) AS grown_shard")
