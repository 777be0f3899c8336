"""Exact top-k search by inner product, with a table of distances to pivots.

Candidates get one more coordinate that makes them all equally long, and queries
a zero; then a larger inner product is a smaller distance.  The distances of every vector to a few
dozen pivots are computed once.  By the triangle inequality, the largest
difference between a query's and a candidate's distances to the same pivot is
the least distance they can have.  Candidates are evaluated in the order of
these bounds, until the next bound cannot reach the k best found so far.

Queries and candidates are dealt out in blocks, and every pair of blocks is a
group of its own; the best of all blocks are then merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import materialise, read_columns

PIVOTS = 32
SAMPLE = 1024  # vectors that pivots are chosen from
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 65_536
STEP = 64  # candidates evaluated between two looks at the bounds


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, x in zip(out, column.to_pylist()):
        row[:len(x)] = x
    return out


def _lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with a coordinate more, so that all have the squared length ``square``."""
    own = vectors.astype(np.float64)
    return np.column_stack([own, np.sqrt(np.maximum(square - (own * own).sum(1), 0))])


def choose_pivots(sample: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the farthest from those chosen."""
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(most, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(points - p, axis=1) for p in pivots], axis=1)


def best_in_block(query: np.ndarray, query_far: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray,
                  far: np.ndarray, lengths: float, k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of a block for one query, its own row left out.

    ``lengths`` is the sum of the squared lengths of a query and a candidate.
    """
    least = np.abs(far - query_far).max(axis=1)
    most = (lengths - least * least) / 2 + 1e-6 * lengths + 1  # above any rounding error
    order = np.argsort(-most, kind="stable")
    best: list[tuple[int, int]] = []
    for lo in range(0, len(order), STEP):
        if len(best) == k and most[order[lo]] < -best[-1][0]:
            break
        at = order[lo:lo + STEP]
        at = at[ids[at] != own]
        best = sorted([*best, *zip((-(vectors[at] @ query)).tolist(), ids[at].tolist())])[:k]
    return [(-score, i) for score, i in best]


def top_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, among all other rows.

    ``vectors`` has vec_id and vector (array of whole numbers below 2**24 in size);
    ``is_query`` is an SQL condition.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and a query has fewer rows if there are
    fewer candidates.  Vectors of different lengths are compared as if zeros followed.
    Rows with null in either column take no part.  Rows with the query's vec_id count
    as the query itself.
    """
    schema = "vec_id long, vector array<long>, far array<double>"
    vectors = vectors.selectExpr("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    n, width, square = vectors.agg(
        F.count("*"), F.max(F.size("vector")),
        F.max(F.expr("aggregate(vector, 0D, (sum, x) -> sum + x * x)"))).first()
    if not n:
        return vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "vec_id AS score")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    pivots = choose_pivots(_lengthened(_matrix(sample["vector"], width), square))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_lengthened(_matrix(batch.column("vector"), width), square), pivots)
            yield pa.record_batch([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))],
                                  names=["vec_id", "vector", "far"])

    table = materialise(vectors.mapInArrow(measure, schema), "pivot-table")
    queries = table.where(is_query)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    blocks = max(32, math.ceil(n / CANDIDATE_BLOCK))
    mine = "CAST(pmod(xxhash64(vec_id), {}) AS int)"
    # Each block of candidates meets each block of queries.
    queries = queries.selectExpr(f"{mine.format(query_blocks)} AS query_block",
                                 f"explode(sequence(0, {blocks - 1})) AS block", "*")
    candidates = table.selectExpr(f"explode(sequence(0, {query_blocks - 1})) AS query_block",
                                  f"{mine.format(blocks)} AS block", "*")

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        ids, rows = block["vec_id"].to_numpy(), _matrix(block["vector"], width)
        far = np.array(block["far"].to_pylist()).reshape(len(ids), len(pivots))
        queries = _matrix(wanted["vector"], width)
        queries_far = _distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)
        found = []
        for own, query, query_far in zip(wanted["vec_id"].to_pylist(), queries, queries_far):
            lengths = float((query * query).sum()) + square
            found += [(own, i, score) for score, i in
                      best_in_block(query, query_far, own, ids, rows, far, lengths, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = (queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings, in whole 1024ths, of every hundredth one."""
    rows = read_columns(spark, sf_dir, "embeddings", "vec_id", "embedding").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    whole = rows.selectExpr("vec_id", "transform(embedding, x -> CAST(floor(1024 * CAST(x AS double)) AS long)) AS vector")
    return top_products(whole, "vec_id % 100 = 0")
