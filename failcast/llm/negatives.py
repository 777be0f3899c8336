"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Each positive of an anchor asks for the best negatives in a window of scores below
its own.  The windows overlap, so the upper limits of all of an anchor's windows cut
the scores into slots that do not.  One pass keeps the best of each slot: within a
block of rows first, then over all blocks.  Slots in descending order are one sorted
list, and the answer for each window begins at its own slot.

Anchors and rows are dealt out in blocks, and every pair of blocks is a group of its
own, so neither side is ever held whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import materialise, read_columns

ANCHOR_BLOCK, ROW_BLOCK = 32_768, 65_536
PAIRS = 1 << 20  # scores computed at once
EXACT = 1 << 53  # whole numbers up to this are exact as doubles


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= EXACT:
        raise ValueError("the vectors are too large for exact scores")
    return a[:, :width] @ b[:, :width].T


def best_in_slots(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool,
                  pairs: int = PAIRS) -> pa.Table:
    """The ``k`` best rows in each slot of each anchor, of the anchor's label or of all others.

    ``limits`` of an anchor are the upper ends of its slots, the highest first; a slot
    ends above the next limit.  Rows with the anchor's own vec_id are left out.  ``pairs``
    scores are computed at once.
    """
    rows = rows.sort_by("vec_id")  # among equal scores, rows that come later never win
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
    most = max(map(len, anchors["limits"].to_pylist()), default=0)
    limits = np.full((len(anchors), most + 1), -np.inf)
    for line, x in zip(limits, anchors["limits"].to_pylist()):
        line[:len(x)] = x
    own, own_labels, own_vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
    out = []
    some = max(1, min(len(anchors), 1024, pairs))
    for lo in range(0, len(anchors), some):
        part = slice(lo, lo + some)
        # The best so far: anchor, slot, score, vec_id.
        best = [np.empty(0, t) for t in (np.int64, np.int64, np.float64, np.int64)]
        least = np.full((len(own[part]), most), -np.inf)
        for at in range(0, len(rows), pairs // some):
            near = slice(at, at + pairs // some)
            scores = _products(own_vectors[part], vectors[near])
            fits = ((own_labels[part, None] == labels[None, near]) == same_label) & (own[part, None] != ids[None, near])
            found = [best]
            for slot in range(most):
                top, below = limits[part, slot, None], limits[part, slot + 1, None]
                a, b = np.nonzero(fits & (scores <= top) & (scores > below) & (scores > least[:, slot, None]))
                found.append([a, np.full(len(a), slot), scores[a, b], ids[near][b]])
            anchor, slot, score, vec_id = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((vec_id, -score, slot, anchor))
            group = (anchor * most + slot)[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            place = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
            order = order[place < k]
            best = [x[order] for x in (anchor, slot, score, vec_id)]
            full = order[place[place < k] == k - 1]
            least[anchor[full], slot[full]] = score[full]
        out.append([own[part][best[0]], best[1], best[2].astype(np.int64), best[3]])
    columns = [np.concatenate(x) for x in zip(*out)] or [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "score", "vec_id"])


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """:func:`best_in_slots` over all rows."""
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_blocks = max(1, math.ceil(n_anchors / ANCHOR_BLOCK))
    row_blocks = max(32, math.ceil(n_rows / ROW_BLOCK))
    pairs, mine = PAIRS, "CAST(pmod(xxhash64(vec_id), {}) AS int)"
    # Rows of one label only meet anchors of that label, if no others can match.
    group = "label" if same_label else "0"
    anchors = anchors.selectExpr(f"{group} AS part", f"{mine.format(anchor_blocks)} AS anchor_block",
                                 f"explode(sequence(0, {row_blocks - 1})) AS block", "*")
    anchors = anchors.toDF(*anchors.columns)  # columns of its own, apart from those of the rows
    rows = rows.selectExpr(f"{group} AS part", f"explode(sequence(0, {anchor_blocks - 1})) AS anchor_block",
                           f"{mine.format(row_blocks)} AS block", "*")
    keys = "part", "anchor_block", "block"
    found = (anchors.groupBy(*keys).cogroup(rows.groupBy(*keys))
             .applyInArrow(lambda a, b: best_in_slots(a, b, k, same_label, pairs),
                           "anchor_id long, slot long, score long, vec_id long"))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   percent: Sequence[int] = (30, 90)) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and vector (array<double> of whole numbers); ``is_anchor``
    is an SQL condition.  A score is the inner product with the anchor; higher ones come
    first, then smaller vec_ids.  An anchor's positives are the first rows of its label,
    itself left out.  Negatives have another label and a score between the two ``percent``
    of the positive's score, so positives with a negative score have none.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null in any of the three columns take no part.  Of rows with the same
    vec_id, the first by label and vector counts.  Vectors of different lengths are compared
    as if zeros followed.  Other columns are ignored.  Vectors whose scores could pass 2**53
    are refused.
    """
    low, high = percent
    rows = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    rows = materialise(rows, "labelled-vectors")
    anchors = rows.where(is_anchor)
    best = _search(anchors.withColumn("limits", F.expr("array(double('infinity'))")), rows, positives, True)
    wanted = materialise(
        best.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("positives")), "positives")
    limits = wanted.selectExpr("anchor_id AS vec_id", f"""CAST(sort_array(array_distinct(transform(positives,
        x -> ({high} * x.score - pmod({high} * x.score, 100)) div 100)), false) AS array<double>) AS limits""")
    slots = _search(anchors.join(limits, "vec_id"), rows, negatives, False)
    # Sorted by score, the slots follow each other; a window starts at the first score in reach.
    listed = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("listed"))
    return (wanted.join(listed, "anchor_id").selectExpr("anchor_id", "explode(positives) AS positive", "listed")
            .selectExpr("anchor_id", "positive", f"""posexplode(filter(
                slice(filter(listed, x -> 100 * x.score <= {high} * positive.score), 1, {negatives}),
                x -> 100 * x.score >= {low} * positive.score)) AS (place, negative)""")
            .selectExpr("anchor_id", "positive.vec_id AS positive_id", "place + 1 AS rank", "negative.vec_id AS negative_id",
                        "positive.score AS positive_score", "negative.score AS negative_score"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in whole 256ths.

    Every seventh row is given the next label, so that the labels don't just follow the vectors.
    """
    rows = read_columns(spark, sf_dir, "embeddings", "vec_id", "embedding", "label").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    return hard_negatives(rows.selectExpr(
        "vec_id", "CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label",
        "transform(embedding, x -> CAST(floor(256 * CAST(x AS double)) AS double)) AS vector"), "vec_id % 100 = 0")
