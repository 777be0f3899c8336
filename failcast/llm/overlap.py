"""Near-duplicate documents: an exact Jaccard join over word n-grams.

Documents are rows and n-grams are columns of a 0/1 matrix; its product with
its own transpose holds the overlap of every two documents.  Only entries that
can reach the wanted similarity are computed:

* Columns are ordered from rare to frequent, by a sketch of their counts over all
  documents.  Two documents that are similar enough share one of their first
  columns; how many come first follows from their sizes.
* The first columns are dealt out in blocks of columns.  A block keeps those that
  two or more documents share.
* In each column, every document is compared with one central document.  Most
  copies of a document join its component here, in as many steps as there are
  copies.
* Only pairs that are still in different components are multiplied out.  Their
  overlaps in the first columns are added up over the blocks, and a pair is
  dropped when this sum and the sizes rule the similarity out.
* The pairs that remain are decided on their whole texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from failcast.llm.components import connected_components
from failcast.llm.tables import materialise, read_columns, slices, texts_of

CELL_BITS = 21  # of a column's hash, for its cell in the sketch of column counts
CELLS, SKETCH_PARTS = 1 << CELL_BITS, 1024
CELL = np.uint64(64 - CELL_BITS)
BLOCK_ENTRIES = 2_000_000  # matrix entries in a block of columns, about
ENTRY = np.dtype([("column", "<u8"), ("doc", "<i8"), ("size", "<i4"), ("position", "<i4")])

STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX
    return x ^ x >> np.uint64(29)


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of ``text``.

    Words end at ASCII white space, and A-Z count as a-z.  With fewer than ``n``
    words, the whole text is one n-gram.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    words = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(n, words.size)
    if not n:
        return words
    grams = np.full(words.size - n + 1, n, np.uint64)
    for i, weight in enumerate(STEP ** np.arange(1, n + 1, dtype=np.uint64)):
        grams += words[i:words.size - n + 1 + i] * weight
    grams = np.sort(_mixed(grams))
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def _at_least(percent: int, size: int) -> int:
    """The smallest whole number that is ``percent`` per cent of ``size`` or more."""
    return -(-percent * size // 100)


def _profile(docs: DataFrame, n: int) -> DataFrame:
    """Per document: the size of its set and two sums that identify the set; and parts of the sketch."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int32)
        for part in slices(batches, "text"):
            rows = []
            for text in texts_of(part, "text"):
                grams = ngram_set(text, n)
                np.add.at(cells, grams >> CELL, 1)
                rows.append((grams.size, int(grams.sum().view(np.int64)),
                             int(_mixed(grams * STEP).sum().view(np.int64))))
            size, first, second = (np.array(x, np.int64) for x in zip(*rows))
            empty = pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())
            yield pa.record_batch([part.column("doc_id"), pa.array(size), pa.array(first), pa.array(second), *empty],
                                  names=names)
        parts = [x.tobytes() for x in np.split(np.minimum(cells, 65_535).astype(np.uint16), SKETCH_PARTS)]
        yield pa.record_batch([pa.nulls(SKETCH_PARTS, pa.int64())] * 4
                              + [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    names = ["doc_id", "n_shingles", "sum_1", "sum_2", "part", "cells"]
    return materialise(docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, sum_1 long, sum_2 long, part int, cells binary"), "ngram-profile")


def _commonness(profile: DataFrame) -> np.ndarray:
    """For each cell of the sketch, 0 to 255: how frequent its columns are, in eighths of a doubling.

    The sketch has a fixed size (2 MB), whatever the corpus.  It must tell the columns of a
    passage that many documents share from those of one document, or the passage would
    bring each two of these documents together.
    """

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint16).astype(np.int64) for x in part.column("cells").to_pylist())
        return pa.table({"part": part.column("part")[:1], "cells": pa.array([total.tobytes()], pa.binary())})

    sketch = profile.where("part IS NOT NULL").select("part", "cells")
    rows = sorted(sketch.groupBy("part").applyInArrow(add, "part int, cells binary").collect())
    cells = np.concatenate([np.frombuffer(r.cells, np.int64) for r in rows] or [np.zeros(CELLS, np.int64)])
    return np.clip(8 * np.log2((cells + 1) / (np.median(cells) + 1)), 0, 255).astype(np.uint8)


def _first_columns(docs: DataFrame, n: int, percent: int, common: np.ndarray, blocks: int) -> DataFrame:
    """Entries (column_id, doc_id, size, position) of the first columns that documents share."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # of equal sets in a part, one takes part
        for part in slices(batches, "text", 8 << 20):
            seen.clear()
            found = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part, "text")):
                grams = ngram_set(text, n)
                if not grams.size or (same := grams.sum().tobytes() + grams[:2].tobytes()) in seen:
                    continue
                seen.add(same)
                columns = common[grams >> CELL].astype(np.uint64) << np.uint64(56) | grams >> np.uint64(8)
                first = grams.size - _at_least(percent, grams.size) + 1
                columns = np.sort(np.partition(columns, first - 1)[:first])
                rows = np.empty(first, ENTRY)
                rows["column"], rows["doc"], rows["size"], rows["position"] = columns, doc_id, grams.size, np.arange(first)
                found.append(rows)
            if found:
                rows = np.concatenate(found)
                block = (rows["column"] % np.uint64(blocks)).astype(np.int32)
                order = np.argsort(block, kind="stable")
                numbers, starts = np.unique(block[order], return_index=True)
                data = [x.tobytes() for x in np.split(rows[order], starts[1:])]
                yield pa.record_batch([pa.array(numbers), pa.array(data, pa.binary())], names=["block", "entries"])

    def shared(block: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(block.column("entries").to_pylist()), ENTRY)
        rows = rows[np.argsort(rows["column"], kind="stable")]
        same = rows["column"][1:] == rows["column"][:-1]
        rows = rows[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        return pa.table({"column_id": rows["column"].view(np.int64), "doc_id": rows["doc"], "size": rows["size"],
                         "position": rows["position"]})

    dealt = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(deal, "block int, entries binary")
    return dealt.groupBy("block").applyInArrow(shared, "column_id long, doc_id long, size int, position int")


def _similar(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar enough."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = functools.lru_cache(maxsize=64)(lambda text: ngram_set(text, n))
        for part in slices(batches, "text_a"):
            keep = []
            for x, y in zip(texts_of(part, "text_a"), texts_of(part, "text_b")):
                x, y = grams(x), grams(y)
                both = np.intersect1d(x, y, assume_unique=True).size
                keep.append(100 * both >= percent * (x.size + y.size - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = materialise(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "pair-texts")
    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(decide, "a long, b long")


def _fits(a: str, b: str, percent: int) -> str:
    """SQL: the sizes alone allow the similarity."""
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _central_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each document of a column with the column's central one: the one that has the fewest rarer columns."""
    central = entries.groupBy("column_id").agg(F.min(F.struct("position", "doc_id", "size")).alias("c"))
    return (entries.join(central, "column_id").where("doc_id != c.doc_id").where(_fits("size", "c.size", percent))
            .selectExpr("c.doc_id AS a", "doc_id AS b").distinct())


def _open_pairs(entries: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components whose overlap in their first columns allows the similarity."""
    labelled = (entries.join(labels.toDF("doc_id", "component"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    central = (labelled.groupBy("column_id")
               .agg(F.min(F.struct("position", "doc_id", "component")).alias("c"), F.min("component").alias("lo"),
                    F.max("component").alias("hi"))
               .where("lo != hi").selectExpr("column_id", "c.component AS main"))
    # The columns before this one that a document can have in common with any other.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("position")) - 1
    rows = labelled.withColumn("earlier", place).join(central, "column_id")
    # A pair in different components has one document, at least, outside the column's main component.
    outside = rows.where("component != main").selectExpr(
        "column_id", "doc_id AS a", "size AS size_a", "position AS position_a", "earlier AS earlier_a",
        "component AS component_a")
    joined = (outside.join(rows, "column_id").where("component != component_a AND (component = main OR a < doc_id)")
              .where(_fits("size", "size_a", percent))
              # Columns in common: before this one at most the fewer, from it on at most the fewer.
              .where(f"(least(earlier, earlier_a) + least(size - position, size_a - position_a)) * {100 + percent}"
                     f" >= {percent} * (size + size_a)")
              .selectExpr("least(a, doc_id) AS a", "greatest(a, doc_id) AS b", "greatest(size, size_a) AS larger",
                          "size + size_a AS sizes"))
    # Beyond the first columns of the larger one, at most ceil(share of its size) - 1 can be common.
    beyond = f"ceil({percent} * larger / 100) - 1"
    return (joined.groupBy("a", "b", "larger", "sizes").agg(F.count("*").alias("common"))
            .where(f"(common + {beyond}) * {100 + percent} >= {percent} * sizes").select("a", "b"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link all ``docs`` (doc_id, text) whose sets of word n-grams have a Jaccard similarity of ``percent``.

    Returns, per row, doc_id, n_shingles (the size of its set) and component_id, the
    smallest doc_id that links lead to, its own included.  A text with fewer than
    ``n`` words is one n-gram; null, empty and blank texts have none and are linked
    with nothing.  Repeated rows are returned as often as they occur; a row without
    doc_id is linked with nothing.  Other columns are ignored.
    """
    profile = _profile(docs, n)
    sizes = profile.where("part IS NULL").select("doc_id", "n_shingles", "sum_1", "sum_2")
    entries = (sizes.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) / 100
    blocks = max(64, int(entries / BLOCK_ENTRIES))
    rows = materialise(_first_columns(docs, n, percent, _commonness(profile), blocks), "shared-columns")

    # Documents with equal sets count as one, under their smallest id.
    key = ["n_shingles", "sum_1", "sum_2"]
    same = sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    first = materialise(sizes.join(same, key, "left").select("doc_id", "n_shingles", "first_id"), "equal-sets")
    names = first.where("first_id IS NOT NULL").select("doc_id", "first_id").distinct()
    rows = materialise(rows.join(names, "doc_id").selectExpr("column_id", "first_id AS doc_id", "size", "position")
                       .distinct(), "shared-columns")

    links = materialise(_similar(_central_pairs(rows, percent), docs, n, percent), "links")
    labels = connected_components(links)
    more = materialise(_similar(_open_pairs(rows, labels, percent), docs, n, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    return (first.join(labels.toDF("first_id", "component_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group of near duplicates, with all columns.

    Rows without doc_id stay; rows that share a doc_id stay or go together.
    """
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document (five words, Jaccard similarity of 0.8)."""
    return near_duplicates(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
