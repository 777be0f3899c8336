"""Phrases whose words stand together far more often than chance, mined over shards.

A phrase found often enough in all texts of a language is found at least in
proportion in one of the shards.  The first pass therefore mines each shard, the
rows of one task, completely, at a support lowered to the shard's part of all text.  The
union of what is frequent somewhere is marked in a bitmap of fixed size.  Marked phrases are
then counted exactly; marks shared by chance only add phrases that the exact counts then drop.

With a fixed support and ever more text, the lowered support approaches one and nearly
everything is marked.  So phrases are counted by length, the shortest first, and a longer
one only where both phrases with one word less have turned out to be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import materialise, read_columns, slices
from failcast.operators.joins import join_small

SLICE = 4 << 20  # bytes of text in memory at once
MARK_BITS = 26  # the bitmap has 2**26 bits, 8 MB

SPACE, STOP = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\v\f\r")] = STOP
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _join(parts: list[pa.Array | pa.Scalar], between: str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(between, pa.large_string()))


class Words:
    """The words of many texts in a row.

    ``number`` is each word's place in ``vocabulary``, ``piece`` grows with every stop
    between words, and ``text`` tells the text that a word is from.
    """

    def __init__(self, texts: pa.Array):
        # A stop after each text keeps phrases within it.
        ended = _join([texts.cast(pa.large_string()), pa.scalar("\n", pa.large_string())], "")
        bounds = np.frombuffer(ended.buffers()[1], np.int64, len(ended) + 1)
        data = np.frombuffer(ended.buffers()[2], np.uint8, bounds[-1])
        kind = KIND[data]
        letters = kind == 0
        edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[letters]]))
        words = words.dictionary_encode()
        self.vocabulary = words.dictionary
        self.number = words.indices.to_numpy()
        self.piece = np.searchsorted(np.flatnonzero(kind == STOP), starts).astype(np.int32)
        self.text = (np.searchsorted(bounds, starts, "right") - 1).astype(np.int32)


def phrase_hashes(words: Words, lang: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the positions where a phrase of this length starts, and its hash.

    ``lang`` holds a hash of each word's language; phrases of two languages differ.
    """
    own = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[words.number]
    at, hashes = np.arange(len(own), dtype=np.int32), own ^ lang
    for size in range(1, longest + 1):
        if size > 1:
            goes_on = at < len(own) - size + 1
            goes_on[goes_on] = words.piece[at[goes_on]] == words.piece[at[goes_on] + size - 1]
            at, hashes = at[goes_on], hashes[goes_on]
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + own[at + size - 1]
            hashes ^= hashes >> np.uint64(29)
        yield at, hashes


def _slices(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, pa.Array, int]]:
    """The words of some of the text, the number and the hash of each one's language, the languages, and the text's bytes."""
    for batch in slices(batches, "text", limit):
        words, langs = Words(batch.column("text")), batch.column("lang").dictionary_encode()
        number = langs.indices.to_numpy()[words.text]
        hashes = pd.util.hash_array(langs.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        yield words, number, hashes[number], langs.dictionary, pc.sum(pc.binary_length(batch.column("text"))).as_py() + len(batch)


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def mark_phrases(docs: DataFrame, support: int, longest: int) -> np.ndarray:
    """A bitmap over hashes that has every phrase found ``support`` times or more in its language.

    Each task counts all phrases of its shard by hash, in one byte each, and marks those
    that reach the shard's part of the support.  Phrases that share a byte are marked together.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    bits, limit, row = MARK_BITS, SLICE, 4096  # bytes of the bitmap in a row

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = np.zeros(1 << bits, np.uint8), 0
        for words, _, lang, _, n_bytes in _slices(batches, limit):
            size += n_bytes
            for _, hashes in phrase_hashes(words, lang, longest):
                place, n = np.unique(_places(hashes, bits), return_counts=True)
                counts[place] = np.minimum(counts[place] + n, 255)
        least = min(255, max(1, math.ceil(support * size / total * (1 - 1e-9))))
        marks = np.packbits(counts >= least, bitorder="little").reshape(-1, row)
        used = np.flatnonzero(marks.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([marks[i].tobytes() for i in used], pa.binary())], names=["row", "bits"])

    marks = np.zeros(((1 << bits) // 8 // row, row), np.uint8)
    marked = docs.mapInArrow(mine, "row long, bits binary").groupBy("row").agg(F.bitmap_or_agg("bits"))
    for i, some in marked.collect():  # as large as the bitmap, whatever the corpus
        marks[i] = np.frombuffer(some, np.uint8)
    return marks.reshape(-1)


def _has(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    place = _places(hashes, bits)
    return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def frequent_phrases(docs: DataFrame, support: int, longest: int) -> DataFrame:
    """Rows (lang, phrase, size, n) for every phrase found ``support`` times or more in its language.

    ``docs`` has lang and text, both without nulls.  The empty phrase of size 0 stands
    for the number of all words.
    """
    marks, known, found = mark_phrases(docs, support, longest), None, []
    for size in range(1, longest + 1):
        counts = _count_phrases(docs, size, marks, known).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        found.append(materialise(counts.where(f"size = 0 OR n >= {support}"), "phrase-counts"))
        if size < longest:
            known = mark_phrases(found[-1].selectExpr("lang", "phrase AS text"), 0, size)
    return reduce(DataFrame.unionByName, found)


def _count_phrases(docs: DataFrame, size: int, marks: np.ndarray, known: np.ndarray | None) -> DataFrame:
    """Partial counts of the marked phrases of ``size`` words, and with those of one word the number of all words.

    A longer phrase is only counted if it is in ``known`` without its last and without its first word.
    """
    bits, limit = MARK_BITS, SLICE

    def rows(lang: pa.Array, phrase: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)),
                                pa.array(n.astype(np.int64))], names=["lang", "phrase", "size", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, lang_hash, langs, _ in _slices(batches, limit):
            if size == 1:
                found, n = np.unique(lang, return_counts=True)
                yield rows(langs.take(pa.array(found)), pa.array([""] * len(found), pa.large_string()), 0, n)
            frequent = np.ones(len(lang) + 1, bool)  # whether the phrase with one word less that starts here is
            for length, (at, hashes) in enumerate(phrase_hashes(words, lang_hash, size), 1):
                if length == size - 1:
                    frequent[:] = False
                    frequent[at] = _has(known, hashes, bits)
            at = at[frequent[at] & frequent[at + 1] & _has(marks, hashes, bits)]
            number = lang[at]
            for i in range(size):  # hashes may collide, so the words tell phrases apart
                _, first, number, n = np.unique(number.astype(np.int64) * len(words.vocabulary) + words.number[at + i],
                                                return_index=True, return_inverse=True, return_counts=True)
            first = at[first]
            parts = [words.vocabulary.take(pa.array(words.number[first + i])) for i in range(size)]
            yield rows(langs.take(pa.array(lang[first])), _join(parts, " "), size, n)

    return docs.mapInArrow(count, "lang string, phrase string, size int, n long")


def mine_collocations(docs: DataFrame, support: int = 100, longest: int = 5, percent: int = 100,
                      most: int | None = 2000) -> DataFrame:
    """Rank the phrases of 2 to ``longest`` words of each language by how much their parts attract each other.

    ``docs`` has text and lang (null: ``und``).  Words are what blanks and tabs separate, with
    A to Z in small letters; phrases don't cross ``.,;:!?`` or line ends.  A phrase with at
    least ``support`` occurrences a is cut in two after each word, into parts with l and r
    occurrences, and scores ``1000 * a * n / (l * r)`` rounded down at its weakest cut (the
    first of equal ones), n being all words of the language.  Phrases that lie within a longer
    one with ``percent`` of their occurrences or more are left out.  Returns lang, rank, phrase,
    a, l, r, n and score of each language's ``most`` best: by score, then a, then phrase.

    Null and empty texts have no words.  Repeated rows count each time.  Other columns are ignored.
    """
    docs = docs.selectExpr("coalesce(lang, 'und') AS lang", "coalesce(text, '') AS text")
    counts = frequent_phrases(docs, support, longest)
    phrases = counts.where("size > 1").selectExpr("lang", "phrase", "n AS a", "split(phrase, ' ') AS words")
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = (phrases.selectExpr("lang", "phrase", "a", "words", "explode(sequence(1, size(words) - 1)) AS k")
            .selectExpr("lang", "phrase", "a", "k", part.format(1, "k") + " AS left_part",
                        part.format("k + 1", "size(words) - k") + " AS right_part"))
    parts = counts.where("size > 0")
    totals = counts.where("size = 0").selectExpr("lang", "n AS total")
    cuts = (cuts.join(parts.selectExpr("lang", "phrase AS left_part", "n AS l"), ["lang", "left_part"])
            .join(parts.selectExpr("lang", "phrase AS right_part", "n AS r"), ["lang", "right_part"]))
    wide = "CAST({} AS decimal(19, 0))"
    cuts = join_small(cuts, totals, ["lang"], rows=totals.count()).withColumn("score", F.expr(
        f"CAST(1000 * {wide.format('a')} * {wide.format('total')} AS decimal(38, 0)) div ({wide.format('l')} * {wide.format('r')})"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    within = (phrases.where("size(words) > 2")
              .selectExpr("lang", "a", "words", "explode(sequence(2, size(words) - 1)) AS length")
              .selectExpr("lang", "a", "words", "length", "explode(sequence(1, size(words) - length + 1)) AS start")
              .groupBy("lang", F.expr(part.format("start", "length")).alias("phrase")).agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.join(within, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {percent} * cut.a")
              .select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(best)))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.selectExpr("lang", "CAST(rank AS long) AS rank", "phrase", "a", "l", "r", "total AS n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return mine_collocations(read_columns(spark, sf_dir, "documents", "text", "lang"))
