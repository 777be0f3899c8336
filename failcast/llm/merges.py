"""Byte-level BPE in SQL: DuckDB applies the merges inside every Spark task.

A word is a set of rows (word, position, token).  A recursive query joins each
token and its successor with the merge table, contracts the word's pair of
lowest rank, and ends when no word has a pair left to merge.  Decoding joins
ids with the vocabulary and gathers the bytes of a document in order.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.llm.tables import read_columns, slices, texts_of
from failcast.llm.tokens import PATTERN, WordEncoder, tokenizer_file

# One step contracts the lowest-ranked pair of every word: all its occurrences, or
# only the leftmost where a merge could give rise to a pair of lower rank (alone).
# Of occurrences that overlap, every other one from the left is contracted.
MERGE_SQL = """
WITH RECURSIVE step AS (
  SELECT word, position, token, false AS done FROM bytes_of_words
  UNION ALL
  (WITH pair AS MATERIALIZED (
     SELECT tokens.*, merges.merged, merges.alone
     FROM (SELECT word, position, token, lead(token) OVER w AS successor, row_number() OVER w AS nth
           FROM step WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY position)) AS tokens
     LEFT JOIN merges ON merges.first = tokens.token AND merges.second = tokens.successor),
   best AS (
     SELECT word, min(merged) AS lowest, arg_min(nth, merged::BIGINT << 32 | nth) AS leftmost FROM pair GROUP BY word)
   SELECT word, position, token, done FROM (
     SELECT word, position, CASE WHEN hit THEN merged ELSE token END AS token, lowest IS NULL AS done,
            lag(hit, 1, false) OVER w AS absorbed
     FROM (
       SELECT *, found AND CASE WHEN alone THEN nth = leftmost
                                ELSE (nth - coalesce(max(CASE WHEN NOT found THEN nth END) OVER w, 0)) % 2 = 1 END AS hit
       FROM (SELECT pair.*, lowest, leftmost, merged IS NOT NULL AND merged = lowest AS found
             FROM pair JOIN best USING (word))
       WINDOW w AS (PARTITION BY word ORDER BY position))
     WINDOW w AS (PARTITION BY word ORDER BY position))
   WHERE NOT absorbed))
SELECT word, list(token ORDER BY position) AS ids FROM step WHERE done GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT document, list(bytes ORDER BY position) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY document ORDER BY document
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _merge_table(ranks: dict[bytes, int]) -> pa.Table:
    rows = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                     for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks], np.int32).reshape(-1, 3)
    first, second, merged = rows.T
    early = np.concatenate([first[merged < first], second[merged < second]])
    return pa.table({"first": first, "second": second, "merged": merged, "alone": np.isin(merged, early)})


class Merger:
    """A DuckDB database with the merge table and the vocabulary of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._keep("merges", _merge_table(ranks))
        self._keep("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                           "bytes": pa.array(ranks.keys(), pa.binary())}))
        self.split = regex.compile(PATTERN).findall

    def _keep(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed; a word is one match of the split pattern."""
        data = [w.encode("utf-8") for w in words]
        sizes = np.array([len(x) for x in data])
        ends = np.cumsum(sizes)
        self.db.register("bytes_of_words", pa.table({
            "word": np.repeat(np.arange(len(data), dtype=np.int32), sizes),
            "position": (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)).astype(np.int32),
            "token": self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]}))
        ids = self.db.sql(MERGE_SQL).to_arrow_table().column("ids").combine_chunks()
        return cut(ids.offsets.to_numpy(), ids.values.to_numpy().astype(np.uint32).tobytes(), 4)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece of text, merging every distinct word once.

        Nothing is remembered between calls; the encoder of whole texts does that.
        """
        split = [self.split(piece) for piece in pieces]
        distinct = list({w for words in split for w in words})
        ids: dict[str, bytes] = {}
        for lo in range(0, len(distinct), 20_000):
            ids.update(zip(distinct[lo:lo + 20_000], self.merge(distinct[lo:lo + 20_000])))
        return [b"".join([ids[w] for w in words]) for words in split]

    def decode(self, documents: list[bytes]) -> list[bytes]:
        """The bytes that packed ids stand for."""
        sizes = np.array([len(x) // 4 for x in documents])
        tokens = np.frombuffer(b"".join(documents), np.int32)
        out = [b""] * len(documents)
        if len(tokens):
            self.db.register("ids", pa.table({
                "document": np.repeat(np.arange(len(documents), dtype=np.int32), sizes),
                "position": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
            found = self.db.sql(DECODE_SQL).to_arrow_table()
            parts = found.column("bytes").combine_chunks()
            at = np.frombuffer(parts.values.buffers()[1], np.int32)[parts.offsets.to_numpy()]
            for document, data in zip(found.column("document").to_pylist(), cut(at, parts.values.buffers()[2], 1)):
                out[document] = data
        return out


def cut(offsets: np.ndarray, data: bytes | pa.Buffer, width: int) -> list[bytes]:
    """The parts of ``data`` between consecutive ``offsets``, counted in items of ``width`` bytes."""
    at, view = (offsets * width).tolist(), memoryview(data)
    return [bytes(view[a:b]) for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def _merger(path: str) -> tuple[Merger, WordEncoder]:
    merger = Merger(read_ranks(path))
    return merger, WordEncoder(merger.encode, " ")


def _encoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    words = _merger(ranks)[1]
    for part in slices(batches, "text"):
        yield pa.record_batch([part.column("doc_id"), pa.array(words(texts_of(part, "text")), pa.binary())],
                              names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    merger = _merger(ranks)[0]
    for part in slices(batches, "ids"):
        data = merger.decode([x or b"" for x in part.column("ids").to_pylist()])
        yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(data, pa.binary())],
                              names=["doc_id", "ids", "bytes"])


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) by the rank file at path ``ranks``.

    Returns doc_id and ids, little-endian unsigned 32-bit; null and empty texts have
    no ids.  There are no special tokens.  Rows keep their number; other columns
    are ignored.  Nothing is shuffled, and a task holds a few MB of text at a time.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, ranks), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The texts, as UTF-8 bytes, of rows (doc_id, ids); the ids are kept."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, ranks),
                                                      "doc_id long, ids binary, bytes binary")


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """The ids of every text, and the bytes they decode to, for checking a vocabulary on a corpus.

    Gives the rows of :func:`decode_ids` after :func:`encode_texts`, with one Python
    worker and one database per task instead of two.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _decoded(_encoded(batches, ranks), ranks),
                                                    "doc_id long, ids binary, bytes binary")


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents: number of tokens, and digests of the ids and the decoded bytes."""
    ranks = str(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = encode_and_decode(read_columns(spark, sf_dir, "documents", "doc_id", "text"), ranks)
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
