"""Token files that can be searched without unpacking them: a wavelet matrix per shard.

A shard holds the ids of consecutive documents.  Its matrix has one row of bits
per binary digit of an id, from the highest; after each row the ids are
reordered, those with a 0 first.  With counts of the ones before every block of
bits, one shard answers which id stands at a position, how often an id occurs
before a position, and where it occurs, reading a few bytes of each row.

One shard is one row in one Parquet file, written in order of doc_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import read_columns, slices, texts_of
from failcast.llm.tokens import library_encoder, tokenizer_file
from failcast.operators.joins import join_small
from failcast.session import scratch_dir

BLOCK = 512  # bits between two stored counts

FILE_SCHEMA = ("shard int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
               "planes array<binary>, ones array<binary>")
FILE_ARROW = pa.schema([("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                        ("ones", pa.list_(pa.binary()))])
TOKEN_SCHEMA = "shard int, doc_id long, start long, n_tokens long, ids binary"


@dataclass
class WaveletMatrix:
    """Bit rows of ``size`` ids, packed from the lowest bit, and the ones before each block."""

    size: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ones = [], []
        for digit in reversed(range(bits)):
            one = (rest & rest.dtype.type(1 << digit)) != 0
            packed = np.packbits(one, bitorder="little")
            planes.append(packed)
            blocks = np.zeros(math.ceil(len(packed) / (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            blocks[:len(packed)] = packed
            counts = np.bitwise_count(blocks.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            rest = np.concatenate([rest[~one], rest[one]])
        return cls(len(ids), planes, ones)

    def zeros(self, row: int) -> int:
        return self.size - int(self.ones[row][-1])

    def _ones_before(self, row: int, at: int) -> int:
        block = at // BLOCK
        part = self.planes[row][block * BLOCK // 8:(at + 7) // 8].copy()
        if at % 8 and len(part):
            part[-1] &= (1 << at % 8) - 1
        return int(self.ones[row][block]) + int(np.bitwise_count(part).sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        token = 0
        for row in range(len(self.planes)):
            one = self.planes[row][at // 8] >> at % 8 & 1
            before = self._ones_before(row, at)
            at = self.zeros(row) + before if one else at - before
            token = token << 1 | int(one)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand in the last order."""
        lo, hi = 0, end
        for row, digit in enumerate(reversed(range(len(self.planes)))):
            a, b = self._ones_before(row, lo), self._ones_before(row, hi)
            lo, hi = (self.zeros(row) + a, self.zeros(row) + b) if token >> digit & 1 else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (everywhere, by default)."""
        if token >> len(self.planes):
            return 0
        lo, hi = self._range(token, self.size if end is None else end)
        return hi - lo

    def _select(self, row: int, one: bool, nth: int) -> int:
        """Position in ``row`` of its ``nth`` one or zero, from 0."""
        ones = self.ones[row].astype(np.int64)
        before = ones if one else np.arange(len(ones), dtype=np.int64) * BLOCK - ones
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[row][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``token``, from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        at = self._range(token, self.size)[0] + nth
        for row in reversed(range(len(self.planes))):
            one = bool(token >> len(self.planes) - 1 - row & 1)
            at = self._select(row, one, at - self.zeros(row) if one else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in their first order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for digit, row in enumerate(reversed(range(len(self.planes)))):
            one = np.unpackbits(self.planes[row], count=self.size, bitorder="little").view(bool)
            before, zeros = np.empty_like(ids), self.zeros(row)
            before[~one] = ids[:zeros]
            before[one] = ids[zeros:] | kind(1 << digit)
            ids = before
        return ids


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(x, np.uint8) for x in row["planes"]],
                         [np.frombuffer(x, np.uint32) for x in row["ones"]])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2,
                      shard_bytes: int = 16 << 20) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``, one wavelet matrix per shard.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Shards hold about ``shard_bytes`` of text; their number follows from the size of
    the corpus.  Repeated rows are written as often as they occur, next to each
    other; other columns are ignored.  An empty table writes no shard.
    """
    definition = open(tokenizer, encoding="utf-8").read()
    end = np.uint32(end_id).tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(definition, "")
        doc_ids, sizes, ids = [], [], []
        for part in slices(batches, "text"):
            doc_ids += part.column("doc_id").to_pylist()
            found = encode(texts_of(part, "text"))
            sizes += [len(x) // 4 + 1 for x in found]
            ids.append(np.frombuffer(end.join([*found, b""]), np.uint32))
        if doc_ids:
            ids = np.concatenate(ids)
            matrix = WaveletMatrix.build(ids, max(1, int(ids.max()).bit_length()))
            row = {"shard": TaskContext.get().partitionId(), "n_tokens": len(ids), "doc_ids": doc_ids,
                   "doc_ends": np.cumsum(sizes), "planes": [x.tobytes() for x in matrix.planes],
                   "ones": [x.tobytes() for x in matrix.ones]}
            yield pa.record_batch([pa.array([row[f.name]], f.type) for f in FILE_ARROW], schema=FILE_ARROW)

    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = docs.repartitionByRange(max(1, math.ceil(size / shard_bytes)), "doc_id")
    shards.sortWithinPartitions("doc_id").mapInArrow(build, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers.  The ids before a shard are a
    running sum over one small row per shard.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _matrix(row).tokens()
                doc_ids, ends = row["doc_ids"], np.array(row["doc_ends"])
                starts = np.concatenate([[0], ends[:-1]])
                for lo in range(0, len(ends), 4096):
                    a, b = starts[lo:lo + 4096], ends[lo:lo + 4096]
                    data = [ids[x:y].astype(np.uint32).tobytes() for x, y in zip(a, b)]
                    yield pa.record_batch(
                        [pa.array([row["shard"]] * len(data), pa.int32()), pa.array(doc_ids[lo:lo + 4096], pa.int64()),
                         pa.array(a), pa.array(b - a), pa.array(data, pa.binary())],
                        names=["shard", "doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    docs = files.select("shard", "n_tokens", "doc_ids", "doc_ends", "planes", "ones").mapInArrow(unpack, TOKEN_SCHEMA)
    placed = join_small(docs, base, ["shard"], rows=files.count())  # ids stay where they were read
    return placed.select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: position, length and checksum of each."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_columns(spark, sf_dir, "documents", "doc_id", "text"),
                      str(tokenizer_file("word_bpe_49k.json")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
