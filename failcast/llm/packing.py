"""Packing documents into training sequences by the sum-of-squares rule.

Documents arrive one after another in every task.  ``counts[h]`` is the number
of open sequences filled up to ``h`` tokens.  A document of ``s`` tokens goes
into the level ``h`` (or a new sequence) for which the sum of the squared
counts afterwards is smallest; this keeps the levels mixed, so that later
documents find a sequence they fill exactly.

Documents longer than a sequence give off whole sequences first.  When too
many sequences are open, and at the end of a task, the emptiest ones are cut
up to fill the fullest.  What is left at the end of a task (less than one
sequence) is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.llm.tables import read_columns, slices, texts_of
from failcast.llm.tokens import byte_level_encoder, tokenizer_file

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")
NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
ID_BYTES = 4

# A piece of a document: its id, the ids before it, its packed ids, the document's ids in all.
Piece = tuple[int, int, bytes, int]


class LevelPacker:
    """Fills sequences of ``capacity`` ids; ``done`` collects (sequence, pieces in order)."""

    def __init__(self, capacity: int, most_open: int = 1024):
        self.capacity, self.most_open = capacity, most_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0
        self.done: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The fill level that takes ``size`` ids at the least sum of squared counts; 0 is a new sequence."""
        here = self.counts[1:self.capacity - size + 1]
        if not here.size:
            return 0
        there = self.counts[1 + size:]
        change = np.where(here > 0, 2 * (there - here) + 2, np.iinfo(np.int64).max)
        if here[-1]:
            change[-1] -= 1  # a full sequence is no longer counted
        best = change.size - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        return best + 1 if change[best] <= 2 * self.counts[size] + 1 else 0

    def add(self, doc_id: int, ids: bytes) -> None:
        total, whole = len(ids) // ID_BYTES, self.capacity * ID_BYTES
        cut = len(ids) - len(ids) % whole
        self.done += [[(doc_id, at // ID_BYTES, ids[at:at + whole], total)] for at in range(0, cut, whole)]
        if cut < len(ids):
            piece = (doc_id, cut // ID_BYTES, ids[cut:], total)
            size = total - piece[1]
            level = self.level_for(size)
            self._put(self._take(level) if level else [], level, piece, size)
            if self.n_open > self.most_open:
                self.fill_up()

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, pieces: list[Piece], level: int, piece: Piece, size: int) -> None:
        pieces.append(piece)
        if level + size == self.capacity:
            self.done.append(pieces)
        else:
            self.counts[level + size] += 1
            self.n_open += 1
            self.open[level + size].append(pieces)

    def fill_up(self) -> None:
        """Cut up the emptiest open sequences to fill the fullest, until one is open at most."""
        rest = sorted(((level, x) for level, those in self.open.items() for x in those), key=lambda x: x[0])
        self.open.clear()
        self.counts[:] = 0
        self.n_open = 0
        loose: list[Piece] = []
        low = 0
        while rest[low:]:
            level, pieces = rest.pop()
            while level < self.capacity and (loose or rest[low:]):
                if not loose:
                    loose = rest[low][1]
                    low += 1
                doc_id, start, ids, total = loose.pop()
                room = (self.capacity - level) * ID_BYTES
                pieces.append((doc_id, start, ids[:room], total))
                level += min(room, len(ids)) // ID_BYTES
                if len(ids) > room:
                    loose.append((doc_id, start + room // ID_BYTES, ids[room:], total))
            if level == self.capacity:
                self.done.append(pieces)
            else:
                loose = pieces
        size = sum(len(p[2]) for p in loose) // ID_BYTES
        if size:
            self.counts[size] = self.n_open = 1
            self.open[size].append(loose)

    def finish(self) -> None:
        """Close every sequence; the last one is cut into lengths that are powers of two."""
        self.fill_up()
        for size, those in list(self.open.items()):
            for loose in those:
                while size:
                    part, room = [], (1 << size.bit_length() - 1) * ID_BYTES
                    size -= room // ID_BYTES
                    while room:
                        doc_id, start, ids, total = loose.pop()
                        part.append((doc_id, start, ids[:room], total))
                        if len(ids) > room:
                            loose.append((doc_id, start + room // ID_BYTES, ids[room:], total))
                        room -= min(room, len(ids))
                    self.done.append(part)
        self.open.clear()


def _rows(done: list[list[Piece]], first: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in NAMES]
    for sequence, pieces in enumerate(done, first):
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            for column, value in zip(columns, (doc_id, start, length, total, sequence, offset, ids)):
                column.append(value)
            offset += length
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file of the byte-level kind.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed as often as they occur; other columns are ignored.
    Returns one row per piece of a document: doc_id, start (ids of the document
    before the piece), length, doc_tokens, sequence_id, offset (in the sequence)
    and ids (little-endian unsigned 32-bit).  No rows in, no rows out.  Sequences
    are filled within a task, so no row is shuffled and memory holds the open
    sequences only.
    """
    definition = open(tokenizer, encoding="utf-8").read()
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_level_encoder(definition), LevelPacker(capacity)
        sequence = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text"):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts_of(part, "text"))):
                packer.add(doc_id, ids + end)
            yield _rows(packer.done, sequence)
            sequence += len(packer.done)
            packer.done = []
        packer.finish()
        yield _rows(packer.done, sequence)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 ids: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(read_columns(spark, sf_dir, "documents", "doc_id", "text"),
                            str(tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
