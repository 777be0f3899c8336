"""Scores of texts by an n-gram language model with stupid backoff.

The model is a table of n-gram counts over all documents, partitioned by a hash
of the n-gram.  Documents are gathered in blocks; a block lists its distinct
n-grams, these are joined with the count table, and the counts come back to the
block, where each token is scored:

    S(w | context) = count(context w) / count(context)   if the n-gram occurs,
                     0.4 * S(w | shorter context)        otherwise.

A document's own n-grams are taken off the counts when it is scored, so all other
documents count and no text vouches for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from failcast.llm.tables import materialise, read_columns, slices, texts_of
from failcast.llm.tokens import byte_level_encoder, tokenizer_file

BACKOFF = 0.4
BLOCK_BYTES = 12 << 20  # of text in two blocks of documents, about
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SCHEMA = "block long, doc_ids array<long>, ends array<long>, tokens binary"


def ngrams(tokens: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams that end at each token; 0 where the document has no such n-gram.

    A key is the tokens, 16 bits each, below a one.
    """
    keys = np.ones(len(tokens), np.uint64)
    for back in range(order - 1, -1, -1):
        keys <<= np.uint64(16)
        keys[back:] |= tokens[:len(tokens) - back]
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(tokens)) - np.repeat(starts, ends - starts)
    keys[place < order - 1] = 0
    return keys


def _blocks(docs: DataFrame, definition: str) -> DataFrame:
    """Documents as token ids, gathered in blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition)
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[list, list, list]] = [([], [], []), ([], [], [])]

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for at, (doc_ids, sizes, tokens) in enumerate(held):
                if doc_ids:
                    held[at] = [], [], []
                    number += 1
                    row = (number, doc_ids, np.cumsum(sizes), np.concatenate(tokens).astype(np.uint16).tobytes())
                    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
                    yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)],
                                          names=["block", "doc_ids", "ends", "tokens"])

        size = 0
        for part in slices(batches, "text"):
            texts = texts_of(part, "text")
            size += sum(map(len, texts))
            for i, (doc_id, ids) in enumerate(zip(part.column("doc_id").to_pylist(), encode(texts))):
                doc_ids, sizes, tokens = held[i % 2]
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4)
                tokens.append(np.frombuffer(ids, np.uint32))
            if size > BLOCK_BYTES:
                yield from blocks()
                size = 0
        yield from blocks()

    return materialise(docs.select("doc_id", "text").mapInArrow(gather, BLOCK_SCHEMA), "token-blocks")


def _distinct(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of all orders in a block, their counts, and the tokens."""
    tokens, ends = np.frombuffer(row["tokens"], np.uint16), np.array(row["ends"])
    keys = np.sort(np.concatenate([ngrams(tokens, ends, n) for n in range(1, order + 1)]))
    keys = keys[np.searchsorted(keys, 1):]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if keys.size else np.zeros(0, int)
    return keys[first], np.diff(first, append=keys.size).astype(np.uint32), tokens


def _repeats(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    order = np.argsort(values)
    first = np.flatnonzero(np.diff(values[order], prepend=-1))
    lengths = np.diff(first, append=len(values))
    repeats = np.empty(len(values), np.int64)
    repeats[order] = np.repeat(lengths, lengths)
    return repeats


def _owner(keys: np.ndarray, partitions: int) -> np.ndarray:
    return (keys * MIX >> np.uint64(33)) % np.uint64(partitions)


def score_texts(docs: DataFrame, tokenizer: str, order: int = 3, partitions: int | None = None) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by the n-gram counts of all other rows.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file with fewer than 2**16
    ids; ``order`` is 3 at most.  Returns doc_id, n_tokens, log_score (sum of log10 S)
    and perplexity.  A token that all others lack counts as seen once.  Null and
    empty texts have no tokens, a log_score of 0 and no perplexity.  Repeated rows are
    counted and scored as often as they occur; other columns are ignored.
    """
    blocks = _blocks(docs, open(tokenizer, encoding="utf-8").read())
    partitions = partitions or max(64, blocks.count())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a block has of each partition of the count table."""
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, _ = _distinct(row, order)
                owner = _owner(keys, partitions)
                by_owner = np.argsort(owner, kind="stable")
                numbers, starts = np.unique(owner[by_owner], return_index=True)
                yield pa.record_batch(
                    [pa.array(numbers.astype(np.int32)), pa.array([row["block"]] * len(numbers), pa.int64()),
                     pa.array([x.tobytes() for x in np.split(keys[by_owner], starts[1:])][:len(numbers)], pa.binary()),
                     pa.array([x.tobytes() for x in np.split(counts[by_owner], starts[1:])][:len(numbers)], pa.binary())],
                    names=["owner", "block", "keys", "counts"])

    def answer(part: pa.Table) -> pa.Table:
        """Add up a partition of the count table and look up what every block has asked for."""
        asked = [np.frombuffer(x, np.uint64) for x in part["keys"].to_pylist()]
        keys = np.concatenate(asked)
        by_key = np.argsort(keys, kind="stable")
        keys, n = keys[by_key], np.concatenate([np.frombuffer(x, np.uint32) for x in part["counts"].to_pylist()])[by_key]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        known, n = keys[first], np.add.reduceat(n, first, dtype=np.uint64).astype(np.uint32)
        found = [n[np.searchsorted(known, x)].tobytes() for x in asked]
        return pa.table({"block": part["block"], "owner": part["owner"], "found": pa.array(found, pa.binary())})

    counts = (blocks.mapInArrow(ask, "owner int, block long, keys binary, counts binary")
              .groupBy("owner").applyInArrow(answer, "block long, owner int, found binary"))
    sizes = materialise(counts, "ngram-counts")
    total = blocks.selectExpr("coalesce(sum(octet_length(tokens) / 2), 0)").first()[0]

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        if not rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()),
                             "log_score": pa.array([], pa.float64())})
        row = rows[0]
        keys, in_block, tokens = _distinct(row, order)
        ends = np.array(row["ends"])
        lengths = np.diff(ends, prepend=0)
        found = np.empty(len(keys), np.uint32)
        by_owner = np.argsort(_owner(keys, partitions), kind="stable")
        parts = sorted(zip(answers["owner"].to_pylist(), answers["found"].to_pylist()))
        found[by_owner] = np.frombuffer(b"".join([x for _, x in parts]), np.uint32)
        del by_owner, parts

        def log_scores(some: np.ndarray, upto: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            """The scores of some documents, given their tokens, where each ends and how long it is."""
            document = np.repeat(np.arange(len(sizes)), sizes)

            def count(n: int) -> np.ndarray:
                """How often the n-gram at each token occurs in all other documents."""
                grams = ngrams(some, upto, n)
                at = np.searchsorted(keys, grams)
                own = np.ones(len(some), np.int64)
                repeated = np.flatnonzero((grams > 0) & (in_block[at] > 1))
                own[repeated] = _repeats(document[repeated] * len(keys) + at[repeated])
                return np.where(grams > 0, found[at] - own, 0)

            shorter = count(1)
            scores = np.maximum(shorter, 1) / np.maximum(total - sizes, 1)[document]
            for n in range(2, order + 1):
                longer = count(n)
                context = np.concatenate([[0], shorter[:-1]])
                scores = np.where(longer > 0, longer / np.maximum(context, 1), BACKOFF * scores)
                shorter = longer
            sums = np.concatenate([[0.0], np.cumsum(np.log10(scores))])
            return sums[upto] - sums[upto - sizes]

        sums = np.zeros(len(ends))
        for docs in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends >> 19)) + 1):  # about 2**19 tokens at a time
            start, end = ends[docs[0]] - lengths[docs[0]], ends[docs[-1]]
            if start < end:
                sums[docs] = log_scores(tokens[start:end], ends[docs] - start, lengths[docs])
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": lengths, "log_score": sums})

    scored = (blocks.groupBy("block").cogroup(sizes.groupBy("block"))
              .applyInArrow(score, "doc_id long, n_tokens long, log_score double"))
    return scored.selectExpr("doc_id", "n_tokens", "log_score",
                             "CASE WHEN n_tokens > 0 THEN pow(10, -log_score / n_tokens) END AS perplexity")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and perplexity of all documents under a trigram model of the corpus."""
    return score_texts(read_columns(spark, sf_dir, "documents", "doc_id", "text"),
                       str(tokenizer_file("byte_bpe_50k.json")))
