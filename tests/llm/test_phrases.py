"""Collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from failcast.llm import phrases


def expected(rows, support, most=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= support}
    inner = {}
    for (lang, words), n in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    inner[lang, words[i:j]] = max(n, inner.get((lang, words[i:j]), 0))
    found = {}
    for (lang, words), a in frequent.items():
        if inner.get((lang, words), 0) < a:
            n = totals[lang]
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (le * r), k, le, r) for k, (le, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return [(lang, rank, p.decode(), -a, left, right, n, -score) for lang, x in sorted(found.items())
            for rank, (score, a, p, left, right, n) in enumerate(sorted(x)[:most], 1)]


@pytest.fixture
def texts():
    rng = random.Random(4)
    kinds = ["the", "New", "york", "city", "of", "É", "new", "a b", "日本", "x-y"]
    fixed = ["New York city hall of the", "日本 É x-y", "of of of of of of of"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(kinds) for _ in range(rng.randrange(60))]
        return "".join(p + rng.choice([" "] * 8 + [".", "\t", ",  ", "\n", "\r\n", " ; "]) for p in parts)

    rows = [(text(), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" \t.\n", "fr"), ("one two", "fr"), ("of the " * 5000, "en")] + [("copy of the same text", "de")] * 40


@pytest.mark.parametrize("size, bits", [(1, 20), (1 << 20, 16)])
def test_collocations_equal_plain_counting(spark, monkeypatch, texts, size, bits):
    monkeypatch.setattr(phrases, "SLICE", size)
    monkeypatch.setattr(phrases, "MARK_BITS", bits)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        docs = spark.createDataFrame([(*x, 0) for x in texts], "text string, lang string, n int").repartition(4)
        for most in (None, 7):
            got = phrases.mine_collocations(docs, support=30, most=most).orderBy("lang", "rank").collect()
            assert list(map(tuple, got)) == expected(texts, 30, most)
        assert phrases.mine_collocations(docs.limit(0)).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_longer_phrases_are_counted_only_if_their_parts_are_frequent(spark):
    rows = [(f"new york city{i} is big", "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    marks = np.full((1 << phrases.MARK_BITS) // 8, 255, np.uint8)  # as if every phrase was frequent in some shard
    frequent = spark.createDataFrame([("new", "en"), ("york", "en"), ("is", "en"), ("big", "en")], "text string, lang string")
    known = phrases.mark_phrases(frequent, 0, 1)
    counted = {r["phrase"] for r in phrases._count_phrases(docs, 2, marks, known).collect()}
    assert counted == {"new york", "is big"}


def test_query_over_documents(spark, tmp_path, texts):
    spark.createDataFrame(texts, "text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    got = phrases.corpus_collocations(spark, str(tmp_path)).orderBy("lang", "rank").collect()
    assert list(map(tuple, got)) == expected(texts, 100) and len(got) > 10
