"""Hard negatives against a plain search over all rows."""

import math
import random

from failcast.llm import negatives


def expected(rows, is_anchor, positives=5, most=10):
    """rows: vec_id -> (label, vector)."""
    out = set()
    for anchor in filter(is_anchor, rows):
        label, own = rows[anchor]
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(own, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(i, s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score][:most]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PAIRS", 64)  # several steps within a block
    rng = random.Random(2)
    rows = {i: (rng.randrange(3), [float(rng.randrange(-9, 30)) for _ in range(rng.choice([4, 4, 4, 3]))]) for i in range(400)}
    rows |= {i: (1, [5.0, 5.0, 5.0, 5.0]) for i in range(400, 480)}  # many copies, many ties
    rows |= {i: (2, [4.0, 4.0, 4.0, 4.0]) for i in range(480, 560)}
    rows |= {600: (7, [1.0] * 4), 620: (0, [0.0] * 4), 640: (0, []), 660: (1, [-9.0] * 4)}
    odd = [(20, 0, None), (1000, None, [1.0] * 4), (None, 1, [1.0] * 4), (5, *rows[5]), (5, 9, [99.0] * 4)]
    table = spark.createDataFrame([(i, *x, 0) for i, x in rows.items()] + [(*x, 0) for x in odd],
                                  "vec_id long, label int, vector array<double>, score int")
    got = negatives.hard_negatives(table, "vec_id % 20 = 0").collect()
    assert len(got) == len(set(got)) > 1000
    assert set(map(tuple, got)) == expected(rows, lambda i: i % 20 == 0)
    assert negatives.hard_negatives(table.limit(0), "true").collect() == []


def test_query_over_embeddings(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.3, 0.3) for _ in range(6)], rng.randrange(10)) for i in range(500)]
    odd = [(501, [math.nan] * 6, 1), (502, [None, *[1.0] * 5], 1), (503, [math.inf] * 6, 1), (504, None, 1), (505, [1.0] * 6, None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    got = negatives.embedding_negatives(spark, str(tmp_path)).collect()
    assert set(map(tuple, got)) == expected(whole, lambda i: i % 100 == 0) and len(got) > 100
