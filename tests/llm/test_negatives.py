"""Hard negatives against a plain search that compares everything."""

import math

import numpy as np

from studyhub.llm import negatives
from studyhub.llm.negatives import ThresholdIndex, embedding_negatives, hard_negatives


def plain_search(rows, is_anchor, positives=5, others=10):
    usable = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[key] = min(row, usable.get(key, row))
    found = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = [(-sum(a * b for a, b in zip(vector, v)), k, l) for k, (l, v) in usable.items() if k != anchor and len(v) == len(vector)]
        scored.sort(key=lambda r: r[:2])
        for near, positive, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [r for r in scored if r[2] != label and 30 * -near <= 100 * -r[0] <= 90 * -near][:others]
            found += [(anchor, positive, n, k, -near, -s) for n, (s, k, _) in enumerate(hard, 1)]
    return sorted(found)


def made_up_rows():
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 20) / 4 + (i % 5) * 0.1], int(rng.integers(0, 3))) for i in range(400)]
    rows += [rows[20], rows[40], (20, [2.0] * 20, 1), (900, None, 1), (901, [1.0, None], 1), (920, [0.0] * 20, 1), (921, rows[3][1], None)]
    return rows + [(None, rows[3][1], 1), (940, [1.0, 2.0], 1), (941, [1.0, 1.9], 1), (942, [1.0, 1.2], 2), (943, [], 1), (960, [float("nan")] * 20, 1)]


def test_small_rows_match_plain_search(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 score", "2 row", "3 windows")
    want = plain_search(rows, lambda key: key % 20 == 0)
    got = sorted(tuple(r) for r in hard_negatives(frame, "vec_id % 20 = 0").collect())
    assert got == want and len(want) > 500
    monkeypatch.setattr(negatives, "ROW_BLOCK", 90)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    assert sorted(tuple(r) for r in hard_negatives(frame, "vec_id % 20 = 0").collect()) == want
    large = [(k, v and [x and x * 1e5 for x in v], l) for k, v, l in rows]
    got = hard_negatives(spark.createDataFrame(large, "vec_id long, embedding array<double>, label int"), "vec_id % 20 = 0")
    assert sorted(tuple(r) for r in got.collect()) == plain_search(large, lambda key: key % 20 == 0)
    assert hard_negatives(frame.limit(0), "vec_id % 20 = 0").count() == 0
    assert hard_negatives(frame.where("label = 1"), "vec_id % 20 = 0").count() == 0


def test_index_finds_all_pairs_above_a_threshold_and_leaves_tails_out():
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((500, 48)) * np.linspace(60, 1, 48)).astype(np.int64)
    queries, exact = rows[:40], rows[:40] @ rows.T
    length = np.sqrt((queries**2).sum(axis=1))
    for share in (0.9, 0.5, 0.0):
        lowest = share * length * length.mean()
        index = ThresholdIndex(rows, share * length.mean() * (1 - 1e-12))
        query, row, score = index.matches(queries, lowest)
        assert set(zip(query, row)) == set(zip(*np.nonzero(exact >= lowest[:, None])))
        assert (score == exact[query, row]).all()
        assert (index.kept.mean() < 40) == (share > 0)


def test_corpus_vectors(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    moved = [(k, v, (l + 1) % 10 if l is not None and k is not None and k % 7 == 0 else l) for k, v, l in rows]
    got = sorted(tuple(r) for r in embedding_negatives(spark, odd_dir).collect())
    assert got == plain_search(moved, lambda key: key % 100 == 0)
