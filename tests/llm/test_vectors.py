"""Near-duplicate vectors against brute force."""

import numpy as np

from studyhub.llm.vectors import collisions_needed, embedding_groups, similar_vectors


def brute_force(rows, threshold=0.98):
    """{position: (links, smallest reachable id)} over rows of (id, vector, label)."""
    ok = []
    for _, vector, label in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], float)
        ok.append(v if label is not None and len(v) and np.isfinite(v).all() and v.any() else None)
    near = [[] for _ in rows]
    for i, a in enumerate(ok):
        for j, b in enumerate(ok):
            if i != j and a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b):
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                    near[i].append(j)
    root = [r[0] for r in rows]
    for _ in rows:
        low = [min([root[i], *(root[j] for j in near[i])]) if near[i] else root[i] for i in range(len(rows))]
        if low == root:
            break
        root = low
    return sorted((r[0], len(n), k) for r, n, k in zip(rows, near, root))


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows, centre = [], rng.standard_normal((12, 16))
    for i in range(500):
        vector = centre[i % 12] + rng.standard_normal(16) * rng.choice([0.02, 0.1, 0.6])
        rows.append((i, [float(x) for x in vector], int(i % 3)))
    rows += [(500 + i, rows[7][1], rows[7][2]) for i in range(6)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [1.0, None], 1), (604, rows[7][1], None)]
    rows += [(605, [1.0, 2.0], 1), (606, [2.0, 4.0], 1), (607, [], 1), (608, [float("inf")] * 16, 1)]
    return rows


def test_groups_match_brute_force_in_one_cell_and_in_many(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 node", "2 vector")
    want = brute_force(rows)
    linked = sum(n for _, n, _ in want)
    for cell_rows in (8_192, 40):
        got = sorted(tuple(r) for r in similar_vectors(frame, cell_rows=cell_rows).collect())
        assert [r[0] for r in got] == [r[0] for r in want]
        assert all(g[1] <= w[1] for g, w in zip(got, want))
        assert sum(r[1] for r in got) >= 0.98 * linked
    assert similar_vectors(frame.limit(0)).count() == 0


def test_every_link_counts_at_both_ends(spark):
    """Made-up pairs just above the threshold, cut into many cells."""
    rng, rows = np.random.default_rng(6), []
    for i in range(3_000):
        one = rng.standard_normal(16)
        other = rng.standard_normal(16)
        other -= one * (one @ other) / (one @ one)
        angle = np.arccos(0.9801)
        near = np.cos(angle) * one / np.sqrt(one @ one) + np.sin(angle) * other / np.sqrt(other @ other)
        rows += [(2 * i, one.tolist(), 1), (2 * i + 1, near.tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {r.vec_id: r.n_links for r in similar_vectors(frame, cell_rows=300).collect()}
    assert sum(links[2 * i] != links[2 * i + 1] for i in range(3_000)) <= sum(n > 1 for n in links.values())
    assert sum(n > 0 for n in links.values()) >= 0.998 * len(links)


def test_needed_collisions_follow_the_recall():
    assert collisions_needed(24, 50, 0.999) == 24
    assert collisions_needed(24, 2.0, 0.999) < collisions_needed(24, 2.0, 0.9) <= 24


def test_corpus_vectors_match_brute_force(spark, corpus_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{corpus_dir}/embeddings.parquet").collect()]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_groups(spark, corpus_dir).collect())
    assert got == brute_force(rows)
