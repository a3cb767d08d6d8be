"""Benchmark passages in documents, against a brute-force statement of the rule."""

import hashlib
import random
import re

from studyhub.llm.decontamination import document_contamination, drop_contaminated, with_benchmark_passages


def plain_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items, window=13):
    runs = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            runs.setdefault(tuple(words[i : i + length]), set()).add(str(item))
    lengths = {len(r) for r in runs}
    out = []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if owners := runs.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= owners
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out)


def small_case():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "and", "Été", "x1", "blue", "red", "9"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 2, 3, 12, 13, 14, 40])))) for i in range(25)]
    items += [(77, None), (78, items[3][1]), (79, "...")]
    docs = [(0, None), (1, ""), (2, "Unrelated text only"), (3, "ÉTÉ")]
    for i in range(4, 60):
        parts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3)]
        if i % 2:
            parts.insert(1, rng.choice(items)[1] or "")
        docs.append((i, "-".join(parts)))
    return docs, items


def test_agrees_with_brute_force_in_one_block_and_in_several(spark):
    docs, items = small_case()
    docs += [(100 + i, t) for i, t in docs[:30]]
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (10_000, 120, 40):
        found = with_benchmark_passages(frame, benchmark, block_words=block_words).collect()
        got = sorted((r.doc_id, r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in found)
        assert got == brute_force(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a b c"), (1, "x a b c"), (2, "a b")], "doc_id long, text string")
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [2]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_corpus_agrees_with_brute_force(spark, corpus_dir):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{corpus_dir}/{name}.parquet").collect()]
    want = [
        (d, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0 and 20 * hit >= n)
        for d, n, hit, items in brute_force(read("documents"), read("benchmark"))
    ]
    assert sorted(tuple(r) for r in document_contamination(spark, corpus_dir).collect()) == want
    assert any(w[5] for w in want)


def test_other_columns_keep_their_names_and_values(spark):
    rows = [(1, "some clean text", 5), (2, "one two three", 6), (3, None, 7), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages int").selectExpr("*", "1 row", "2 passages_found_0", "3 n_words")
    kept = drop_contaminated(docs, spark.createDataFrame([("a", "one two three")], "item_id string, text string"))
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == [(1, "some clean text", 5, 1, 2, 3)] + [(3, None, 7, 1, 2, 3)] * 2
