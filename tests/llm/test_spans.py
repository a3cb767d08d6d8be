"""Positions and replacements in texts with very many matches, against plain expressions."""

import random
import re
import time

from pyspark.sql import functions as F

from studyhub.llm.spans import match_spans, replaced


def test_spans_and_their_surroundings(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["ab12cd34", "x", "é", "😀", "\n", " "]) for _ in range(rng.randrange(60))) for _ in range(300)] + ["", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for r in frame.select("n", "text", match_spans(F.col("text"), "[a-d0-9]{8}", 24).alias("found")).collect():
        want = [(m.start(), m.end(), m[0], r.text[max(0, m.start() - 24) : m.start()], r.text[m.end() : m.end() + 1]) for m in re.finditer("[a-d0-9]{8}", r.text or "")]
        assert [tuple(f) for f in r.found or []] == want


def test_replaced_spans(spark):
    def plain(text, spans):
        out, covered = "", 0
        for start, end, label in spans:
            if start >= covered:
                out += text[covered:start] + label
            covered = max(covered, end)
        return out + text[covered:]

    rng, rows = random.Random(2), []
    for n in range(200):
        text = "".join(rng.choice("abé😀\n") for _ in range(rng.choice([5, 900, 1000, 3500])))
        starts = sorted(rng.randrange(len(text)) for _ in range(rng.choice([0, 1, 3, 40])))
        rows.append((text, [(s, min(len(text), s + rng.randrange(1, 60)), f"[{i}]") for i, s in enumerate(starts)]))
    frame = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int,label:string>>")
    got = frame.select("text", "spans", replaced(F.col("text"), F.col("spans")).alias("out")).collect()
    assert all(r.out == plain(r.text, r.spans) for r in got)


def test_time_follows_the_number_of_matches(spark):
    def seconds(matches):
        text = F.repeat(F.lit("token=abcdef "), F.lit(matches) + F.col("id").cast("int"))
        found = spark.range(1).select(text.alias("text")).select("text", match_spans(F.col("text"), "token=[a-z]+", 4).alias("s"))
        labelled = F.transform("s", lambda s: F.struct(s["start"], s["end"], F.lit("_").alias("label")))
        began = time.monotonic()
        row = found.select(F.size("s").alias("n"), F.element_at("s", -1).alias("last"), F.length(replaced(F.col("text"), labelled)).alias("left")).first()
        assert (row.n, row.last.end, row.left) == (matches, 13 * matches - 1, 2 * matches)
        return time.monotonic() - began

    seconds(100)
    few, many = (min(seconds(n) for _ in range(3)) for n in (25_000, 100_000))
    assert many < 8 * few + 0.5
