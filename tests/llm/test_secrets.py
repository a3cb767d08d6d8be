"""Credentials in texts and the ledger that spares known contents. All credentials here are made up for the tests."""

import hashlib
import random
import re

from studyhub.llm.secrets import RULES, document_secrets, scan_versions
from studyhub.session import fresh_dir

PLAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    found = []
    for place, (kind, (pattern, group, fewest)) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= fewest:
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


def made_up_texts():
    rng = random.Random(8)
    bits = ["token", "Password", "API_KEY", "secret", " ", "  ", ":", "=", '"', "'", "abc", "Zz9+/", "_.-", "AKIA", "QWERTY123456", "é😀", "\n", "0f" * 13, "ab12"]
    texts = [None, "", "token=token=abcdef", "secret=token: abcdef", "a" * 23, "a" * 24 + "g" + "b" * 30, "AKIA" * 5, "pass" * 9, "token" + " " * 5000 + "x"]
    return texts + ["".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(400)]


def test_base_rules_match_plain_expressions(spark):
    texts = made_up_texts()
    versions = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, blob binary")
    found = scan_versions(versions, fresh_dir(spark, "ledger"))
    got = {r.doc_id: [tuple(f) for f in r.findings if f.kind in PLAIN] for r in found.collect()}
    # Places count from one.
    assert got == {i: [(s, place + 1, kind, e) for s, place, kind, e in plain_spans(t)] for i, t in enumerate(texts)}


def test_known_contents_are_not_scanned_again(spark):
    ledger = fresh_dir(spark, "ledger")
    first = spark.createDataFrame([(1, "token=abcdef1"), (2, "token=abcdef1"), (None, "nothing"), (3, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, len(r.findings)) for r in scan_versions(first, ledger).collect()))
    assert rows == [(0, 0), (1, 1), (2, 1), (3, 0)]
    scanned = lambda: sorted((len(r.rules), len(r.findings)) for r in spark.read.parquet(ledger).collect())
    assert len(scanned()) == 3
    more = first.union(spark.createDataFrame([(9, "api_key: zzzzzz"), (8, "api_key: zzzzzz")], first.schema))
    assert scan_versions(more, ledger).count() == 6
    assert len(scanned()) == 4
    changed = dict(RULES, assign=(2, r"(?i:token)=([a-z]++)", 1, 3))
    again = {r.doc_id: [f.end for f in r.findings] for r in scan_versions(first, ledger, rules=changed).collect()}
    assert again == {1: [12], 2: [12], None: [], 3: []}
    assert scanned()[:3] == [(1, 0), (1, 0), (1, 1)]
    assert scan_versions(first.limit(0), fresh_dir(spark, "ledger")).count() == 0


def test_corpus_digest(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    for r in document_secrets(spark, corpus_dir).collect():
        spans = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[2] == k for s in spans) for k in PLAIN]
