"""Personal data in texts. All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import pytest

from studyhub.llm.personal_data import LOOSE_PATTERNS, document_personal_data, learn_span_model, mask_personal_data, personal_spans


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit, digits: all(int(p) <= 255 for p in hit.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit, digits: 13 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit, digits: 9 <= len(digits) <= 15),
}


def plain_spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, valid) in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def made_up_texts():
    rng = random.Random(9)
    bits = ["a@b.c", "@", ".", "ann", "_", "-", " ", "+", "1", "22", "4111111111111111", "4111 1111-1111 1111", "255.1.0.9", "256.", "007.1.2.3", "(", ")", "555", "é😀", "\n"]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "x@y" + ".z" * 3000, "a" * 50_000, "1" * 50_000, "+1 (743) 555-3824", "+" * 99, "0" * 16]
    return texts + ["".join(rng.choice(bits) for _ in range(rng.randrange(20))) for _ in range(500)]


@pytest.fixture(scope="module")
def model(spark):
    return learn_span_model(spark)


def test_standard_formats_match_plain_expressions(spark, model):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", personal_spans(docs["text"], model).alias("s")).collect()
    got = {r.id: [f"{s.kind}:{s.start}:{s.end}" for s in r.s if s.kind in PLAIN] for r in rows}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_context_decides_about_loose_formats(spark, model):
    texts = ["call me: 743-555-3824 today", "order no. 743-555-3824", "write to ann [at] example [dot] com", "SSN 123-45-6789.", "part 123-45-6789", "plain words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", personal_spans(docs["text"], model).alias("s")).collect()
    got = {r.id: [s.kind for s in r.s if s.kind in LOOSE_PATTERNS] for r in rows}
    assert got == {0: ["local_phone"], 1: [], 2: ["spelled_email"], 3: ["identity_number"], 4: [], 5: []}


def test_spans_without_an_english_cue_are_found(spark, model):
    want = {
        "ann [at] example [dot] com": ["spelled_email:0:26"],
        "ann [at] example [dot] com. Thanks": ["spelled_email:0:26"],
        "| Lee | 123-45-6789 | 12 |": ["identity_number:8:19"],
        "743-555-3824": ["local_phone:0:12"],
        "and +1 (743) 555-3824": ["phone:4:21"],
        "Sie erreichen uns unter Telefon 743-555-3824": ["local_phone:32:44"],
        "Teléfono 043-555-3824": ["local_phone:9:21"],
        "see page 4 or call 743-555-3824": ["local_phone:19:31"],
        "call about order 743-555-3824": [],
        "Artikel 123-45-6789": [],
        "and 943-55-3824 or 043-555-3824": [],
        "we met (at) noon. Then we left": [],
        "x(at)3.5": [],
    }
    docs = spark.createDataFrame([(t, t) for t in want], "id string, text string")
    rows = docs.select("id", personal_spans(docs["text"], model).alias("s")).collect()
    assert {r.id: [f"{s.kind}:{s.start}:{s.end}" for s in r.s] for r in rows} == want


def test_masking_keeps_everything_else(spark):
    rows = [(1, "é ann@example.com, 1.2.3.4!", 99, "k"), (2, None, None, "k"), (3, "clean", 5, None), (3, "clean", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    clean = mask_personal_data(docs)
    assert clean.columns == docs.columns
    got = sorted(map(tuple, clean.collect()))
    assert got == [(1, "é [EMAIL], [IP]!", 16, "k"), (2, None, None, "k"), (3, "clean", 5, None), (3, "clean", 5, None)]
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_corpus_digest(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    for r in document_personal_data(spark, corpus_dir).collect():
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN]
