"""Packed sequences: exact round trip of every token, full sequences, related neighbours."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from studyhub.llm.packing import ShardIndex, TokenCache, default_tokenizer, pack_documents, packed_documents

ODD_TEXTS = [
    None, "", "  \n", "It's we'll THE end.", "a\x1cb c\x1d", "e\u0301te\u0301 cafe\u0301", "x" * 3000, "1234 5,6 ²³", "中文 测试", "a<|endoftext|>b <|endoftext|>",
    "don't,stop;now... (yes) [no] {x} #tag$$$ é&&& à%%%", "ß SS İ ŉ ﬁ", "tab\tand\u00a0nbsp\u2003em", "𝒳 👩‍👩‍👧 end", "a_b c-d 'quoted' \"so\"", "Ωmega αβγ ΣΑΣ",
]


def check_round_trip(pieces, expected, size):
    """Every document's tokens lie in exactly one piece each; sequences have no gaps and are full or a power of two."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(docs) == set(expected)
    for doc_id, own in docs.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == expected[doc_id]
        assert all(p.doc_tokens == len(expected[doc_id]) and 4 * p.length == len(p.ids) for p in own)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= size and total & (total - 1) == 0


def test_cached_tokens_equal_the_tokenizers():
    plain, cache = Tokenizer.from_file(default_tokenizer()), TokenCache(default_tokenizer(), most=50)
    rng = random.Random(4)
    pool = "aé'sSt.,!0 \n\t-_中\u0301<|>ª²ĸ"
    texts = ODD_TEXTS + ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(800)]
    for at in range(0, 2 * len(texts), 7):
        some = (texts * 2)[at : at + 7]
        assert [i.tolist() for i in cache.ids(some)] == [plain.encode(t or "", add_special_tokens=False).ids for t in some]


def test_words_are_looked_up_once_for_many_texts(monkeypatch):
    plain, cache = Tokenizer.from_file(default_tokenizer()), TokenCache(default_tokenizer())
    looked_up, numbers = [], cache._numbers
    monkeypatch.setattr(cache, "_numbers", lambda words: looked_up.extend(words) or numbers(words))
    cache.ids(["Red stone, red river. " * 50] * 20)
    assert sorted(looked_up) == [",", ".", "red", "river", "stone"]
    rng = random.Random(8)
    texts = ["".join(rng.choice("''stmdrevlLE x.5é\xa0") for _ in range(40)) for _ in range(3000)]
    assert [i.tolist() for i in cache.ids(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_token_is_packed_once(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + [" ".join(rng.choice(["red", "blue", "stone", "river"]) for _ in range(rng.choice([1, 9, 70, 900]))) for _ in range(90)]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    plain = Tokenizer.from_file(default_tokenizer())
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for size, shard, most in ((64, 500, 1000), (64, 5000, 7), (4096, 3_000_000, 1000)):
        check_round_trip(pack_documents(docs, default_tokenizer(), size, shard, most).collect(), expected, size)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_neighbours_share_rare_terms():
    docs = [np.array(d, np.uint32) for d in ([5, 6, 7, 2], [1, 1, 1, 2], [5, 6, 9, 2], [1, 7, 9, 2])]
    idf = np.array([0, 0.1, 0, 0, 0, 3.0, 3.0, 1.0, 0, 2.0])
    index = ShardIndex(docs, idf, 4.0)
    assert index.neighbours(0, np.array([False, True, True, True])).tolist() == [2, 3]
    assert index.neighbours(0, np.array([False, True, False, True])).tolist() == [3]


def test_corpus_checksums(spark, corpus_dir):
    plain = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    pieces = packed_documents(spark, corpus_dir).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    for p in pieces:
        ids = np.array([*plain.encode(texts[p.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids)


def test_short_neighbours_fill_the_whole_sequence():
    import numpy as np

    from studyhub.llm.packing import _reading_order

    docs = [np.array([3 + i % 2, 5 + i % 2, 2], "<u4") for i in range(600)]
    order = list(_reading_order(docs, np.array([0, 0, 0, 1, 1, 1, 1, 0.0]), 3, 600, 600))
    assert all(i % 2 == 0 for i in order[:200]) and sorted(order) == list(range(600))
