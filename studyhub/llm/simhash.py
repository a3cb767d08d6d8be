"""Near-duplicate documents by SimHash, joined through variants of the fingerprints.

Two 64-bit fingerprints that differ in at most k bits meet in the middle: some
64-bit value lies within half of k bits of both. So each fingerprint stands for
all its variants within half the radius, variants are brought together, and
fingerprints that share one are linked.

For odd k one of the two must go one bit further than the other. A pair at
exactly k bits has one fingerprint with an odd number of set bits and one with
an even number, so only the odd ones take the extra step; and of k = 2h + 1
differing bits at least h + 1 lie in one half of the word, so the extra step
only needs bits of one half. For k = 3 that is 1,057 variants for odd and 65
for even fingerprints instead of 2,081 for each.

Variants are not shuffled one by one. A variant belongs to the bucket given by
a few parities over its bits; flipping one or two bits reaches only a handful
of buckets, so each fingerprint is sent to those buckets and its variants are
written out there. Every parity spans bits from the whole word, which also
spreads large groups of similar fingerprints evenly over the buckets.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.components import components

SEED = 42
BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Variants that one bucket may hold on average; bounds the memory of a task.
VARIANTS_PER_BUCKET = 1_500_000


def simhash(text, shingle_words=3):
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are separated by ASCII white space, A-Z count as a-z. Repeated
    shingles count each time. A text with fewer words is one shingle; one
    without words, or null, has fingerprint 0. A bit is set when more than
    half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    if n <= 1:
        return digest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 50_000):
        part = zip(starts[at : at + 50_000], ends[at + shingle_words - 1 :].tolist())
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def simhash_column(text, shingle_words=3):
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text)


def _flips(sizes, bits):
    """All words with as many set bits as one of `sizes`, chosen from `bits`."""
    return [sum(1 << b for b in c) for n in sizes for c in combinations(bits, n)]


def _bucket_of(words, parities):
    """Bucket number of each word: one bit per parity mask."""
    bucket = np.zeros(len(words), np.int64)
    for i, mask in enumerate(parities):
        bucket |= (np.bitwise_count(words & np.uint64(mask)) & 1).astype(np.int64) << i
    return bucket


def local_roots(n, a, b):
    """Smallest reachable index of each of `n` nodes under the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _meet(words, bucket, parities, near, far):
    """Links among the fingerprints sent to one bucket, as (larger root, member) index pairs.

    `near` are the flips every fingerprint makes, `far` those of fingerprints
    with an odd number of set bits. Two that meet are within the allowed
    distance if at least one of them made a near flip, so each meeting point
    ties everything to one such fingerprint.
    """
    own = _bucket_of(words, parities) ^ bucket
    odd = (np.bitwise_count(words) & 1).astype(bool)
    variants, owners, is_near = [], [], []
    for flips, members, close in ((near, np.ones(len(words), bool), True), (far, odd, False)):
        reach = _bucket_of(flips, parities)
        for delta in np.unique(own[members]):
            who = np.flatnonzero(members & (own == delta))
            made = flips[reach == delta]
            if len(who) and len(made):
                variants.append((words[who][:, None] ^ made[None, :]).ravel())
                owners.append(np.repeat(who.astype(np.int32), len(made)))
                is_near.append(np.full(len(who) * len(made), close))
    if not variants:
        return np.arange(len(words))
    variants, owners, is_near = (np.concatenate(x) for x in (variants, owners, is_near))
    # Few variants meet another: a small table of repeated low bits leaves out the rest.
    ordered = np.sort(variants)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    seen = np.zeros(1 << 20, bool)
    seen[repeated & np.uint64((1 << 20) - 1)] = True
    keep = seen[variants & np.uint64((1 << 20) - 1)]
    variants, owners, is_near = variants[keep], owners[keep], is_near[keep]
    order = np.lexsort((~is_near, variants))
    variants, owners, is_near = variants[order], owners[order], is_near[order]
    first = np.ones(len(variants), bool)
    first[1:] = variants[1:] != variants[:-1]
    group = np.cumsum(first) - 1
    heads = np.flatnonzero(first)
    linked = is_near[heads][group]
    return local_roots(len(words), owners[heads][group][linked], owners[linked])


def fingerprint_links(fingerprints, max_distance=3, variants_per_bucket=VARIANTS_PER_BUCKET):
    """Links that connect all fingerprints within `max_distance` bits of each other.

    `fingerprints` has one long column of distinct, non-null values. Returns
    `a` and `b`: enough direct or indirect links that two fingerprints are
    connected exactly when a chain of steps of at most `max_distance` bits
    joins them; not every pair is listed.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    (name,) = fingerprints.columns
    half = max_distance // 2
    near = _flips(range(half + 1), range(BITS))
    far = []
    if max_distance % 2:
        far = _flips([half + 1], range(BITS // 2)) + _flips([half + 1], range(BITS // 2, BITS))
    expected = fingerprints.count() * (len(near) + len(far) / 2)
    width = min(24, max(4, int(np.ceil(np.log2(max(1, expected / variants_per_bucket))))))
    parities = [sum(1 << b for b in range(i, BITS, width)) for i in range(width)]
    near, far = np.array(near, np.uint64), np.array(far, np.uint64)
    near_reach = sorted(set(_bucket_of(near, parities).tolist()))
    all_reach = sorted({*near_reach, *_bucket_of(far, parities).tolist()})

    word = F.col(f"`{name}`")
    bucket = F.lit(0)
    for i, mask in enumerate(parities):
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        bucket = bucket.bitwiseOR(F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(signed))) % 2, i))
    odd = F.bit_count(word) % 2 == 1
    steps = F.when(odd, F.array(*map(F.lit, all_reach))).otherwise(F.array(*map(F.lit, near_reach)))
    sent = fingerprints.select(word.alias("word"), bucket.alias("home"), F.explode(steps).alias("step"))
    sent = sent.select(F.col("home").bitwiseXOR(F.col("step")).cast("long").alias("bucket"), "word")

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words = np.sort(table["word"].to_numpy().astype(np.int64))
        root = _meet(words.view(np.uint64), key[0].as_py(), parities, near, far)
        member = np.flatnonzero(root != np.arange(len(words)))
        return pa.table({"a": words[root[member]], "b": words[member]})

    return sent.groupBy("bucket").applyInArrow(link, "a long, b long")


def _fingerprints(docs, id_col, text_col, shingle_words):
    """Id, content hash and fingerprint of every row, stored."""
    text = F.col(f"`{text_col}`")
    prints = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("content"), simhash_column(text, shingle_words).alias("fingerprint")
    )
    return stored(prints, "simhash")


def _groups(prints, max_distance):
    """`fingerprint`, `root` (one fingerprint for each group) and `first_id` of every distinct fingerprint."""
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = components(fingerprint_links(first.select("fingerprint"), max_distance))
    return first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs, id_col="doc_id", text_col="text", shingle_words=3, max_distance=3):
    """Group documents whose SimHash fingerprints are linked.

    Returns one row per row of `docs`: `doc_id`, `fingerprint` (long) and
    `component_id`, the smallest id reachable over fingerprints at most
    `max_distance` bits apart, its own included. Null and empty texts share
    fingerprint 0, repeated rows stay repeated, a null id is never a
    component's id unless all its documents have none. Other columns are
    ignored; an empty table gives an empty result.
    """
    prints = _fingerprints(docs, id_col, text_col, shingle_words)
    placed = _groups(prints, max_distance)
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs, shingle_words=3, max_distance=3):
    """Drop near-duplicates: of each linked group the document with the smallest id stays.

    Keeps all columns. A document is an id with its text: rows that repeat both
    stay once, different texts under one id, or without an id, are judged each
    on their own. A document without an id stays only if its whole group has none.
    """
    prints = _fingerprints(docs, "doc_id", "text", shingle_words)
    grouped = prints.join(_groups(prints, max_distance).select("fingerprint", "root"), "fingerprint")
    best = grouped.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content")).alias("best"))
    best = best.select("best.doc_id", "best.content")
    same = docs["doc_id"].eqNullSafe(best["doc_id"]) & (F.xxhash64(docs["text"]) == best["content"])
    return docs.join(best, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark, tables_dir):
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
