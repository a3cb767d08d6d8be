"""Find benchmark passages in documents with a prefix-filtered join.

Every run of `window` words of a benchmark item is a set of word shingles that
a document must hold whole. Containment in full means that a document without
the run's rarest shingle can't hold the run, so that shingle alone is joined:
shingles are ordered by how many documents have them, runs with a shingle that
no document has are dropped, and the rest are looked up by their rarest one.
Where it occurs, the run's start and length must fit into the document, and
then all words are compared.

Benchmark items are taken in blocks of bounded size; each block goes to all
tasks and is held against all documents. Blocks after the first write only the
places of their passages, never the texts again.
"""

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored

SHINGLE = 3
BLOCK_WORDS = 500_000
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_RESULT = "n_words long, starts array<long>, ends array<long>, items array<string>"


def words_of(text):
    """Words as UTF-8: runs of digits, letters a-z (A-Z count as these) and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class _Vocabulary(dict):
    """Number of each benchmark word; 0 for all others."""

    def __missing__(self, word):
        return 0


@dataclass
class WindowIndex:
    """The windows of one block of items, to be looked up by their rarest shingle."""

    vocabulary: _Vocabulary
    windows: dict = field(default_factory=dict)  # word numbers of a window -> items that have it
    lookup: dict = field(default_factory=dict)  # shingle length -> (codes, first row, rows: length, offset, window)
    texts: dict = field(default_factory=dict)  # window length -> (word numbers, items) by window

    def numbers(self, text):
        words = words_of(text)
        return np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))

    def codes(self, numbers, size):
        """One number for each run of `size` benchmark words, -1 where another word is in it."""
        n = len(numbers) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        code, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(size):
            part = numbers[i : i + n]
            code = code * (len(self.vocabulary) + 1) + part
            known &= part > 0
        return np.where(known, code, -1)


def window_index(items, window):
    """Index of `(item id, text)` pairs without lookups; items without words have no windows."""
    index = WindowIndex(_Vocabulary())
    for item, text in items:
        words = words_of(text)
        for word in words:
            index.vocabulary.setdefault(word, len(index.vocabulary) + 1)
        numbers = [index.vocabulary[w] for w in words]
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            index.windows.setdefault(tuple(numbers[at : at + length]), set()).add(item)
    return index


def _shingle_frequencies(docs, text_col, index):
    """How many documents have each benchmark shingle: {(length, code): documents}."""
    wanted, reader = {}, WindowIndex(index.vocabulary)  # tasks need no windows for this
    for run in index.windows:
        size = min(SHINGLE, len(run))
        wanted.setdefault(size, set()).update(index.codes(np.array(run), size).tolist())
    wanted = {size: np.array(sorted(codes)) for size, codes in wanted.items()}

    def count(batches):
        found = {size: np.zeros(len(codes), np.int64) for size, codes in wanted.items()}
        for batch in batches:
            for text in batch[0]:
                numbers = reader.numbers(text.as_py())
                for size, codes in wanted.items():
                    place = _positions(codes, np.unique(reader.codes(numbers, size)))[1]
                    found[size][place] += 1
        for size, codes in wanted.items():
            used = np.flatnonzero(found[size])
            columns = {"size": np.full(len(used), size), "code": codes[used], "docs": found[size][used]}
            yield pa.RecordBatch.from_pydict(columns)

    counts = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "size long, code long, docs long")
    # At most one row for each shingle of the block.
    rows = counts.groupBy("size", "code").agg(F.sum("docs").alias("docs")).collect()
    return {(r["size"], r["code"]): r["docs"] for r in rows}


def _positions(codes, values):
    """Where the sorted `codes` hold each value: (indexes into values, indexes into codes)."""
    place = np.minimum(np.searchsorted(codes, values), len(codes) - 1)
    hit = np.flatnonzero(codes[place] == values)
    return hit, place[hit]


def _add_lookups(index, frequencies):
    """Enter every window that can occur under its rarest shingle, the first of equally rare ones."""
    entries, texts = {}, {}
    for run, items in index.windows.items():
        size = min(SHINGLE, len(run))
        codes = index.codes(np.array(run), size).tolist()
        rarity = [frequencies.get((size, c), 0) for c in codes]
        if min(rarity):
            offset = int(np.argmin(rarity))
            same_length = texts.setdefault(len(run), ([], []))
            entries.setdefault(size, []).append((codes[offset], len(run), offset, len(same_length[0])))
            same_length[0].append(run)
            same_length[1].append(sorted(items))
    index.windows = {}
    index.texts = {length: (np.array(runs), items) for length, (runs, items) in texts.items()}
    for size, rows in entries.items():
        rows = np.array(sorted(rows))
        codes, first = np.unique(rows[:, 0], return_index=True)
        index.lookup[size] = codes, np.append(first, len(rows)), rows[:, 1:]


def find_windows(index, text):
    """Word count, covered word ranges (starts, ends) and items of the windows that occur in a text."""
    numbers = index.numbers(text)
    n = len(numbers)
    edge = np.zeros(n + 1, np.int64)
    items = set()
    for size, (codes, first, rows) in index.lookup.items():
        at, place = _positions(codes, index.codes(numbers, size))
        repeat = first[place + 1] - first[place]
        for part in np.array_split(np.arange(len(at)), 1 + int(repeat.sum()) // 200_000):
            times = repeat[part]
            row = np.repeat(first[place[part]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            length, offset, which = rows[row].T
            start = np.repeat(at[part], times) - offset
            fits = (start >= 0) & (start + length <= n)
            for size_of in np.unique(length[fits]):
                runs, owners = index.texts[size_of]
                one = fits & (length == size_of)
                begin, window = start[one], which[one]
                same = np.ones(len(begin), bool)
                for word in range(size_of):
                    same[same] = numbers[begin[same] + word] == runs[window[same], word]
                np.add.at(edge, begin[same], 1)
                np.add.at(edge, begin[same] + size_of, -1)
                for w in np.unique(window[same]):
                    items.update(owners[w])
    covered = np.diff(np.concatenate(([0], np.cumsum(edge[:n]) > 0, [0])).astype(np.int8))
    return n, np.flatnonzero(covered == 1), np.flatnonzero(covered == -1), sorted(items)


def _scan(index, text):
    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        found = [find_windows(index, t.as_py()) for t in texts]
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()))
        columns = zip(*found) if found else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_words", "starts", "ends", "items"]
        )

    return scan(text)


def _blocks(benchmark, id_col, text_col, block_words):
    """Benchmark items in lists of about `block_words` words, read one after the other."""
    block, size = [], 0
    chosen = benchmark.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`")).dropna()
    for item, text in chosen.toLocalIterator():
        block.append((item, text))
        size += len(words_of(text))
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_passages(docs, benchmark, text_col="text", window=13, block_words=BLOCK_WORDS):
    """Add a struct column `passages` to `docs`: `n_words`, `n_hit` and `items`.

    `n_hit` counts the document's words that lie in any occurrence of a window
    of `window` consecutive words of an item (`item_id`, `text`); an item with
    fewer words is one window, one without words has none. `items` lists the
    items with occurring windows, sorted as strings. Null texts have no words,
    items with a null id or text are ignored, rows stay as they are, repeats
    included.
    """
    text = F.col(f"`{text_col}`")
    key = F.sha2(text.cast("binary"), 256)
    first, further = window_index([], window), []
    for number, block in enumerate(_blocks(benchmark, "item_id", "text", block_words)):
        index = window_index(block, window)
        _add_lookups(index, _shingle_frequencies(docs, text_col, index))
        if number == 0:
            first = index
            continue
        # One block's index in memory at a time; of the texts that hold its passages, only their digests and places are kept.
        hits = docs.select(key.alias("text_key"), _scan(index, text).alias("found")).where(F.size("found.items") > 0)
        further.append(stored(hits.dropDuplicates(["text_key"]).select("text_key", "found.starts", "found.ends", "found.items"), "benchmark-hits"))
    places = ["starts", "ends", "items"]
    wide = docs.withColumn("passages_found", _scan(first, text))
    found = [F.col(f"passages_found.{place}") for place in places]
    if further:
        # At most one row of each block for a text.
        more = reduce(DataFrame.unionByName, further).groupBy("text_key").agg(*(F.flatten(F.collect_list(F.struct(*places))[p]).alias(p) for p in places))
        more = more.select(F.col("text_key").alias("passages_key"), F.struct(*places).alias("passages_more"))
        wide = wide.join(more, key == F.col("passages_key"), "left")
        found = [F.concat(f, F.coalesce(F.col(f"passages_more.{p}"), F.array())) for f, p in zip(found, places)]
    starts, ends, items = found
    covered = F.aggregate(
        F.array_sort(F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("starts"), end.alias("ends")))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto")),
        lambda done, r: F.struct(
            (done["words"] + F.greatest(F.lit(0), r["ends"] - F.greatest(r["starts"], done["upto"]))).alias("words"),
            F.greatest(done["upto"], r["ends"]).alias("upto"),
        ),
        lambda done: done["words"],
    )
    items = F.array_sort(F.array_distinct(items))
    passages = F.struct(F.col("passages_found.n_words").alias("n_words"), covered.alias("n_hit"), items.alias("items"))
    return wide.select(*(F.col(f"`{c}`") for c in docs.columns), passages.alias("passages"))


def is_contaminated(passages):
    """True when benchmark passages make up at least a twentieth of a document's words."""
    return (passages["n_hit"] > 0) & (20 * passages["n_hit"] >= passages["n_words"])


def drop_contaminated(docs, benchmark):
    """Documents that are not contaminated, with all their columns.

    Null texts hold no benchmark text, so they stay, and repeated rows stay or
    go together.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_benchmark_passages(rows, benchmark).where(~is_contaminated(F.col("passages"))).select("row.*")


def document_contamination(spark, tables_dir):
    """How much of each document is benchmark text, and from which items."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_passages(docs, read_corpus_table(spark, tables_dir, "benchmark"))
    passages = F.col("passages")
    return found.select(
        "doc_id",
        passages["n_words"].alias("n_words"),
        passages["n_hit"].alias("n_hit"),
        F.size(passages["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(passages["items"], ","), 256).alias("items_sha256"),
        is_contaminated(passages).alias("contaminated"),
    )
