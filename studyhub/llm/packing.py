"""Pack documents into training sequences, related ones together.

Documents are tokenised once. A sketch of their tokens puts similar documents
next to each other, and the ordered table is cut into shards of bounded size.
Each shard gets an inverted index with BM25 weights, whose document
frequencies and mean length come from all documents. A seed document opens a
sequence; the index returns its best unused neighbours, which fill the
sequence greedily. The document that crosses the end is cut there, and its
rest opens the next sequence as its seed, so sequences are full. What is left
of a partition is cut into sequences with lengths that are powers of two and
need no padding either.
"""

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored

SEQUENCE_TOKENS = 4096
SEPARATOR = 2
SHARD_TOKENS = 3_000_000
SHARD_DOCS = 100_000
PARTITION_TOKENS = 8_000_000
K1, B = 1.2, 0.75
QUERY_TERMS = 24
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# How the tokeniser cuts lower-case text of the Latin-1 range into words, digits and runs of other signs.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9¹²³¼½¾]|[^\sa-zªµºß-öø-ÿ0-9¹²³¼½¾]+")
_OTHER = re.compile(r"[^\x00-\xff]|<\|")
_LATIN = [chr(code) for code in range(256)]
_LOWER = "".join(_LATIN).lower().encode("latin-1")
_SPACES = "".join(c for c in _LATIN if c.isspace()).encode("latin-1")
# Kind of each lower-case Latin-1 character: white space, letter, digit or other sign.
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = bytes(
    _SPACE if c.isspace() else _LETTER if re.match("[a-zªµºß-öø-ÿ]", c) else _DIGIT if re.match("[0-9¹²³¼½¾]", c) else _SIGN
    for c in _LATIN
)


def _latin(text):
    """The text in Latin-1, or None if it has another character or the start of a special token."""
    try:
        return None if "<|" in text else text.encode("latin-1")
    except UnicodeEncodeError:
        return None


def _cut(texts):
    """Cut Latin-1 encoded texts into words as `_WORD` does, but all at once.

    Returns the different words, each word's place among them, and the number
    of words of each text.
    """
    joined = b"\n".join([*texts, b"", b""]).translate(_LOWER)
    signs, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_KINDS), np.uint8)
    starts = kinds == _DIGIT
    starts[0] = True
    starts[1:] |= kinds[1:] != kinds[:-1]
    quotes = np.flatnonzero((signs == ord("'")) & starts)
    after, second = signs[quotes + 1], signs[quotes + 2]
    short = np.isin(after, list(b"stmd"))
    long = ((second == ord("e")) & np.isin(after, list(b"rv"))) | ((second == ord("l")) & (after == ord("l")))
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    first = np.flatnonzero(starts)
    size = np.diff(first, append=len(joined))
    is_word = kinds[first] != _SPACE
    first, size = first[is_word], size[is_word]
    ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(joined.translate(None, _SPACES))])
    words = words.dictionary_encode()
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(first, text_ends), prepend=0)
    different = b" ".join(words.dictionary.to_numpy(zero_copy_only=False)).decode("latin-1").split()
    return different, words.indices.to_numpy(), counts


class _WordNumbers(dict):
    """Number of each word; a new word gets the next one and waits in `new` to be encoded."""

    def __init__(self):
        self.new = []

    def __missing__(self, word):
        self.new.append(word)
        number = self[word] = len(self)
        return number


class TokenCache:
    """Token ids of texts, with the ids of each word remembered.

    The tokeniser lower-cases a text, cuts it into words and encodes each on
    its own, so a text's ids are those of its words in order. Words of the
    Latin-1 range are cut here and encoded without the steps that no longer
    change them; a piece between white space with any other character, or with
    the start of a special token, is one entry that the tokeniser handles whole.
    """

    def __init__(self, path, most=700_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.of_words = Tokenizer.from_file(path)
        self.of_words.normalizer = None
        split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.of_words.pre_tokenizer = pre_tokenizers.Sequence(split)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.most = most
        self.forget()

    def forget(self):
        self.known = _WordNumbers()
        self.first, self.size, self.flat = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _encode(self, text):
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _numbers(self, words):
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _learn(self):
        """Encode the new words, all plain ones in one call."""
        words, self.known.new = self.known.new, []
        other = np.fromiter((_OTHER.search(w) is not None for w in words), bool, len(words))
        plain = " ".join(w for w, o in zip(words, other) if not o)
        ids = np.array(self.of_words.encode_batch_fast([plain], add_special_tokens=False)[0].ids, np.uint32)
        size = np.zeros(len(words), np.int32)
        size[~other] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        first = np.cumsum(size) - size
        for at in np.flatnonzero(other):
            whole = self._encode(words[at])
            first[at], size[at] = len(ids), len(whole)
            ids = np.concatenate((ids, whole))
        self.first = np.concatenate((self.first, (first + len(self.flat)).astype(np.int32)))
        self.size = np.concatenate((self.size, size))
        self.flat = np.concatenate((self.flat, ids))

    def ids(self, texts):
        """Token ids of each text as unsigned 32-bit integers; null and empty texts have none."""
        if len(self.known) > self.most:
            self.forget()
        found, plain, mixed = [None] * len(texts), {}, {}
        for i, text in enumerate(texts):
            text = text or ""
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space for Python only
                found[i] = self._encode(text)
            elif (latin := _latin(text)) is not None:
                plain[i] = latin
            else:
                words = []
                for piece in text.split():
                    words += [piece] if _OTHER.search(piece) else _WORD.findall(piece.lower())
                mixed[i] = self._numbers(words)
        if plain:
            words, places, counts = _cut(plain.values())
            numbers = self._numbers(words)[places]
        if self.known.new:
            self._learn()
        if plain:
            for i, ids in zip(plain, self._joined(numbers, counts)):
                found[i] = ids
        for i, at in mixed.items():
            found[i] = self._joined(at, [len(at)])[0]
        return found

    def _joined(self, at, counts):
        """Ids of the words numbered `at`, an array for each text; `counts` are the texts' numbers of words."""
        size = self.size[at]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = self.flat[np.repeat(self.first[at] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]


def _portions(texts, characters=2_000_000):
    """The texts of an Arrow array in lists of about so many characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= characters:
            yield portion
            portion, size = [], 0
    yield portion


_CACHES = {}


def _token_cache(path):
    """One cache for each worker process, kept between its tasks."""
    if path not in _CACHES:
        _CACHES[path] = TokenCache(path)
    return _CACHES[path]


def tokenized(docs, tokenizer_path, separator=SEPARATOR):
    """Add `ids` (tokens and `separator`, packed as unsigned 32-bit little-endian), `n_tokens` and `sketch`."""

    def sketch(tokens):
        """The smallest hash of a text's tokens: texts that share most tokens often share it."""
        mixed = (tokens * np.uint32(2654435761)) ^ np.uint32(0x5BD1E995)
        return int((mixed * np.uint32(2246822519)).min()) if len(tokens) else -1

    def encode(batches):
        cache = _token_cache(tokenizer_path)
        for batch in batches:
            done = 0
            for portion in _portions(batch["text"]):
                tokens = cache.ids(portion)
                columns = {
                    "doc_id": batch["doc_id"].slice(done, len(portion)),
                    "ids": pa.array([np.append(t, separator).astype("<u4").tobytes() for t in tokens], pa.binary()),
                    "n_tokens": pa.array([len(t) + 1 for t in tokens], pa.int64()),
                    "sketch": pa.array(map(sketch, tokens), pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                done += len(portion)

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(encode, "doc_id long, ids binary, n_tokens long, sketch long")


def _document_frequencies(texts, vocabulary):
    """How many documents have each token id; one number for each entry of the vocabulary."""

    def count(batches):
        found = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 255):  # as many documents as a byte can count
                few = np.zeros(vocabulary, np.uint8)
                for ids in batch["ids"].slice(start, 255):
                    seen = np.zeros(vocabulary, np.uint8)
                    seen[np.frombuffer(ids.as_buffer(), "<u4")] = 1
                    few += seen
                found += few
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"token": used, "docs": found[used]})

    frequencies = np.zeros(vocabulary, np.int64)
    rows = texts.select("ids").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs")).toArrow()
    frequencies[rows["token"].to_numpy()] = rows["docs"].to_numpy()
    return frequencies


class ShardIndex:
    """Inverted index of a shard's documents with BM25 weights."""

    def __init__(self, docs, idf, mean_tokens):
        terms, owners, weights = [], [], []
        for i, ids in enumerate(docs):
            term, count = np.unique(ids[:-1], return_counts=True)
            terms.append(term)
            owners.append(np.full(len(term), i, np.int32))
            weights.append(idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(ids) / mean_tokens)))
        self.n = len(docs)
        self.sizes = np.array([len(ids) for ids in docs])
        self.doc_terms = [t[np.argsort(-w, kind="stable")[:QUERY_TERMS]] for t, w in zip(terms, weights)]
        terms = np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.first = np.searchsorted(terms[order], np.arange(len(idf) + 1))

    def neighbours(self, seed, unused, room=SEQUENCE_TOKENS):
        """Unused documents that share weighty terms with the seed, best first; as many as fill `room` tokens, if there are."""
        score = np.zeros(self.n)
        for term in self.doc_terms[seed]:
            at = slice(self.first[term], self.first[term + 1])
            score[self.owners[at]] += self.weights[at]
        found = np.flatnonzero((score > 0) & unused)
        most = 64
        while len(found) > most:
            best = found[np.argpartition(-score[found], most)[:most]]
            if self.sizes[best].sum() >= room:
                found = best
            most *= 2
        return found[np.lexsort((found, -score[found]))]


def _reading_order(docs, idf, mean_tokens, room, size):
    """Order in which a shard's documents are laid end to end; `room` is what the open sequence still takes."""
    index = ShardIndex(docs, idf, mean_tokens)
    unused = np.ones(len(docs), bool)
    following, seed = 0, None
    for _ in range(len(docs)):
        if seed is None:
            while not unused[following]:
                following += 1
            seed, waiting = following, iter(())
            chosen = seed
        else:
            chosen = next((d for d in waiting if unused[d]), None)
            if chosen is None:
                while not unused[following]:
                    following += 1
                chosen = following
        unused[chosen] = False
        yield chosen
        room -= len(docs[chosen])
        if room <= 0 or chosen == seed:
            # The document that crosses the end is the next sequence's seed.
            room = room if room > 0 else size - (-room % size)
            seed, waiting = chosen, iter(index.neighbours(chosen, unused, room).tolist())


def _pack(idf, mean_tokens, size, shard_tokens, shard_docs):
    def pack(batches):
        task = TaskContext.get().partitionId() << 32
        sequence, filled = 0, 0
        rows = []
        tail = []  # pieces of the open sequence

        def shards():
            docs, tokens = [], 0
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                    docs.append((doc_id, np.frombuffer(ids.as_py(), "<u4")))
                    tokens += len(docs[-1][1])
                    if tokens >= shard_tokens or len(docs) >= shard_docs:
                        yield docs
                        docs, tokens = [], 0
            if docs:
                yield docs

        def flush():
            columns = list(zip(*rows))
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for docs in shards():
            texts = [ids for _, ids in docs]
            for which in _reading_order(texts, idf, mean_tokens, size - filled, size):
                doc_id, ids = docs[which]
                start = 0
                while start < len(ids):
                    length = min(size - filled, len(ids) - start)
                    tail.append((doc_id, start, len(ids), ids[start : start + length]))
                    start, filled = start + length, filled + length
                    if filled == size:
                        rows += _laid_out(tail, [size], task + sequence)
                        tail, sequence, filled = [], sequence + 1, 0
                if len(rows) >= 2_000:
                    yield flush()
        if tail:
            powers = [1 << bit for bit in range(filled.bit_length() - 1, -1, -1) if filled >> bit & 1]
            rows += _laid_out(tail, powers, task + sequence)
        if rows:
            yield flush()

    return pack


def _laid_out(pieces, sizes, sequence):
    """Rows for pieces laid end to end into sequences of the given sizes, cut where one ends."""
    rows, offset, sizes = [], 0, iter(sizes)
    size = next(sizes)
    for doc_id, start, total, ids in pieces:
        while len(ids):
            if offset == size:
                sequence, offset, size = sequence + 1, 0, next(sizes)
            now = ids[: size - offset]
            rows.append((doc_id, start, len(now), total, sequence, offset, now.tobytes()))
            start, offset, ids = start + len(now), offset + len(now), ids[len(now) :]
    return rows


def pack_documents(docs, tokenizer_path, size=SEQUENCE_TOKENS, shard_tokens=SHARD_TOKENS, shard_docs=SHARD_DOCS):
    """Pack the texts of `docs` (`doc_id`, `text`) into sequences of at most `size` tokens.

    Returns one row per piece of a document: `doc_id`, `start` (tokens of the
    document before it), `length`, `doc_tokens`, `sequence_id`, `offset` in the
    sequence, and `ids`, the piece's tokens as unsigned 32-bit little-endian
    integers. Every document ends with a separator token, so null and empty
    texts are packed as that one; each token lies in exactly one piece. A
    repeated row is packed as often as it occurs, an empty table gives none.
    Neighbours are sought in shards of about `shard_tokens` tokens and at most
    `shard_docs` documents, so very many short texts don't swell an index.
    """
    from tokenizers import Tokenizer

    texts = stored(tokenized(docs, tokenizer_path), "tokens")
    vocabulary = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), SEPARATOR + 1)
    frequency = _document_frequencies(texts, vocabulary)
    total = texts.agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")).first()
    idf = np.log1p((total.docs - frequency + 0.5) / (frequency + 0.5))
    mean_tokens = (total.tokens or 1) / max(1, total.docs)
    partitions = max(1, -(-(total.tokens or 0) // PARTITION_TOKENS))
    near = texts.repartitionByRange(partitions, "sketch", "doc_id").sortWithinPartitions("sketch", "doc_id", "n_tokens", F.xxhash64("ids"))
    return near.select("doc_id", "ids").mapInArrow(_pack(idf, mean_tokens, size, shard_tokens, shard_docs), _PIECES)


def default_tokenizer():
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark, tables_dir):
    """All documents packed; each piece's tokens are given by their checksum."""
    pieces = pack_documents(read_corpus_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
