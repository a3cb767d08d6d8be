"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1 bits. For each bit a binary
classifier over hashed character trigrams tells the languages with +1 from
those with -1. A text's margins are compared with all codewords: each bit adds
a loss that grows as its margin disagrees with the codeword, weighted by how
well that bit's classifier does, and the codeword with the least loss wins. A
few wrong bits therefore don't change the answer, and a runner-up with nearly
the same loss marks a text as ambiguous.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table
from studyhub.llm.sampling import in_split, sampled_texts

FEATURES = 1 << 16
UNDETERMINED = "und"
MARGIN_SCALE = 4.0
RESULT = "lang string, score double, runner_up string, ambiguous boolean"


@lru_cache(1)
def _letters():
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text):
    """Hashed character trigrams of a text's lower-cased words; None when it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate(([32], np.where(letter, codes, 32)[keep], [32])).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(FEATURES - 1)


def codewords(n):
    """One row of +1/-1 bits for each of `n` classes, every column splitting them differently.

    Up to six classes get every possible split; more get random balanced
    splits, the set whose closest two rows are farthest apart.
    """
    if n <= 1:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        splits = [[1, *(1 if s >> i & 1 else -1 for i in range(n - 1))] for s in range(2 ** (n - 1) - 1)]
        return np.array(splits, np.int8).T
    rng = np.random.default_rng(7)
    width = int(np.ceil(10 * np.log2(n)))
    best, apart = None, -1
    for _ in range(200):
        code = np.stack([rng.permutation(np.resize([1, -1], n)) for _ in range(width)], axis=1)
        distance = (width - code @ code.T) // 2 + width * np.eye(n, dtype=int)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best.astype(np.int8)


@dataclass
class LanguageModel:
    """Languages, their codewords, the trigram weights of each bit and the bits' reliability."""

    langs: list
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text):
        """Mean log-odds of each bit over the text's trigrams; None without letters."""
        grams = trigrams(text)
        if grams is None:
            return None
        total = np.zeros(self.weights.shape[1])
        for at in range(0, len(grams), 100_000):
            total += self.weights[grams[at : at + 100_000]].sum(axis=0, dtype=np.float64)
        return MARGIN_SCALE * total / len(grams)

    def decode(self, text, ambiguous_below):
        margins = self.margins(text) if self.langs else None
        if margins is None:
            return UNDETERMINED, 0.0, None, False
        losses = np.logaddexp(0, -self.code * margins) @ self.reliability
        order = np.argsort(losses, kind="stable")
        likely = np.exp(losses[order[0]] - losses)
        score = float(1 / likely.sum())
        second = self.langs[order[1]] if len(order) > 1 else None
        return self.langs[order[0]], score, second, second is not None and score < ambiguous_below


def learn_languages(docs, id_col="doc_id", text_col="text", lang_col="lang", per_language=400, max_documents=20_000, characters=200_000_000):
    """Fit a model on a bounded sample of labelled whole texts.

    About `per_language` documents of each language are used, `max_documents`
    in all at most, and no more than about `characters` characters; rows with a
    null language, text or id are left out. Without any labelled row every text
    is later undetermined.
    """
    labels = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"))
    sample = sampled_texts(docs, labels, max_documents, characters, per_language, id_col, text_col).select(F.col("class").alias("lang"), "text")

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = np.zeros(FEATURES, np.int64)
        for value in table["text"]:
            grams = trigrams(value.as_py())
            if grams is not None:
                counts += np.bincount(grams, minlength=FEATURES)
        return pa.table({"lang": pa.array([key[0].as_py()]), "counts": pa.array([counts.astype("<f4").tobytes()])})

    rows = sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").orderBy("lang").collect()
    langs = [r.lang for r in rows]
    code = codewords(len(langs))
    if not langs:
        return LanguageModel([], code, np.zeros((FEATURES, 1), np.float32), np.ones(1))
    counts = np.stack([np.frombuffer(r.counts, "<f4").astype(float) for r in rows]) + 0.05
    chance = counts / counts.sum(axis=1, keepdims=True)
    weights = np.zeros((FEATURES, code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        plus = code[:, bit] > 0
        if not plus.all():
            weights[:, bit] = np.log(chance[plus].mean(axis=0)) - np.log(chance[~plus].mean(axis=0))
    model = LanguageModel(langs, code, weights, np.ones(code.shape[1]))
    model.reliability = _bit_reliability(sample, model)
    return model


def _bit_reliability(sample, model):
    """How far each bit's classifier beats a coin toss on the training texts, from 0.05 to 1."""
    place = {lang: i for i, lang in enumerate(model.langs)}

    def judge(batches):
        right, n = np.zeros(model.code.shape[1], np.int64), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                margins = model.margins(text.as_py())
                if margins is not None:
                    right += margins * model.code[place[lang]] > 0
                    n += 1
        yield pa.RecordBatch.from_pydict({"bit": pa.array(range(len(right)), pa.int32()), "right": right, "n": [n] * len(right)})

    judged = sample.mapInArrow(judge, "bit int, right long, n long").groupBy("bit").agg(F.sum("right"), F.sum("n"))
    found = {r[0]: r[1] / max(1, r[2]) for r in judged.collect()}
    return np.array([max(0.05, 2 * found.get(b, 0) - 1) for b in range(model.code.shape[1])])


def language_column(model, text, ambiguous_below=0.6):
    """Struct column: `lang`, `score` (0 to 1), `runner_up` and `ambiguous`.

    A null text, or one without a letter, gives `und` with score 0.
    """

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.decode(t.as_py(), ambiguous_below) for t in texts]
        kinds = (pa.string(), pa.float64(), pa.string(), pa.bool_())
        columns = zip(*found) if found else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "runner_up", "ambiguous"]
        )

    return identify(text)


def keep_identified(docs):
    """Drop documents without an identifiable language; keeps all columns of the rest.

    The model is learned from the documents' own `lang` values. A text goes if
    it is null, has no letters or fits no single language. Where no document
    names its language there is nothing to learn from, and only texts that are
    null or have no letters go.
    """
    model = learn_languages(docs) if "lang" in docs.columns else None
    if model is None or not model.langs:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = docs.select(F.struct("*").alias("row"), language_column(model, F.col("text")).alias("found"))
    sure = (F.col("found.lang") != UNDETERMINED) & ~F.col("found.ambiguous")
    return found.where(sure).select("row.*")


def document_languages(spark, tables_dir):
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = in_split(F.col("doc_id"), 5, 0)
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.runner_up", "found.ambiguous"
    )
