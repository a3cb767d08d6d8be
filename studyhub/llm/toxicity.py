"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Character n-grams of three to five letters catch insults in any inflection and
inside other words. Each n-gram is first given the log-ratio of how often toxic
and other texts hold it; logistic regression then learns from texts whose
n-grams carry these ratios as values. N-grams that tell little keep small
values, so regularisation silences them, and a single insult still shows in a
very long text: n-grams count by presence and the sum isn't divided by length.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table
from studyhub.llm.sampling import in_split, sampled_texts

FEATURES = 1 << 20
SHORTEST, LONGEST = 3, 5


@lru_cache(1)
def _letters():
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text):
    """Hashed n-grams of a text's lower-cased words, repeats included; anything between two words counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    rolled = codes = np.concatenate(([32], np.where(letter, codes, 32)[keep], [32])).astype(np.uint32)
    found = [np.zeros(0, np.uint32)]
    for length in range(2, min(LONGEST, len(codes)) + 1):
        rolled = (rolled[:-1] * np.uint32(2654435761) ^ rolled[:-1] >> np.uint32(13)) + codes[length - 1 :]
        if length >= SHORTEST:
            found.append((rolled ^ rolled >> np.uint32(15)) & np.uint32(FEATURES - 1))
    return np.concatenate(found)


def _distinct(grams, wanted):
    return np.unique(grams[wanted[grams]])


@dataclass
class ToxicityModel:
    """Sorted n-gram numbers, their log-count ratios times learned weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self):
        dense = np.zeros(FEATURES, np.float32)
        dense[self.grams] = self.weights
        return dense


def _log_count_ratios(sample, sizes, share, evidence, least_ratio):
    """Numbers and log-count ratios of the n-grams that tell toxic texts from others."""

    def count(batches):
        texts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["class"].to_pylist()):
                # An index that occurs repeatedly is raised once.
                texts[toxic, ngrams(text.as_py())] += 1
        at = np.flatnonzero(texts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"gram": at, "clean": texts[0, at], "toxic": texts[1, at]})

    counts = sample.select("text", "class").mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total, found = sum(sizes), F.col("clean") + F.col("toxic")
    surplus = lambda n, size: F.when(n > 0, n * F.log(n / (found * size / total))).otherwise(0.0)
    likelihood = 2 * (surplus(F.col("clean"), sizes[0]) + surplus(F.col("toxic"), sizes[1]))
    ratio = F.log((F.col("toxic") / sizes[1] + share) / (F.col("clean") / sizes[0] + share))
    telling = counts.select("gram", ratio.alias("ratio")).where((likelihood >= evidence) & (F.abs(ratio) >= least_ratio))
    rows = telling.orderBy("gram").toArrow()
    return rows["gram"].to_numpy(), rows["ratio"].to_numpy()


def learn_toxicity(docs, labels, per_class=8_000, characters=80_000_000, passes=6, share=0.01, evidence=20.0, least_ratio=2.0):
    """Fit a model on a bounded sample of labelled whole texts.

    `labels` has `doc_id` and `toxic` (1 or 0; rows with a null or another
    value are left out). About `per_class` texts of each class are used, and
    about `characters` characters in all at most; they weigh as much as all
    labelled ones of their class.

    `share` is added to the share of texts with an n-gram in both classes
    before their log-ratio is taken, so that rare n-grams get small ratios.
    Those with a ratio below `least_ratio` either way are ignored, and so are
    those whose counts could be chance: their log-likelihood statistic must
    reach `evidence`. Without labels of both classes no n-gram is known: every
    text scores about 1 if all labels are toxic, else about 0.
    """
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    sample = sampled_texts(docs, known, 2 * per_class, characters, per_class)
    classes = {r["class"]: r for r in sample.groupBy("class").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    if len(classes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 35.0 if 1 in classes else -35.0)
    grams, ratios = _log_count_ratios(sample, [classes[0]["n"], classes[1]["n"]], share, evidence, least_ratio)
    tells = np.zeros(FEATURES, bool)
    tells[grams] = True

    def known(texts: pa.Array) -> pa.Array:
        held = (np.searchsorted(grams, _distinct(ngrams(t.as_py()), tells)) for t in texts)
        return pa.array([at.astype(np.int32) for at in held], pa.list_(pa.int32()))

    def train(batches):
        rows = [row for batch in batches for row in zip(batch["known"], batch["class"].to_pylist(), batch["weight"].to_pylist())]
        texts = [(np.array(at.as_py(), np.int64), toxic, weight) for at, toxic, weight in rows]
        scale = len(texts) / sum(weight for *_, weight in texts)
        weights, slopes = np.zeros(len(grams) + 1), np.full(len(grams) + 1, 1e-8)
        values = np.append(ratios, 1.0)
        for _ in range(passes):
            for at, toxic, weight in texts:
                at = np.append(at, len(grams))
                error = 1 / (1 + np.exp(-np.clip(weights[at] @ values[at], -35, 35))) - toxic
                slope = error * weight * scale * values[at] + 1e-4 * weights[at]
                slopes[at] += slope**2
                weights[at] -= 0.1 * slope / np.sqrt(slopes[at])
        yield pa.RecordBatch.from_pydict({"weight": weights * values})

    # One task sees the whole sample, which is bounded, as lists of the few n-grams that tell.
    coded = sample.select(F.arrow_udf(known, "array<int>")("text").alias("known"), "class", "weight", F.xxhash64("text").alias("place"))
    fitted = coded.repartition(1).sortWithinPartitions("place", "class").mapInArrow(train, "weight double").toArrow()
    weights = fitted["weight"].to_numpy()
    return ToxicityModel(grams, weights[:-1], float(weights[-1]))


def toxicity_column(model, text):
    """Chance that a text is toxic, from 0 to 1; texts without letters, empty and null ones get the intercept's."""
    weights = model.table()
    tells = weights != 0

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = np.array([weights[_distinct(ngrams(t.as_py()), tells)].sum(dtype=np.float64) for t in texts]) + model.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))), pa.float64())

    return score(text)


def document_toxicity(spark, tables_dir, threshold=0.5):
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    model = learn_toxicity(docs, labels.where(~in_split(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", in_split(F.col("doc_id"), 5, 0).alias("held_out"), toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
