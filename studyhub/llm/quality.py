"""Text quality: logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

Words, punctuation runs and pairs of neighbours are hashed into a fixed number
of weights. All pairs that repeat one word share a feature, and so do all
repeats one token apart, so stuttering text shows whatever its words are. Training follows the regularised leader: every feature keeps its
own learning rate and stays at exactly zero until it has earned a weight, so
the model is sparse. A text's score is one sparse dot product.
"""

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table
from studyhub.llm.sampling import in_split, sampled_texts

FEATURES = 1 << 20
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")


class _TokenHashes(dict):
    """Hash of each token, remembered between texts."""

    def __missing__(self, token):
        if len(self) >= 500_000:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


_HASHES = _TokenHashes()


def word_features(text):
    """Feature numbers of a text's tokens and token pairs, repeats included."""
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = np.where(single[:-1] == single[1:], np.uint64(0), pairs >> np.uint64(40))
    echoes = np.ones(np.count_nonzero(single[:-2] == single[2:]), np.uint64)
    return (np.concatenate((single, pairs, echoes)) & np.uint64(FEATURES - 1)).astype(np.int64)


class FtrlRegression:
    """Logistic regression with per-feature follow-the-regularised-leader state."""

    def __init__(self, alpha=0.3, beta=1.0, l1=0.02, l2=0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(FEATURES + 1)
        self.n = np.zeros(FEATURES + 1)

    def weights(self, at=slice(None)):
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, features, label):
        """One step on a text given by its feature numbers; the last weight is the intercept."""
        used, count = np.unique(features, return_counts=True)
        at = np.append(used, FEATURES)
        value = np.append(count / np.sqrt(max(1, len(features))), 1.0)
        weight = self.weights(at)
        slope = (sigmoid(weight @ value) - label) * value
        rate = (np.sqrt(self.n[at] + slope**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += slope - rate * weight
        self.n[at] += slope**2


def sigmoid(x):
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def quality_score(weights, text):
    """Chance that a text is of high quality; an empty or null text is scored by the intercept alone."""
    features = word_features(text)
    return sigmoid(weights[features].sum(dtype=np.float64) / np.sqrt(max(1, len(features))) + weights[FEATURES])


def learn_quality(docs, labels, max_documents=12_000, characters=100_000_000, passes=2):
    """Weights fitted on a bounded sample of labelled whole texts.

    `labels` has `doc_id` and `quality` (1 good, 0 bad; null rows are left
    out). About `max_documents` texts and `characters` characters are used at
    most, chosen by a hash of the id, and visited in one fixed order in
    `passes` passes. Without labels all weights
    are zero, and every score is 0.5.
    """
    sample = sampled_texts(docs, labels.select("doc_id", "quality"), max_documents, characters)
    ordered = sample.select("text", "class").repartition(1).sortWithinPartitions(F.xxhash64("text"), "class")

    def train(batches):
        seen, model = [], FtrlRegression()
        for batch in batches:
            for text, label in zip(batch["text"], batch["class"].to_pylist()):
                features = word_features(text.as_py())
                model.update(features, label)
                seen.append((features.astype(np.int32), label))
        for _ in range(passes - 1):
            for features, label in seen:
                model.update(features, label)
        weights = model.weights().astype("<f4")
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": used, "weight": weights[used]})

    weights = np.zeros(FEATURES + 1, np.float32)
    found = ordered.mapInArrow(train, "feature long, weight float").toArrow()
    weights[found["feature"].to_numpy()] = found["weight"].to_numpy()
    return weights


def quality_column(weights, text):
    """Score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([quality_score(weights, t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_quality(spark, tables_dir, threshold=0.7):
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    weights = learn_quality(docs, labels.where(~in_split(F.col("doc_id"), 4, 2)))
    scored = docs.select(
        "doc_id", in_split(F.col("doc_id"), 4, 2).alias("held_out"), quality_column(weights, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
