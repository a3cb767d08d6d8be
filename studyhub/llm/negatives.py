"""Hard negatives by a threshold join over an inverted index.

An anchor's hard negatives are rows of another label that score nearly as high
as its positives, rows of its own label. Scores are inner products of whole
numbers. Finding the best rows is a join with a threshold: rows that can't
reach it are skipped.

The index keeps a row's components dimension by dimension and leaves out the
last ones as long as their norm stays below the threshold of a query of length
one: such a tail alone can never reach it. Scores are summed run by run of
dimensions. After each run, a pair whose sum plus the product of the norms of
what is left stays below the threshold is dropped. Anchors that find too few
rows search again with a lower threshold, down to the lowest allowed, until
their windows are full.

Rows and anchors are dealt out in blocks of bounded size, and every pair of
blocks is one group, so a frequent label is shared among tasks. A group
returns only the best rows of each window; the best of all groups follow.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.quantized import quantized, usable_vector, whole_matrix

ROW_BLOCK = 16_384
ANCHOR_BLOCK = 8_192
RUN_DIMS = 16
QUERIES_AT_ONCE = 128


def _norms_left(rows):
    """Norm of each row from every dimension on, with a last column of zeros; a little too large rather than too small."""
    squares = np.cumsum((rows.astype(float) ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.pad(np.sqrt(squares) * (1 + 1e-12), ((0, 0), (0, 1)))


class ThresholdIndex:
    """Rows by dimension, without the tails that can't lift a score to `reach` times a query's length."""

    def __init__(self, rows, reach):
        self.rows, self.left = rows, _norms_left(rows)
        self.kept = np.count_nonzero(self.left[:, :-1] >= reach, axis=1) if reach > 0 else np.full(len(rows), rows.shape[1])
        self.known = np.flatnonzero(self.kept)
        self.postings = np.where(np.arange(rows.shape[1]) < self.kept[:, None], rows, 0)[self.known].T

    def matches(self, queries, lowest):
        """Query numbers, row numbers and scores of all pairs that score at least the query's `lowest`."""
        left = _norms_left(queries)
        query, at = np.indices((len(queries), len(self.known))).reshape(2, -1)
        score = np.zeros(len(query), queries.dtype)
        for start in range(0, queries.shape[1], RUN_DIMS):
            run = slice(start, start + RUN_DIMS)
            score += (queries[:, run] @ self.postings[run])[query, at]
            open_from = np.minimum(self.kept[self.known[at]], min(run.stop, queries.shape[1]))
            able = score + left[query, open_from] * self.left[self.known[at], open_from] >= lowest[query]
            query, at, score = query[able], at[able], score[able]
        row = self.known[at]
        tail = np.flatnonzero(self.kept[row] < queries.shape[1])
        for some in np.array_split(tail, len(tail) // 100_000 + 1):
            score[some] = (queries[query[some]] * self.rows[row[some]]).sum(axis=1)
        enough = score >= lowest[query]
        return query[enough], row[enough], score[enough]


def best_in_windows(queries, rows, ids, allowed, low, high, count):
    """The `count` best rows of each query's windows: query, window, row number and score.

    `low` and `high` hold the inclusive score limits, one column per window; a
    window whose `low` exceeds its `high` stays empty. `allowed(query, row)`
    tells which pairs count. Ties go to the smaller id.
    """
    lengths, longest = _norms_left(queries)[:, 0], _norms_left(rows)[:, 0].max(initial=0)
    top = np.minimum(high, (lengths * longest)[:, None])
    bottom = np.maximum(low, -top.max(initial=0) - 1)
    found, pending = [], np.flatnonzero((low <= high).any(axis=1))
    for share in (0.5, 0.75, 1.0):
        if not len(pending):
            break
        useful = low[pending] <= high[pending]
        level = np.where(share < 1, top[pending] - share * (top[pending] - bottom[pending]), low[pending])
        lowest = np.where(useful, level, np.inf).min(axis=1)
        lowest -= np.abs(lowest) * 1e-12
        index = ThresholdIndex(rows, (lowest / np.maximum(lengths[pending], 1e-9)).min() * (1 - 1e-12))
        short = []
        for at in range(0, len(pending), QUERIES_AT_ONCE):
            some = pending[at : at + QUERIES_AT_ONCE]
            query, row, score = index.matches(queries[some], lowest[at : at + QUERIES_AT_ONCE])
            counts = allowed(some[query], row)
            query, row, score = query[counts], row[counts], score[counts]
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            full, picked = np.ones(len(some), bool), []
            for window in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[some[query], window]) & (score <= high[some[query], window]))
                size = np.bincount(query[inside], minlength=len(some))
                place = np.arange(len(inside)) - (np.cumsum(size) - size)[query[inside]]
                picked.append((inside[place < count], window))
                full &= (size >= count) | (low[some, window] > high[some, window])
            full |= share == 1
            for inside, window in picked:
                inside = inside[full[query[inside]]]
                found.append((some[query[inside]], np.full(len(inside), window), row[inside], score[inside]))
            short.append(some[~full])
        pending = np.concatenate(short)
    return [np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else [[]] * 4)]


def _block_search(same_label, count):
    """Search one block of rows for one block of anchors."""

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        values = whole_matrix(table["vector"].combine_chunks())
        # Doubles hold these scores exactly below 2^53 and multiply much faster.
        if values.shape[1] * float(np.abs(values).max(initial=0)) ** 2 < 2**53:
            values = values.astype(float)
        ids, label = table["vec_id"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        anchors, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        windows = table["windows"].combine_chunks().filter(pa.array(asks))
        sizes = windows.value_lengths().to_numpy()
        low, high = np.zeros((2, len(anchors), max(1, sizes.max(initial=0))), np.int64) + np.array([1, 0])[:, None, None]
        query = np.repeat(np.arange(len(anchors)), sizes)
        place = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        limits = windows.flatten()
        low[query, place], high[query, place] = limits.field("low").to_numpy(), limits.field("high").to_numpy()
        numbers = np.zeros(low.shape, np.int64)
        numbers[query, place] = limits.field("window").to_numpy()

        def allowed(query, row):
            return ((label[anchors[query]] == label[rows[row]]) == same_label) & (ids[anchors[query]] != ids[rows[row]])

        query, window, row, score = best_in_windows(values[anchors], values[rows], ids[rows], allowed, low, high, count)
        return pa.table(
            {
                "anchor_id": ids[anchors[query]],
                "window": numbers[query, window],
                "vec_id": ids[rows[row]],
                "score": score.astype(np.int64),
            }
        )

    return search


def _best_rows(rows, anchors, same_label, count):
    """The `count` best rows in each window of each anchor, with their `rank`."""
    blocks = lambda frame, size: max(1, -(-frame.count() // size))
    row_blocks, anchor_blocks = blocks(rows, ROW_BLOCK), blocks(anchors, ANCHOR_BLOCK)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    columns = [F.size("vector").alias("dims"), "vec_id", "label", "vector"]
    no_windows = F.array().cast(anchors.schema["windows"].dataType).alias("windows")
    offered = rows.select(*columns, no_windows, F.lit(False).alias("asks"), part(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    asking = anchors.select(*columns, "windows", F.lit(True).alias("asks"), every(row_blocks).alias("row_block"), part(anchor_blocks).alias("anchor_block"))
    met = offered.unionByName(asking).groupBy("dims", "row_block", "anchor_block")
    found = met.applyInArrow(_block_search(same_label, count), "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors, anchors, id_col="vec_id", vector_col="embedding", label_col="label", positives=5, negatives=10, share=(30, 90)):
    """Hard negatives for each anchor and each of its best positives.

    `anchors` is a condition on `vec_id`, as a column or SQL text. An anchor's
    positives are the `positives` other rows of its label with the highest
    scores; for each, the `negatives` best rows of other labels follow whose
    score is between `share` percent of the positive's. Ties go to the smaller
    id. Scores are inner products of floor(256 * x).

    Rows take no part when their id, label or vector is null or the vector
    holds a null or non-finite value or is too long for scores to fit a long.
    Vectors of different lengths never meet. Of rows that share an id only the
    smallest (label, vector) counts. Other columns are ignored. Columns:
    `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`; an anchor without positives or negatives has no row.
    """
    vector = F.col(f"`{vector_col}`")
    rows = vectors.where(usable_vector(vector)).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.struct(F.col(f"`{label_col}`").alias("label"), quantized(vector).alias("vector")).alias("row")
    )
    rows = rows.where("vec_id is not null and row.label is not null").groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = stored(rows.select("vec_id", "row.label", "row.vector"), "whole-vectors")
    asking = rows.where(anchors)
    # Scores fit 60 bits, so this window holds them all.
    anywhere = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    near = stored(_best_rows(rows, asking.withColumn("windows", anywhere), True, positives), "positives")
    part = lambda percent: F.col("score").cast("decimal(30,0)") * percent / 100
    low, high = F.ceil(part(share[0])).cast("long"), F.floor(part(share[1])).cast("long")
    window = F.struct(F.col("rank").cast("long").alias("window"), low.alias("low"), high.alias("high"))
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    asking = stored(asking.join(windows, asking["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "vector", "windows"), "anchors")
    found = _best_rows(rows, asking, False, negatives)
    near = near.select(F.col("anchor_id"), F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark, tables_dir):
    """Hard negatives for every hundredth embedding; every seventh row first moves on to the next of the ten labels."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), "vec_id % 100 = 0")
