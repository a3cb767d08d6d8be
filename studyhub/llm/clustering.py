"""Exact k-means on integer vectors, with distances skipped by Ptolemy's inequality.

For any vector v, centroid c and two pivots p and q, Ptolemy's inequality gives
d(v,c) * d(p,q) >= |d(v,p) * d(c,q) - d(v,q) * d(c,p)|. The distances of all
vectors to a few fixed pivots are computed once and stored with them, so every
round gets lower bounds for all centroids from a handful of numbers per vector.
Only centroids whose bound doesn't exceed the best distance found are compared,
in whole numbers. Bounds are lowered by more than their rounding error, so the
result is that of comparing everything.

Each round reads the stored vectors once. Tasks return sums per cluster and
dimension, and the driver sees nothing but the centroids.
"""

from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.quantized import quantized, usable_vector, whole_matrix

PIVOTS = 6
MEMBER = "cluster int, distance long"


def _squared(rows, point):
    return ((rows - point) ** 2).sum(axis=1)


def far_apart(points, n):
    """Up to `n` of `points`, each the farthest from those before it; copies are left out."""
    chosen, nearest = [], np.full(len(points), np.iinfo(np.int64).max)
    while len(chosen) < n and len(points) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(points, points[chosen[-1]]))
    return points[chosen]


def lower_bounds(to_pivots, centroids, pivots):
    """Squared lower bounds of the distances from vectors, given by their pivot distances, to all centroids."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    from_centroids = np.sqrt(np.stack([_squared(centroids, p) for p in pivots], axis=1).astype(float))
    for p, q in combinations(range(len(pivots)), 2):
        one = to_pivots[:, p, None] * from_centroids[None, :, q]
        other = to_pivots[:, q, None] * from_centroids[None, :, p]
        apart = np.sqrt(float(_squared(pivots[p : p + 1], pivots[q])[0]))
        np.maximum(bounds, (np.abs(one - other) - 1e-13 * (one + other)) / apart, out=bounds)
    return bounds**2 * (1 - 1e-12)


def nearest_centroids(vectors, to_pivots, centroids, pivots):
    """Nearest centroid of each vector (ties: the first), its squared distance, and how many distances were computed."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    compared = len(vectors)
    guess = cluster.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (guess != number))
        found = _squared(vectors[rows], centroid)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, found[better]
        compared += len(rows)
    return cluster, distance, compared


def _with_pivot_distances(vectors, pivots):
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        rows = whole_matrix(column)
        squared = np.stack([_squared(rows, p) for p in pivots], axis=1) if len(rows) else np.zeros((0, len(pivots)))
        return pa.array(list(np.sqrt(squared.astype(float))), pa.list_(pa.float64()))

    return vectors.withColumn("to_pivots", measure("vector"))


def _assigned(batch, centroids, pivots):
    vectors = whole_matrix(batch["vector"])
    to_pivots = batch["to_pivots"].flatten().to_numpy().reshape(len(vectors), -1)
    return vectors, *nearest_centroids(vectors, to_pivots, centroids, pivots)[:2]


def _moved(vectors, centroids, pivots):
    """Centroids after one round: the floor of each non-empty cluster's mean."""

    def add_up(batches):
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows, cluster, _ = _assigned(batch, centroids, pivots)
            np.add.at(sums, cluster, rows)
            sizes += np.bincount(cluster, minlength=len(centroids))
        number, place = np.indices(centroids.shape)
        held = np.flatnonzero(np.repeat(sizes > 0, centroids.shape[1]))
        columns = {"cluster": number, "place": place, "total": sums, "n": np.repeat(sizes[:, None], centroids.shape[1], axis=1)}
        yield pa.RecordBatch.from_pydict({name: values.ravel()[held] for name, values in columns.items()})

    parts = vectors.select("vector", "to_pivots").mapInArrow(add_up, "cluster long, place long, total long, n long")
    means = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = centroids.copy()
    cluster, place, total, n = (means[c].to_numpy() for c in ("cluster", "place", "total", "n"))
    moved[cluster, place] = total // n
    return moved


def cluster_vectors(vectors, id_col="vec_id", vector_col="embedding", dims=64, clusters=40, rounds=5, seed="2", pivots=PIVOTS):
    """Group vectors around `clusters` centroids; returns one row per usable vector.

    Components become whole numbers, floor(256 * x). Vectors that are null,
    hold a null or non-finite value or don't have `dims` components take no
    part, nor do those too long for a squared distance to fit a long (a length
    of about four million). The first centroids are the vectors whose id, behind
    the seed and a colon, has the smallest SHA-256; of repeated ids the smaller
    vector comes first, and null ids are never chosen. With fewer vectors than
    `clusters` there are as many centroids as vectors. Repeated rows stay and
    count repeatedly; other columns are ignored.

    Columns: `vec_id`, `cluster`, `distance` (squared), `cluster_inertia` and
    `inertia` (distances summed over the cluster and over all) and
    `centroid_sha256`, of the final centroid's components joined by commas.
    """
    raw = F.col(f"`{vector_col}`")
    usable = vectors.where(usable_vector(raw) & (F.size(raw) == dims))
    rows = usable.select(F.col(f"`{id_col}`").alias("vec_id"), quantized(raw).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").toArrow()
    centroids = whole_matrix(first["vector"].combine_chunks(), dims)
    fixed = far_apart(centroids, pivots)
    held = stored(_with_pivot_distances(rows, fixed), "pivot-distances") if len(centroids) else None
    for _ in range(rounds if held else 0):
        centroids = _moved(held, centroids, fixed)

    def assign(batches):
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, fixed)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {MEMBER}"
    spark = vectors.sparkSession
    members = stored(held.mapInArrow(assign, kind), "clusters") if held else spark.createDataFrame([], kind)
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda number: sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest()
    facts = [(number, total, sum(inertia.values()), digest(number)) for number, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    facts = F.broadcast(facts)
    return members.join(facts, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark, tables_dir):
    """Forty clusters of all embeddings after five rounds."""
    return cluster_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
