"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors at a small angle have nearly the same value on any random
direction. Vectors are projected on many directions; on each, sorted, a window
centred on the query's value picks the vectors it collides with. Pairs that
collide on enough directions are compared exactly. The window and the number
of collisions asked for follow from the wanted recall at the similarity
threshold.

Only vectors with one label are compared. A label's vectors are first cut into
cells by the sign of a few more projections, one more each time the largest
label doubles; a query also visits the cells that its window reaches. Cells
are dealt out in blocks of bounded size, so a label or a group of similar
vectors of any size is shared among tasks, and a task returns one row per
vector, never the pairs.
"""

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.components import components
from studyhub.llm.simhash import local_roots

DIRECTIONS = 24
WINDOW_SIGMAS = 2.0
CELL_SIGMAS = 2.5
RECALL = 0.999
CELL_ROWS = 8_192
BLOCK_ROWS = 1_024


def collisions_needed(directions, sigmas, recall):
    """Most collisions that may be asked for so that a pair at the threshold passes with chance `recall`."""
    hit = erf(sigmas / sqrt(2))
    chance, needed = 0.0, directions
    for count in range(directions, -1, -1):
        chance += comb(directions, count) * hit**count * (1 - hit) ** (directions - count)
        needed = count
        if chance >= recall:
            break
    return needed


def _directions(dims, n, seed):
    return np.random.default_rng([seed, dims]).standard_normal((dims, n))


def _unit(table):
    """Vectors of a table as unit rows in double precision."""
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    rows = flat.reshape(table.num_rows, -1)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(vectors, splits, reach):
    """Add each vector's home cell, the cells its window touches, and the splits it lies near, as bits."""

    @F.arrow_udf("struct<home:long,near:long,visits:array<long>>")
    def place(column: pa.Array) -> pa.Array:
        homes, near, visits = [], [], []
        for vector in column:
            v = np.array(vector.as_py(), np.float64)
            at = v @ _directions(len(v), splits, 1) / sqrt(v @ v) if splits else np.zeros(0)
            reached = [0]
            for bit, value in enumerate(at):
                sides = [value >= 0] if abs(value) > reach else [False, True]
                reached = [cell | int(side) << bit for cell in reached for side in sides]
            homes.append(sum(int(value >= 0) << bit for bit, value in enumerate(at)))
            near.append(sum(int(abs(value) <= reach) << bit for bit, value in enumerate(at)))
            visits.append(reached)
        columns = [pa.array(homes, pa.int64()), pa.array(near, pa.int64()), pa.array(visits, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["home", "near", "visits"])

    return vectors.withColumn("cells", place("vector"))


def _compare(threshold, window, needed):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        unit = _unit(table)
        ask, base = np.flatnonzero(asks), np.flatnonzero(~asks)
        own, near = table["own"].to_numpy(), table["near"].to_numpy()
        links, ends = np.zeros(table.num_rows, np.int64), []
        if len(ask) and len(base):
            count = np.zeros((len(ask), len(base)), np.int8)
            spots = unit @ _directions(unit.shape[1], DIRECTIONS, 2)
            for spot in spots.T:
                ordered = np.sort(spot[base])
                rank = np.searchsorted(ordered, spot[base]).astype(np.int32)
                low = np.searchsorted(ordered, spot[ask] - window).astype(np.int32)
                high = np.searchsorted(ordered, spot[ask] + window, "right").astype(np.int32)
                count += (rank >= low[:, None]) & (rank < high[:, None])
            q, b = np.nonzero(count >= needed)
            for at in range(0, len(q), 50_000):
                i, j = ask[q[at : at + 50_000]], base[b[at : at + 50_000]]
                close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                # Where the other vector asks in this one's cell too, the pair counts there or here, not twice.
                asked_back = (own[i] ^ own[j]) & ~near[j] == 0
                close &= (node[i] < node[j]) | ((node[i] != node[j]) & ~asked_back)
                i, j = i[close], j[close]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                ends.append((i, j))
        ids, place = np.unique(node, return_inverse=True)
        a, b = (np.concatenate([end[side] for end in ends] or [np.zeros(0, int)]) for side in (0, 1))
        root = local_roots(len(ids), place[a], place[b])
        tied, linked = root != np.arange(len(ids)), np.flatnonzero(links)
        return pa.table(
            {
                "node": np.concatenate((node[linked], ids[tied])),
                "links": np.concatenate((links[linked], np.zeros(tied.sum(), np.int64))),
                "root": np.concatenate((node[linked], ids[root[tied]])),
            }
        )

    return compare


def _is_usable(vector):
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def similar_vectors(vectors, id_col="vec_id", vector_col="embedding", label_col="label", threshold=0.98, cell_rows=CELL_ROWS):
    """Links and groups of the vectors with equal labels and a cosine of at least `threshold`.

    Returns one row per row of `vectors`: `vec_id`, `n_links` (other rows
    linked directly, copies included) and `component_id` (smallest id
    reachable over links, its own included). Vectors link with nothing, and
    keep their own id, when the label or id is null or when they are null,
    empty, zero or hold null or non-finite values; vectors of different
    lengths are never compared. Found links are exact; a pair just at the
    threshold is found with a chance of about `RECALL`, closer pairs more
    surely. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"), F.col(f"`{label_col}`").alias("label")
    )
    usable = rows.where(_is_usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    texts = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    texts = stored(texts.withColumn("dims", F.size("vector")), "vectors")
    largest = texts.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    splits = max(0, int(np.ceil(np.log2(max(1, largest / cell_rows)))))
    sigma = sqrt(2 - 2 * threshold)
    placed = stored(_cells(texts, splits, CELL_SIGMAS * sigma), "vector-cells")

    cell = ["label", "dims", "home"]
    sizes = placed.select("label", "dims", F.col("cells.home").alias("home")).groupBy(*cell).count()
    sizes = sizes.select(*cell, F.ceil(F.col("count") / BLOCK_ROWS).cast("long").alias("blocks"))
    ask_part, base_part = (F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks")) for seed in (1, 2))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    row = ["node", "copies", "vector", F.col("cells.home").alias("own"), F.col("cells.near").alias("near")]
    base = placed.withColumn("home", F.col("cells.home")).join(sizes, cell)
    base = base.select(*cell, every.alias("ask_block"), base_part.alias("block"), F.lit(False).alias("asks"), *row)
    asks = placed.withColumn("home", F.explode("cells.visits")).join(sizes, cell)
    asks = asks.select(*cell, ask_part.alias("ask_block"), every.alias("block"), F.lit(True).alias("asks"), *row)
    compare = _compare(threshold, WINDOW_SIGMAS * sigma, collisions_needed(DIRECTIONS, WINDOW_SIGMAS, RECALL))
    met = base.unionByName(asks).groupBy(*cell, "ask_block", "block").applyInArrow(compare, "node long, links long, root long")
    met = stored(met, "vector-links")

    direct = met.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(met.where("node <> root").select("node", "root"))
    groups = texts.join(direct, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    keyed = rows.withColumn("group_id", F.when(F.col("vec_id").isNotNull() & _is_usable(F.col("vector")), F.col("label")))
    found = keyed.join(groups, (keyed["group_id"] == groups["label"]) & (keyed["vector"] == groups["vector"]), "left")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_groups(spark, tables_dir):
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    found = similar_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
