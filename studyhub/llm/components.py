"""Connected components of a graph given as a table of links.

Alternates two star-making steps: each node's larger neighbours are tied to
its smallest neighbour, then each node and its smaller neighbours are tied to
the smallest of them. The links turn into one star per component within a few
passes, about the logarithm of the longest path. Every pass is an aggregation
with map-side combining and a join that can split a much-linked node, so no
component is ever gathered in one task or on the driver.
"""

from pyspark.sql import functions as F


def _smallest(links):
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _tie_larger(links):
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _smallest(both).select("u", F.least("u", "m").alias("m"))
    tied = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _tie_smaller(links):
    # Every link runs from the larger node u to the smaller node v.
    smallest = _smallest(links)
    tied = links.join(smallest, "u").where(F.col("v") > F.col("m"))
    return (
        tied.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(smallest.select("u", F.col("m").alias("v")))
        .distinct()
    )


def _signature(links):
    row = links.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")
    ).first()
    return row["n"], row["s"]


def components(links):
    """Smallest reachable node of every linked node.

    `links` has two columns of comparable node ids; direction, repeats and
    self-links don't matter, links with a null end are ignored. Returns `node`
    and `root`, one row per node that has a link to another node; nodes
    without one are absent. An empty table gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("differ"))
        .where("differ")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = _signature(stars)
    while before[0]:
        stars = _tie_smaller(_tie_larger(stars)).checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    leaves = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return leaves.unionByName(roots)
