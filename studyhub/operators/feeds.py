"""Health of the page feeds: how much they deliver, how much of it can't be read, and how late it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub.operators.sequence import ordered_index
from studyhub.sources.landing import parse_pages

SHARES = {"median_delay_s": 50, "p95_delay_s": 95}


def feed_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """One narrow row per file: `landing_date`, `source` (null for an unknown run), `readable`, `documents`, `delay` in microseconds."""
    facts = parse_pages(files).select(
        "run_id", F.to_date("landed_at").alias("landing_date"), F.col("parseable").alias("readable"),
        F.coalesce("n_studies", F.lit(0)).alias("documents"), F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")).alias("delay"),
    )
    return facts.join(runs.select("run_id", "source"), "run_id", "left").drop("run_id")


def feed_health(files: DataFrame) -> DataFrame:
    """Per day and source: files, unreadable ones, documents, and the delays that half and 95 % of the files don't exceed.

    Takes stored `feed_files` rows. The delays are exact: files are numbered in
    one order of day, source and delay, and the wanted places follow from the
    counts, so no day is ever sorted in one task.
    """
    group = ["landing_date", "source"]
    indexed = ordered_index(files, [*group, "delay"])
    counts = indexed.groupBy(*group).agg(
        F.count("*").alias("files"), F.count_if(~F.col("readable")).alias("unreadable_files"), F.sum("documents").alias("documents"), F.min("seq").alias("first")
    )
    place = lambda share: F.col("first") + F.ceil(F.col("files") * share / 100) - 1
    places = F.array(*(F.struct(F.lit(name).alias("name"), place(share).cast("long").alias("seq")) for name, share in SHARES.items()))
    delays = counts.select("first", F.inline(places)).join(indexed.select("seq", (F.col("delay") / 1e6).alias("delay")), "seq")
    delays = delays.groupBy("first").agg(*(F.max(F.when(F.col("name") == name, F.col("delay"))).alias(name) for name in SHARES))
    return counts.join(delays, "first").select(*group, "files", "unreadable_files", "documents", *SHARES)
