"""What the store knew at a given moment, and whether it agrees with what the registry delivered last.

Both look at stored versions and at the documents that landed pages add to
them. Texts are left out: all steps work on keys, times and fingerprints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub.operators.ingest import first_arrivals, new_content
from studyhub.operators.sequence import last_seen
from studyhub.operators.versions import newest_per_key


def added_versions(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of `docs` that a direct ingest would add to the store: first arrivals of unseen content."""
    winners = new_content(first_arrivals(docs, ["landed_at"]), stored)
    return docs.join(winners.select("page_id", "position"), ["page_id", "position"], "left_semi")


def known_versions(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored and added versions with `known_from` and `arrival`, which orders versions known from the same time."""
    old = F.struct(F.lit(0).alias("added"), F.col("id").alias("number"), F.lit(0).alias("position"))
    new = F.struct(F.lit(1).alias("added"), F.col("page_id").alias("number"), F.col("position"))
    columns = lambda time, arrival: ("nct_id", "content_hash", F.col(time).alias("known_from"), arrival.alias("arrival"))
    return stored.select(*columns("ingested_at", old)).unionByName(added.select(*columns("landed_at", new)))


def version_at_request(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request the version of its key that was known last at that time; nulls when there was none.

    Keys match by exact text. Versions and requests are put into one order by
    key and time, and each request takes the last version before it. Copies of
    a request count once.
    """
    asked = requests.dropDuplicates(["request_id"]).select(
        "nct_id", F.col("requested_at").alias("at"), F.struct("request_id", "requested_at").alias("request")
    )
    wanted = versions.join(asked.select("nct_id").distinct(), "nct_id", "left_semi")
    version = F.struct("nct_id", "content_hash", "known_from").alias("version")
    events = wanted.select("nct_id", F.col("known_from").alias("at"), "arrival", version).unionByName(asked, allowMissingColumns=True)
    # A version without a time is older than any; at equal times versions come before requests.
    order = [F.col("nct_id"), F.col("at").asc_nulls_first(), F.col("request").isNotNull(), F.col("arrival"), F.col("request.request_id")]
    found = last_seen(events, order, F.col("version"), "last_version").where("request is not null")
    own = F.when(F.col("last_version.nct_id") == F.col("nct_id"), F.col("last_version"))
    return found.select("request.request_id", "nct_id", "request.requested_at", own["content_hash"].alias("content_hash"), own["known_from"].alias("known_from"))


def reconcile(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """For every delivered key its last delivery, and whether the store's newest version says the same.

    The newest version is the one that `docs` would add last, or else the
    newest stored one. They differ when a study returned to an earlier state,
    which isn't stored again, or when an older page landed late.
    """
    last = F.max_by(F.struct("content_hash", "fetched_at"), F.struct("fetched_at", "page_id", "position"))
    delivered = docs.groupBy("nct_id").agg(last.alias("last"))
    arrival = F.struct("landed_at", "page_id", "position")
    added = added_versions(docs, stored).groupBy("nct_id").agg(F.max_by("content_hash", arrival).alias("added_hash"))
    held = stored.join(delivered.select("nct_id"), "nct_id", "left_semi").select("nct_id", "content_hash", "ingested_at", "id")
    held = newest_per_key(held, "nct_id", ["nct_id", F.col("content_hash").alias("held_hash")])
    found = delivered.join(added, "nct_id", "left").join(held, "nct_id", "left").withColumn("stored_hash", F.coalesce("added_hash", "held_hash"))
    return found.select(
        "nct_id", F.col("last.content_hash").alias("delivered_hash"), F.col("last.fetched_at").alias("delivered_at"), "stored_hash",
        F.coalesce(F.col("last.content_hash") == F.col("stored_hash"), F.lit(False)).alias("matches"),
    )
