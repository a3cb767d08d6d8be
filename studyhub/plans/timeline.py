"""Jobs on what was delivered and known when: versions in force, reconciliation with the registry, feed health."""

from studyhub.operators import feeds, timeline
from studyhub.plans.common import raw
from studyhub.plans.ingest import landed_documents
from studyhub.session import fresh_dir
from studyhub.sources.filesystem import materialize
from studyhub.sources.tables import read_table


def _deliveries(spark, tables_dir):
    """Keyed documents of all landed pages with their fingerprint and times, without their texts."""
    docs = landed_documents(read_table(spark, tables_dir, "landed_pages"), read_table(spark, tables_dir, "ingest_runs"))
    narrow = docs.select("nct_id", "content_hash", "page_id", "position", "fetched_at", "landed_at")
    return materialize(narrow, fresh_dir(spark, "deliveries"))


def version_at_request(spark, tables_dir):
    """The study version in force at each history request, to reproduce what the user was shown."""
    stored = raw(spark, tables_dir)
    versions = timeline.known_versions(stored, timeline.added_versions(_deliveries(spark, tables_dir), stored))
    return timeline.version_at_request(versions, read_table(spark, tables_dir, "history_requests"))


def reconcile_store(spark, tables_dir):
    """What the registry delivered last under each key, and whether the store agrees once all of it is ingested."""
    return timeline.reconcile(_deliveries(spark, tables_dir), raw(spark, tables_dir))


def feed_health(spark, tables_dir):
    """Daily health of each page feed over first and repeated fetches."""
    files = read_table(spark, tables_dir, "landed_pages").unionByName(read_table(spark, tables_dir, "page_retries"))
    facts = feeds.feed_files(files, read_table(spark, tables_dir, "ingest_runs"))
    return feeds.feed_health(materialize(facts, fresh_dir(spark, "feed-files")))
