"""Store jobs: scans, counts, version history, status changes, monitoring, re-hash and export."""

from pyspark.sql import functions as F

from studyhub.functions import content_hash
from studyhub.operators import versions
from studyhub.plans.common import raw
from studyhub.session import fresh_dir
from studyhub.sources import filesystem
from studyhub.sources.raw_store import RawStore
from studyhub.sources.tables import read_table, table_path


def raw_scan(spark, tables_dir, store_path=None):
    """The raw store with its fixed six columns; an absent store is created empty first.

    With `store_path`, that folder is the store (created when absent);
    otherwise the folder's raw_studies table is scanned.
    """
    if store_path is not None:
        return RawStore(store_path).create(spark).scan(spark)
    store = RawStore(fresh_dir(spark, "store"), [table_path(tables_dir, "raw_studies")])
    return store.create(spark).scan(spark)


def count_studies(spark, tables_dir):
    """Number of stored versions."""
    return versions.count_studies(raw(spark, tables_dir))


def count_unique_studies(spark, tables_dir):
    """Number of distinct store keys (exact text)."""
    return versions.count_unique_studies(raw(spark, tables_dir))


def approx_unique_studies(spark, tables_dir):
    """Estimated number of distinct store keys."""
    return versions.approx_unique_studies(raw(spark, tables_dir))


def version_counts(spark, tables_dir):
    """Versions per key with first and last ingest time."""
    return versions.version_counts(raw(spark, tables_dir))


def latest_study(spark, tables_dir):
    """The newest stored version of every key."""
    return versions.latest_study(raw(spark, tables_dir))


def study_history(spark, tables_dir):
    """Every version of each key in history_requests, ranked newest first."""
    requests = read_table(spark, tables_dir, "history_requests")
    return versions.study_history(raw(spark, tables_dir), requests)


def study_lookup(spark, tables_dir, nct_id="NCT99999901", latest_only=False):
    """All stored versions of one key, newest first, or only the newest."""
    return versions.study_lookup(raw(spark, tables_dir), nct_id, latest_only)


def stale_studies(spark, tables_dir, max_age_days=180, as_of=None):
    """Keys whose newest stored version is older than the given age, to schedule their refresh."""
    return versions.stale_studies(raw(spark, tables_dir), max_age_days, as_of)


def status_transitions(spark, tables_dir):
    """Status changes between consecutive versions of each key."""
    return versions.status_transitions(raw(spark, tables_dir))


def completion_delays(spark, tables_dir):
    """How far each study's primary completion date has moved since its first stored version."""
    return versions.completion_delays(raw(spark, tables_dir))


def status_by_month(spark, tables_dir):
    """Studies per overall status at the end of each month, as the store knew it then."""
    return versions.status_by_month(raw(spark, tables_dir))


def section_changes(spark, tables_dir, target_root=None):
    """Writes the audit trail of the store, the sections each new version changed, and returns it.

    Section digests are stored first, so that ordering the versions reads no document again.
    """
    sections = filesystem.materialize(versions.sections(raw(spark, tables_dir)), fresh_dir(spark, "sections"))
    root = target_root or fresh_dir(spark, "section-changes")
    filesystem.publish(versions.section_changes(sections), root)
    return filesystem.read_published(spark, root)


def ingest_volume_by_day(spark, tables_dir):
    """Stored rows and distinct keys per ingest day and source."""
    return versions.ingest_volume_by_day(raw(spark, tables_dir))


def rehash_store(spark, tables_dir):
    """Stored rows whose fingerprint is wrong or whose text is not valid JSON."""
    store = raw(spark, tables_dir).select("id", "content_hash", "raw_json")
    checked = store.withColumn("recomputed_hash", content_hash(F.col("raw_json")))
    return checked.where(
        F.col("recomputed_hash").isNull() | (F.col("recomputed_hash") != F.col("content_hash"))
    ).select("id", "content_hash", "recomputed_hash")


def export_store_by_month(spark, tables_dir, export_root=None):
    """Exports the store as Parquet partitioned by ingest year and month; returns rows per partition.

    Each export is a new committed version of the export table, which replaces
    the previous one for readers in one step.
    """
    root = export_root or fresh_dir(spark, "export")
    rows = raw(spark, tables_dir).withColumn("year", F.year("ingested_at")).withColumn(
        "month", F.month("ingested_at")
    )
    filesystem.publish(rows, root, partition_by=("year", "month"))
    written = filesystem.read_published(spark, root)
    return written.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# Equivalent SQL (DuckDB dialect) for the store jobs above.
RAW_SCAN_SQL = "SELECT id, nct_id, source, raw_json, content_hash, ingested_at FROM raw_studies"
COUNT_STUDIES_SQL = "SELECT COUNT(*) AS n_rows FROM raw_studies"
COUNT_UNIQUE_STUDIES_SQL = "SELECT COUNT(DISTINCT nct_id) AS n_studies FROM raw_studies"
VERSION_COUNTS_SQL = """SELECT nct_id, COUNT(*) AS versions, MIN(ingested_at) AS first_ingested_at,
       MAX(ingested_at) AS last_ingested_at
FROM raw_studies GROUP BY nct_id"""
LATEST_STUDY_SQL = """SELECT nct_id, id, source, raw_json, content_hash, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY ingested_at DESC NULLS LAST, id DESC) AS rn
  FROM raw_studies)
WHERE rn = 1"""
STUDY_HISTORY_SQL = """SELECT r.nct_id, r.id, r.source, r.raw_json, r.content_hash, r.ingested_at,
       CAST(row_number() OVER (PARTITION BY r.nct_id ORDER BY r.ingested_at DESC NULLS LAST, r.id DESC) AS INTEGER) AS version_rank
FROM raw_studies r WHERE r.nct_id IN (SELECT nct_id FROM history_requests)"""
STATUS_TRANSITIONS_SQL = """SELECT nct_id, id, from_status, to_status, ingested_at FROM (
  SELECT nct_id, id, ingested_at,
         raw_json->>'$.protocolSection.statusModule.overallStatus' AS to_status,
         lag(raw_json->>'$.protocolSection.statusModule.overallStatus') OVER w AS from_status,
         row_number() OVER w AS n
  FROM raw_studies
  WINDOW w AS (PARTITION BY nct_id ORDER BY ingested_at ASC NULLS FIRST, id ASC))
WHERE n > 1 AND from_status IS DISTINCT FROM to_status"""
INGEST_VOLUME_BY_DAY_SQL = """SELECT CAST(ingested_at AS DATE) AS ingest_date, source, COUNT(*) AS rows,
       COUNT(DISTINCT nct_id) AS studies
FROM raw_studies GROUP BY ALL"""
EXPORT_STORE_BY_MONTH_SQL = """SELECT CAST(year(ingested_at) AS INTEGER) AS year, CAST(month(ingested_at) AS INTEGER) AS month,
       COUNT(*) AS rows
FROM raw_studies GROUP BY ALL"""
