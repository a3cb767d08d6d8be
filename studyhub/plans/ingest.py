"""Ingest jobs: landed pages to the raw store.

`ingest_pages` is the whole batch ingest over explicit inputs and a store;
the `(spark, tables_dir)` functions run it, or one of its steps, over a table
folder, appending to a fresh store folder so the folder's tables stay as they
are.
"""

import datetime as dt
import logging

from pyspark.sql import functions as F

from studyhub.functions import full_date
from studyhub.operators import ingest as ops
from studyhub.operators import reports, staging
from studyhub.operators.staging import parse_fields
from studyhub.plans.common import readonly_store
from studyhub.plans.staging import full_date_sql
from studyhub.session import fresh_dir
from studyhub.sources import filesystem, landing
from studyhub.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_ORDER = ["started_at", "run_id", "page_no"]
LANDING_ORDER = ["landed_at"]


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_pages")


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "ingest_runs")


def ingest_pages(spark, runs, pages, store, work_dir, ingested_at=None):
    """Batch ingest of landed pages under each run's caps into `store`.

    Steps: parse pages once (materialised), walk each run's pages, key check
    and fingerprint the taken documents (materialised, so the fingerprint is
    computed once), pick first arrivals of unseen content, materialise the
    outcomes, then append the new rows with ids after the store maximum.
    Runs that an earlier ingest into this store read to their end are left out.
    Returns an IngestResult; `result.failed` is true when a run stopped at an
    unparseable page (the append has happened by then).
    """
    ingested_at = ingested_at or _now()
    finished = store.finished_runs(spark)
    if finished is not None:
        runs = runs.join(finished, "run_id", "left_anti")
        pages = pages.join(runs.select("run_id"), "run_id", "left_semi")
    parsed = filesystem.materialize(ops.parse_landed(pages), f"{work_dir}/parsed_pages")
    docs = ops.with_fingerprint(ops.key_check(ops.taken_documents(runs, parsed)))
    docs = filesystem.materialize(docs, f"{work_dir}/taken_documents")
    stored = store.scan(spark)
    winners = ops.new_content(ops.first_arrivals(docs, RUN_ORDER), stored)
    outcome_rows = filesystem.materialize(
        ops.outcomes(docs.drop("study_json"), winners), f"{work_dir}/outcomes"
    )
    base_id = ops.max_store_id(stored)
    inserted = outcome_rows.where(F.col("outcome") == "inserted")
    new_rows = filesystem.materialize(
        ops.stamp_new_rows(inserted, docs, RUN_ORDER, base_id, ingested_at), f"{work_dir}/new_rows"
    )
    store.append(ops.with_documents(new_rows, docs))
    report = filesystem.materialize(ops.ingest_report(runs, outcome_rows, parsed), f"{work_dir}/report")
    store.record_finished(ops.finished_runs(runs, parsed))
    result = ops.IngestResult(outcomes=outcome_rows, report=report, appended=new_rows)
    for row in report.where(F.col("errors") > 0).select("run_id").collect():  # failing runs only
        log.error("run %s stopped at an unparseable page", row["run_id"])
    return result


def ingest_into_fresh_store(spark, tables_dir, ingested_at=None, store=None):
    """Runs `ingest_pages` for the folder's pending runs against `store`, or a new one over its raw_studies."""
    work = fresh_dir(spark, "ingest")
    store = store or readonly_store(tables_dir, f"{work}/store")
    result = ingest_pages(
        spark, _runs(spark, tables_dir), _pages(spark, tables_dir), store, f"{work}/steps", ingested_at
    )
    return result, store


def ingest_landed_pages(spark, tables_dir):
    """Per taken document of the batch ingest: its key, fingerprint and outcome."""
    result, _ = ingest_into_fresh_store(spark, tables_dir)
    return result.outcomes.select("run_id", "page_no", "position", "nct_id", "content_hash", "outcome")


def ingest_report(spark, tables_dir):
    """Per-run totals of the batch ingest."""
    result, _ = ingest_into_fresh_store(spark, tables_dir)
    return result.report


def read_pages(spark, tables_dir):
    """One row per study document of every parseable landed page."""
    return landing.read_pages(_pages(spark, tables_dir))


def quarantine_bad_pages(spark, tables_dir, target_root=None):
    """Writes landed files whose body is not a JSON object to a quarantine table and returns it."""
    bad = landing.quarantine_pages(_pages(spark, tables_dir))
    root = target_root or fresh_dir(spark, "quarantine")
    filesystem.publish(bad, root)
    return filesystem.read_published(spark, root)


def bounded_ingest(spark, tables_dir):
    """Pages (and documents per page) each run's ingest takes."""
    parsed = ops.parse_landed(_pages(spark, tables_dir))
    return ops.bounded_ingest(_runs(spark, tables_dir), parsed)


def key_check(spark, tables_dir):
    """Study key of each landed document, and whether it has one."""
    docs = ops.key_check(read_pages(spark, tables_dir))
    return docs.select("page_id", "position", "nct_id", "has_key")


def content_hash(spark, tables_dir):
    """Fingerprint of every landed document."""
    docs = ops.with_fingerprint(read_pages(spark, tables_dir), keyed_only=False)
    return docs.select("page_id", "position", "content_hash")


def new_content_anti_join(spark, tables_dir):
    """Keyed landed documents whose content is not stored yet (repeats among pages kept).

    The fingerprinted documents are written once to the work folder, since the
    anti-join reads them twice (candidates and their distinct fingerprints).
    """
    docs = ops.with_fingerprint(ops.key_check(read_pages(spark, tables_dir)).where("has_key"))
    docs = filesystem.materialize(
        docs.select("page_id", "position", "nct_id", "content_hash"), fresh_dir(spark, "new-content")
    )
    stored = read_table(spark, tables_dir, "raw_studies")
    return ops.new_content(docs, stored).select("page_id", "position", "nct_id", "content_hash")


def landed_documents(pages, runs):
    """Keyed, fingerprinted documents of all landed pages with landing order and the run's source."""
    parsed = landing.parse_pages(pages.drop("file_name"))
    docs = landing.page_documents(parsed).withColumn("position", F.col("position").cast("int"))
    docs = ops.with_fingerprint(ops.key_check(docs).where("has_key"))
    return docs.join(runs.select("run_id", "source"), "run_id", "left")


def append_new_content(spark, docs, store, work_dir, order_cols, ingested_at=None, base_id=None):
    """Appends the first arrival of every unseen fingerprint among `docs` to `store`.

    `docs` must be materialised (it is read twice). New ids start after
    `base_id`, or after the stored maximum when it is not given. Returns the
    appended rows with their page_id and position, materialised before the
    append.
    """
    ingested_at = ingested_at or _now()
    stored = store.scan(spark)
    winners = ops.new_content(ops.first_arrivals(docs, order_cols), stored)
    keys = docs.join(winners.select("page_id", "position"), ["page_id", "position"], "left_semi")
    if base_id is None:
        base_id = ops.max_store_id(stored)
    new_rows = filesystem.materialize(
        ops.stamp_new_rows(keys, docs, order_cols, base_id, ingested_at), f"{work_dir}/new_rows"
    )
    store.append(ops.with_documents(new_rows, docs))
    return new_rows


def insert_documents(spark, documents, store, order_by=(), ingested_at=None):
    """Stores documents that come with their key: `nct_id`, `source` and `study_json`.

    Key and source are stored as given, whatever the document says. Of equal
    contents the first by the columns `order_by` is stored, and none that the
    store has already. Rows without a key or without valid JSON are never
    stored. Returns every given row without its text, with `content_hash` and
    `inserted`.
    """
    work = fresh_dir(spark, "insert")
    rest = [c for c in documents.columns if c != "study_json"]
    order = {f"_order{n}": F.col(c) for n, c in enumerate(order_by)}
    given = documents.select(
        F.struct(*rest).alias("given"), "nct_id", "source", "study_json", *(c.alias(name) for name, c in order.items()),
        F.lit(0).alias("page_id"), F.monotonically_increasing_id().alias("position"),
    )
    docs = filesystem.materialize(ops.with_fingerprint(given), f"{work}/documents")
    stored = append_new_content(spark, docs, store, work, list(order), ingested_at)
    stored = stored.select("position", F.lit(True).alias("inserted"))
    return docs.join(stored, "position", "left").select(
        "given.*", "content_hash", F.coalesce("inserted", F.lit(False)).alias("inserted")
    )


def dedup_append(spark, tables_dir, store=None):
    """Appends every unseen keyed landed document (first arrival wins, no run caps); returns what was appended.

    Appends to `store`, or to a new one over the folder's raw_studies.
    """
    work = fresh_dir(spark, "dedup")
    store = store or readonly_store(tables_dir, f"{work}/store")
    docs = filesystem.materialize(
        landed_documents(_pages(spark, tables_dir), _runs(spark, tables_dir)), f"{work}/documents"
    )
    new_rows = append_new_content(spark, docs, store, work, LANDING_ORDER)
    return new_rows.select("content_hash", "nct_id", "source", "page_id", "position")


def ingest_errors_by_run(spark, tables_dir):
    """Every page that a run could not read, wherever its walk stopped, to be fetched again."""
    return ops.unreadable_pages(_runs(spark, tables_dir), _pages(spark, tables_dir), read_table(spark, tables_dir, "page_retries"))


def incremental_since_watermark(spark, tables_dir):
    """Keyed landed documents whose last-update date is after the newest one already stored."""
    stored = parse_fields(read_table(spark, tables_dir, "raw_studies"), ["last_update"])
    watermark = stored.agg(F.max(full_date(F.col("last_update")))).scalar()
    docs = ops.parse_document_fields(
        read_pages(spark, tables_dir),
        nct_id=("protocolSection", "identificationModule", "nctId"),
        last_update=("protocolSection", "statusModule", "lastUpdatePostDateStruct", "date"),
    )
    dated = docs.withColumn("last_update", full_date(F.col("last_update"))).where(
        F.col("nct_id").isNotNull() & F.col("last_update").isNotNull()
    )
    return dated.where(watermark.isNull() | (F.col("last_update") > watermark)).select(
        "page_id", "position", "nct_id", "last_update"
    )


def scheduled_refresh(spark, tables_dir, retries=1, store=None):
    """Ingest pending runs, refresh the staging views over the grown store, validate the analytics.

    Adds to `store`, or to a new one over the folder's raw_studies; runs that
    an earlier refresh of the same store has finished are not read again.
    Each step starts only after the previous one succeeded; a step that
    raises is retried `retries` times.
    """

    def attempt(step, *args):
        for n in range(retries + 1):
            try:
                return step(*args)
            except Exception:
                if n == retries:
                    raise
                log.warning("step %s failed; retrying", getattr(step, "__name__", "step"), exc_info=True)

    from studyhub.plans.gold import gold_parsed_once

    _, store = attempt(ingest_into_fresh_store, spark, tables_dir, None, store)
    grown = store.scan(spark)
    attempt(staging.register_views, spark, grown)
    return attempt(lambda: reports.validate_analytics(spark, gold_parsed_once(spark, grown)))


# Equivalent SQL (DuckDB dialect) for the page and ingest steps above.
_PARSEABLE = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

PAGE_DOCUMENTS_SQL = f"""
SELECT page_id, run_id, page_no, CAST(i - 1 AS INTEGER) AS position, doc
FROM (SELECT page_id, run_id, page_no, unnest(arr) AS doc, generate_subscripts(arr, 1) AS i
      FROM (SELECT page_id, run_id, page_no,
                   from_json(CASE WHEN {_PARSEABLE} AND json_type(body, '$.studies') = 'ARRAY'
                                  THEN body->'$.studies' END, '["JSON"]') AS arr
            FROM landed_pages))
"""

QUARANTINE_BAD_PAGES_SQL = f"""
SELECT page_id, run_id, page_no, file_name, CAST(length(body) AS BIGINT) AS body_chars
FROM landed_pages WHERE NOT {_PARSEABLE}
"""

KEY_CHECK_SQL = f"""
SELECT page_id, position, nct_id, nct_id IS NOT NULL AS has_key
FROM (SELECT page_id, position, doc->>'$.protocolSection.identificationModule.nctId' AS nct_id
      FROM ({PAGE_DOCUMENTS_SQL}))
"""

# The page walk as a recursive query: one step per taken page.
BOUNDED_INGEST_SQL = f"""
WITH RECURSIVE pages AS (
  SELECT lp.run_id, lp.page_no, lp.page_id, {_PARSEABLE} AS ok,
         CASE WHEN {_PARSEABLE} AND json_type(body, '$.studies') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.studies') AS INTEGER) END AS n,
         CASE WHEN {_PARSEABLE} THEN coalesce(body->>'$.nextPageToken', '') <> '' ELSE false END AS has_token
  FROM landed_pages lp
  WHERE lp.page_id IN (SELECT min(page_id) FROM landed_pages GROUP BY run_id, page_no)
),
walk AS (
  SELECT r.run_id, p.page_no, p.page_id,
         CAST(CASE WHEN r.max_studies IS NULL THEN p.n ELSE least(p.n, r.max_studies) END AS INTEGER) AS studies_taken,
         1 AS pages_taken,
         CASE WHEN r.max_studies IS NULL THEN p.n ELSE least(p.n, r.max_studies) END AS docs_taken,
         NOT p.has_token AS last
  FROM ingest_runs r JOIN pages p ON p.run_id = r.run_id AND p.page_no = 1
  WHERE coalesce(r.max_pages, 1) >= 1 AND coalesce(r.max_studies, 1) >= 1 AND p.ok AND coalesce(p.n, 0) > 0
  UNION ALL
  SELECT w.run_id, p.page_no, p.page_id,
         CAST(CASE WHEN r.max_studies IS NULL THEN p.n ELSE least(p.n, r.max_studies - w.docs_taken) END AS INTEGER),
         w.pages_taken + 1,
         w.docs_taken + CASE WHEN r.max_studies IS NULL THEN p.n ELSE least(p.n, r.max_studies - w.docs_taken) END,
         NOT p.has_token
  FROM walk w JOIN ingest_runs r ON r.run_id = w.run_id
       JOIN pages p ON p.run_id = w.run_id AND p.page_no = w.page_no + 1
  WHERE NOT w.last AND (r.max_pages IS NULL OR w.pages_taken < r.max_pages)
        AND (r.max_studies IS NULL OR w.docs_taken < r.max_studies) AND p.ok AND coalesce(p.n, 0) > 0
)
SELECT run_id, page_no, page_id, studies_taken FROM walk
"""

INCREMENTAL_SINCE_WATERMARK_SQL = f"""
WITH w AS (SELECT max({full_date_sql("raw_json->>'$.protocolSection.statusModule.lastUpdatePostDateStruct.date'")}) AS wm
           FROM raw_studies),
docs AS (SELECT page_id, position, doc->>'$.protocolSection.identificationModule.nctId' AS nct_id,
                {full_date_sql("doc->>'$.protocolSection.statusModule.lastUpdatePostDateStruct.date'")} AS last_update
         FROM ({PAGE_DOCUMENTS_SQL}))
SELECT page_id, position, nct_id, last_update FROM docs, w
WHERE nct_id IS NOT NULL AND last_update IS NOT NULL AND (w.wm IS NULL OR last_update > w.wm)
"""
