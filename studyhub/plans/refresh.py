"""The scheduled ingest on one lasting store, and how far it has got with each fetch run.

Beside the store, a folder per refresh holds what the refresh decided, in small
tables without documents. A refresh that was stopped goes on from the tables it
had committed, so it appends nothing twice and loses no count.
"""

import datetime as dt
import logging

from pyspark.sql import functions as F

from studyhub.operators import ingest as ops
from studyhub.operators import refresh as walk
from studyhub.plans.common import readonly_store
from studyhub.session import fresh_dir
from studyhub.sources import filesystem
from studyhub.sources.tables import read_table

log = logging.getLogger(__name__)


def _log_path(store):
    return f"{store.append_path.rstrip('/')}-refreshes"


def _once(spark, path, make):
    """The table at `path`, written first unless an earlier attempt committed it."""
    if not filesystem.committed_versions(spark, path):
        filesystem.publish(make(), path)
    return filesystem.read_published(spark, path)


def taken_pages(spark, store):
    """Every page that finished refreshes of this store took, and how many documents it added."""
    root = _log_path(store)
    tables = [f"{root}/{day}/taken" for day in filesystem.list_dirs(spark, root)]
    paths = [f"{t}/{version}" for t in tables for version in filesystem.committed_versions(spark, t)[:1]]
    if not paths:
        return spark.createDataFrame([], walk.TAKEN_PAGES)
    return spark.read.schema(walk.TAKEN_PAGES).parquet(*paths)


def refresh(spark, runs, files, store, until):
    """Continue every unfinished run with the files landed up to the end of the date `until`.

    `files` come from `operators.refresh.page_files`. Days since the last
    refresh are caught up as if each had had its own. Finished runs' pages are
    not read. Returns all pages taken so far; repeating a refresh adds nothing.
    """
    root = _log_path(store)
    days = [d for d in filesystem.list_dirs(spark, root) if d < until.isoformat()]
    stopped = [d for d in days if not filesystem.committed_versions(spark, f"{root}/{d}/taken")]
    for day in [*stopped, until.isoformat()]:
        if not filesystem.committed_versions(spark, f"{root}/{day}/taken"):
            _refresh(spark, runs, files, store, dt.date.fromisoformat(day), f"{root}/{day}")
    return taken_pages(spark, store)


def _refresh(spark, runs, files, store, until, steps):
    state = walk.run_state(runs, taken_pages(spark, store))
    unread = state.where("stop_reason is null").select("run_id", "pages_taken")
    midnight = F.lit(f"{until + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    seen = files.where(F.col("landed_at") < midnight).join(unread, "run_id").where("page_no > pages_taken")
    facts = _once(spark, f"{steps}/files", lambda: walk.file_facts(seen))
    errors = _once(spark, f"{steps}/errors", lambda: walk.unreadable(facts))
    pages = _once(spark, f"{steps}/pages", lambda: walk.continue_runs(state, facts))

    docs = filesystem.materialize(walk.documents_of(pages, files, runs), f"{fresh_dir(spark, 'refresh')}/documents")
    stored = store.scan(spark)

    def new_rows():
        winners = ops.new_content(ops.first_arrivals(docs, walk.ARRIVAL_ORDER), stored)
        keys = docs.join(winners.select("page_id", "position"), ["page_id", "position"], "left_semi")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return ops.stamp_new_rows(keys, docs, walk.ARRIVAL_ORDER, ops.max_store_id(stored), now)

    rows = _once(spark, f"{steps}/new_rows", new_rows)
    missing = ops.new_content(rows, stored)  # all of them, unless an earlier attempt stopped after its append
    store.append(ops.with_documents(missing, docs))
    added = rows.groupBy(F.col("page_id").alias("file_id")).agg(F.count("*").cast("int").alias("inserted"))
    counted = pages.join(added, "file_id", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
    _once(spark, f"{steps}/taken", lambda: counted)
    if unreadable := errors.count():
        log.error("refresh until %s: %d pages can't be read, listed in %s/errors", until, unreadable, steps)


def _inputs(spark, tables_dir):
    files = walk.page_files(read_table(spark, tables_dir, "landed_pages"), read_table(spark, tables_dir, "page_retries"))
    return read_table(spark, tables_dir, "ingest_runs"), files


def daily_ingest(spark, tables_dir, store=None):
    """Brings a store up to the newest landed file; returns every page taken, its day and what it added.

    Adds to `store`, or to a new one over the folder's raw_studies.
    """
    runs, files = _inputs(spark, tables_dir)
    store = store or readonly_store(tables_dir, f"{fresh_dir(spark, 'daily')}/store")
    newest = files.agg(F.to_date(F.max("landed_at"))).first()[0]
    taken = refresh(spark, runs, files, store, newest) if newest else taken_pages(spark, store)
    return taken.select("run_id", "page_no", "page_id", "refresh_date", "studies_taken", "inserted")


def run_progress(spark, tables_dir):
    """Per fetch run: whether its ingest is finished, why it stopped, and which page to get next."""
    runs, files = _inputs(spark, tables_dir)
    facts = filesystem.materialize(walk.file_facts(files), fresh_dir(spark, "progress"))
    fresh = walk.run_state(runs, spark.createDataFrame([], walk.TAKEN_PAGES))
    return walk.run_progress(walk.run_state(runs, walk.continue_runs(fresh, facts)), facts)
