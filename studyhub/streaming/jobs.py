"""Structured Streaming jobs: incremental ingest, staging refresh and live headline numbers.

All three read append-only Parquet folders as file streams with explicit
schemas, keep their progress in a checkpoint folder, and can be stopped and
restarted at any point.

* Ingest has no time horizon for duplicates (content from years ago still
  counts as stored), so no watermark or dropDuplicates state is used: each
  micro-batch is anti-joined against the store itself in `foreachBatch`.
* Staging writes each micro-batch into sink folders keyed by batch id with
  overwrite, so a re-executed batch replaces its own output instead of
  duplicating it.
* The headline numbers keep one state: how often each status, condition and
  country was seen (bounded by the vocabulary, not by the number of rows).
"""

import uuid

from pyspark.sql import functions as F

from studyhub import schemas
from studyhub.operators import ingest as ingest_ops
from studyhub.operators import reports, staging
from studyhub.plans import ingest as ingest_jobs
from studyhub.session import fresh_dir
from studyhub.sources import filesystem
from studyhub.sources.raw_store import RawStore
from studyhub.sources.tables import read_table, table_path


# Input of one micro-batch; splits a backlog into more batches and leaves nothing out.
MAX_BATCH_BYTES = 16 * 2**30


def table_stream_path(spark, tables_dir, *names):
    """Path under which a file stream reads the named tables, whether each is one file or a folder of files."""
    if not any(filesystem.exists(spark, table_path(tables_dir, name)) for name in names):
        raise FileNotFoundError(f"no table {' or '.join(names)} in {tables_dir}")
    # A stream takes a single file only when a pattern finds it.
    return table_path(tables_dir, f"{{{','.join(names)}}}")


def file_stream(spark, schema, path, max_files=None, max_bytes=MAX_BATCH_BYTES):
    """A Parquet file stream of `path`: a folder, or a pattern for files and folders.

    A micro-batch takes up to `max_files` files if given, else about
    `max_bytes` of them, and one file at least.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def run_stream(writer, trigger):
    """Start a stream; one with a timed trigger is returned running, others when they are through."""
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    if trigger and "processingTime" in trigger:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_ingest_stream(spark, landing_path, runs, store, work_dir, trigger=None, max_files=None):
    """Streams landed page files into `store`, appending unseen content per micro-batch.

    Within a micro-batch the first arrival is ordered by (landed_at, page_id,
    position); earlier micro-batches come first. Runs to completion for the
    default available-now trigger and returns the finished StreamingQuery.
    """
    pages = file_stream(spark, schemas.LANDED_PAGES, landing_path, max_files=max_files)
    runs = runs.select("run_id", "source")
    # The largest stored id is read from the store once per run of the stream
    # and then carried forward, instead of scanning every id per micro-batch.
    last_id = {}

    def process(batch, batch_id):
        session = batch.sparkSession
        if "value" not in last_id:
            last_id["value"] = ingest_ops.max_store_id(store.scan(session))
        attempt = f"{work_dir}/batches/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}"
        docs = filesystem.materialize(ingest_jobs.landed_documents(batch, runs), f"{attempt}/documents")
        new_rows = ingest_jobs.append_new_content(
            session, docs, store, attempt, ingest_jobs.LANDING_ORDER, base_id=last_id["value"]
        )
        last_id["value"] += new_rows.count()

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    return run_stream(writer, trigger)


def appended_by_stream(spark, work_dir, store):
    """Rows the ingest stream appended to `store`, one for each content.

    Every attempt writes its new rows before it appends them. So a stop
    between the two leaves rows that the store lacks, which don't count, and a
    stop behind the append leaves nothing out; a repeated attempt lists a
    content again, which is stored once.
    """
    if not filesystem.exists(spark, f"{work_dir}/batches"):  # no page has landed yet
        return spark.createDataFrame([], "content_hash string, nct_id string, source string, page_id long, position int")
    listed = spark.read.parquet(f"{work_dir}/batches/*/*/new_rows")
    listed = listed.select("content_hash", "nct_id", "source", "page_id", "position").dropDuplicates(["content_hash"])
    return listed.join(store.scan(spark).select("content_hash"), "content_hash", "left_semi")


def ingest_stream(spark, tables_dir, work_dir=None, trigger=None, max_files=None):
    """Incremental ingest of the folder's landed pages into a store over its raw_studies."""
    work = work_dir or fresh_dir(spark, "ingest-stream")
    store = RawStore(f"{work}/store", [table_path(tables_dir, "raw_studies")]).create(spark)
    start_ingest_stream(
        spark,
        table_stream_path(spark, tables_dir, "landed_pages"),
        read_table(spark, tables_dir, "ingest_runs"),
        store,
        work,
        trigger=trigger,
        max_files=max_files,
    )
    return appended_by_stream(spark, work, store)


def start_staging_stream(spark, store_path, sink_root, trigger=None, max_files=None):
    """Flattens every store row appended to `store_path` into four staging sink folders."""
    rows = file_stream(spark, schemas.RAW_STUDIES, store_path, max_files=max_files).select(*schemas.RAW_COLUMNS)

    def process(batch, batch_id):
        # Parse the micro-batch once; the four sets are projections and explodes of it.
        parsed = staging.parse_fields(batch, staging.ALL_STAGING_FIELDS, keep=("source", "ingested_at")).persist()
        try:
            for name, rows in staging.staging_sets_from_parsed(parsed).items():
                rows.write.mode("overwrite").parquet(f"{sink_root}/{name}/batch={batch_id}")
        finally:
            parsed.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{sink_root}/_checkpoint")
    return run_stream(writer, trigger)


def staging_sinks(spark, sink_root):
    """The four staging sink tables written by the staging stream; empty ones while no row is stored."""
    out = staging.staging_sets(spark.createDataFrame([], schemas.RAW_STUDIES))
    for name in out:
        path = f"{sink_root}/{name}"
        if filesystem.exists(spark, path):
            out[name] = spark.read.parquet(path).drop("batch")
    return out


def stream_staging(spark, tables_dir, sink_root=None, trigger=None, max_files=None):
    """Streams the folder's store into four staging sinks; returns each sink's size."""
    root = sink_root or fresh_dir(spark, "staging-stream")
    start_staging_stream(spark, table_stream_path(spark, tables_dir, "raw_studies"), root, trigger, max_files)
    return reports.row_counts(spark, staging_sinks(spark, root), name_col="view_name")


def start_kpi_stream(spark, store_path, state_root, trigger=None, max_files=None):
    """Counts every status, condition and country of the store; each micro-batch publishes all counts."""
    rows = file_stream(spark, schemas.RAW_STUDIES, store_path, max_files=max_files).select(*schemas.RAW_COLUMNS)
    writer = (
        reports.kpi_values(rows).groupBy("kind", "value").count().writeStream.outputMode("complete")
        .foreachBatch(lambda counts, batch_id: filesystem.publish(counts, f"{state_root}/counts") and None)
        .option("checkpointLocation", f"{state_root}/_checkpoint")
    )
    return run_stream(writer, trigger)


def kpis_from_state(spark, state_root):
    """The headline row from the counts published last, all of them of one moment."""
    if not filesystem.exists(spark, f"{state_root}/counts"):  # no row is stored yet
        return reports.kpis_from_counts(spark.createDataFrame([], "kind string, value string, count long"))
    return reports.kpis_from_counts(filesystem.read_published(spark, f"{state_root}/counts"))


def stream_overview_kpis(spark, tables_dir, state_root=None, trigger=None, max_files=None):
    """Headline numbers kept current by streaming the folder's store."""
    root = state_root or fresh_dir(spark, "kpi-stream")
    start_kpi_stream(spark, table_stream_path(spark, tables_dir, "raw_studies"), root, trigger, max_files)
    return kpis_from_state(spark, root)
