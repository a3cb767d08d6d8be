"""Warnings about fetch runs that get no further page, given while pages are landing.

A run shows signs of life when it starts and when one of its files lands. Per
run the stream keeps its last file, its largest page number and when it was
complete, so its state follows the number of runs. Each micro-batch writes its
own folders of warnings and state and reads the state of the one before;
a repeated micro-batch replaces them, so none is lost or given twice.
"""

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from studyhub import schemas
from studyhub.session import fresh_dir
from studyhub.sources import filesystem
from studyhub.sources.landing import parse_pages
from studyhub.sources.tables import read_table
from studyhub.streaming.jobs import file_stream, run_stream, table_stream_path

_STATE = "run_id long, last_at timestamp_ntz, last_page_no int, complete_at timestamp_ntz, clock timestamp_ntz"
_WARNINGS = "run_id long, silent_since timestamp_ntz, last_page_no int"


def stalled_runs(runs, files, state, clock, patience="1 hour"):
    """Warnings that became due since `state`: `run_id`, `silent_since`, `last_page_no`.

    A sign of life leads to one when no other follows within `patience`, the
    run isn't complete by then, and `clock`, when the newest file of any run
    landed, is past that time. Signs are first brought together per run and
    span of that length, in which no silence can be too long, so a run with
    very many files stays small.
    """
    signs = (
        files.select("run_id", F.col("landed_at").alias("at"), "page_no")
        .unionByName(state.where("last_at is not null").select("run_id", F.col("last_at").alias("at"), F.col("last_page_no").alias("page_no")))
        .join(runs.select("run_id"), "run_id", "left_semi")
        .unionByName(runs.select("run_id", F.col("started_at").alias("at"), F.lit(None).cast("int").alias("page_no")))
    )
    spans = signs.groupBy("run_id", F.window("at", patience)).agg(F.min("at").alias("first"), F.max("at").alias("silent_since"), F.max("page_no").alias("page_no"))
    in_order = Window.partitionBy("run_id").orderBy("first")
    spans = spans.select(
        "run_id",
        "silent_since",
        F.lead("first").over(in_order).alias("next"),
        F.max("page_no").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_page_no"),
    )
    complete = files.where("is_last").select("run_id", F.col("landed_at").alias("complete_at")).unionByName(state.select("run_id", "complete_at"))
    complete = complete.groupBy("run_id").agg(F.min("complete_at").alias("complete_at"))
    known = state.select("run_id", F.col("clock").alias("clock_before"))
    due = F.col("silent_since") + F.expr(f"interval {patience}")
    return (
        spans.join(complete, "run_id", "left")
        .join(known, "run_id", "left")
        .where((F.col("next").isNull() | (F.col("next") > due)) & (clock > due))
        .where(F.col("complete_at").isNull() | (F.col("complete_at") > F.col("silent_since")))
        .where(F.col("clock_before").isNull() | (due >= F.col("clock_before")))
        .select("run_id", "silent_since", "last_page_no")
    )


def _next_state(runs, files, state, clock):
    seen = files.select(
        "run_id", F.col("landed_at").alias("last_at"), F.col("page_no").alias("last_page_no"), F.when(F.col("is_last"), F.col("landed_at")).alias("complete_at")
    )
    rows = seen.unionByName(state.drop("clock")).unionByName(runs.select("run_id"), allowMissingColumns=True)
    newest = rows.groupBy("run_id").agg(F.max("last_at").alias("last_at"), F.max("last_page_no").alias("last_page_no"), F.min("complete_at").alias("complete_at"))
    return newest.withColumn("clock", clock)


def start_stalled_runs_stream(spark, landing_path, runs, work_dir, patience="1 hour", trigger=None, max_files=None):
    """Watch the fetch `runs` while page files land in `landing_path`; micro-batches are taken in the order of landing.

    Without `max_files`, all files that wait are one micro-batch.
    """
    pages = file_stream(spark, schemas.LANDED_PAGES, landing_path, max_files=max_files, max_bytes=2**62)

    def process(batch, batch_id):
        session = batch.sparkSession
        facts = parse_pages(batch).select("run_id", "page_no", "landed_at", (F.col("parseable") & ~F.col("has_token")).alias("is_last"))
        files = filesystem.materialize(facts, f"{work_dir}/files/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}")
        before = f"{work_dir}/state/batch={batch_id - 1}"
        state = session.read.schema(_STATE).parquet(before) if batch_id else session.createDataFrame([], _STATE)
        newest = files.select(F.col("landed_at").alias("at")).unionByName(state.select(F.col("clock").alias("at")))
        clock = F.lit(newest.agg(F.max("at").cast("string")).first()[0]).cast("timestamp_ntz")
        stalled_runs(runs, files, state, clock, patience).write.mode("overwrite").parquet(f"{work_dir}/warnings/batch={batch_id}")
        _next_state(runs, files, state, clock).write.mode("overwrite").parquet(f"{work_dir}/state/batch={batch_id}")

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    return run_stream(writer, trigger)


def warnings_given(spark, work_dir):
    """All warnings of the stream so far."""
    if not filesystem.exists(spark, f"{work_dir}/warnings"):
        return spark.createDataFrame([], _WARNINGS)
    return spark.read.schema(_WARNINGS).parquet(f"{work_dir}/warnings").select("run_id", "silent_since", "last_page_no")


def stalled_runs_stream(spark, tables_dir, work_dir=None, patience="1 hour"):
    """Every fetch run that got no further page for an hour, over first and repeated fetches read as one stream."""
    work = work_dir or fresh_dir(spark, "stalled-runs")
    runs = read_table(spark, tables_dir, "ingest_runs")
    start_stalled_runs_stream(spark, table_stream_path(spark, tables_dir, "landed_pages", "page_retries"), runs, work, patience)
    return warnings_given(spark, work)
