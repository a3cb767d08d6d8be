"""Fetch runs that are read over many days: which pages to take, when, and how far each run has got.

A page can be taken from the day on which a file with studies has landed for it
and for every page before it. That day is a running maximum over the run's
pages, so any number of missed days is caught up in one pass with the result
that one refresh a day would have had. All steps but the parse work on one
small row per file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub.operators.ingest import key_check, with_fingerprint
from studyhub.sources.landing import page_documents, parse_pages

ARRIVAL_ORDER = ["refresh_date", "started_at", "run_id", "page_no"]
TAKEN_PAGES = (
    "run_id long, page_no int, page_id long, file_id long, refresh_date date, studies_taken int, "
    "next_page_token string, inserted int"
)


def page_files(landed: DataFrame, retries: DataFrame) -> DataFrame:
    """Files of first and repeated fetches, with a `file_id` that is unique among both; first fetches are even."""
    numbered = [pages.withColumn("file_id", 2 * F.col("page_id") + n) for n, pages in enumerate((landed, retries))]
    return numbered[0].unionByName(numbered[1])


def file_facts(files: DataFrame) -> DataFrame:
    """What the walk has to know of each file, without its documents."""
    return parse_pages(files).select(
        "run_id", "page_no", "page_id", "file_id", F.to_date("landed_at").alias("landed_on"),
        "parseable", F.coalesce("n_studies", F.lit(0)).alias("n_studies"), "next_page_token",
    )


def run_state(runs: DataFrame, taken: DataFrame) -> DataFrame:
    """Runs with `pages_taken`, `studies_taken`, `last_token` and `stop_reason`, which is null while a run is open."""
    done = taken.groupBy("run_id").agg(
        F.count("*").cast("int").alias("_pages"), F.sum("studies_taken").alias("_studies"),
        F.max_by(F.struct("next_page_token"), "page_no").alias("_last"),
    )
    state = runs.join(done, "run_id", "left").withColumns({
        "pages_taken": F.coalesce("_pages", F.lit(0)),
        "studies_taken": F.coalesce("_studies", F.lit(0)).cast("long"),
        "last_token": F.col("_last.next_page_token"),
    })
    ended = (F.col("pages_taken") > 0) & (F.coalesce("last_token", F.lit("")) == "")
    reason = (
        F.when(ended, "last_page")
        .when(F.col("pages_taken") >= F.col("max_pages"), "page_cap")
        .when(F.col("studies_taken") >= F.col("max_studies"), "study_cap")
    )
    return state.withColumn("stop_reason", reason).drop("_pages", "_studies", "_last")


def continue_runs(state: DataFrame, facts: DataFrame) -> DataFrame:
    """Pages that open runs take after those they have: the file, the day, and how many studies.

    Of several files with studies that had landed by that day, the first fetch
    comes before repeated ones, then the smallest id. Caps count all pages and
    studies of a run, whenever they were taken.
    """
    pages = Window.partitionBy("run_id").orderBy("page_no")
    before = pages.rowsBetween(Window.unboundedPreceding, -1)
    usable = facts.where("n_studies > 0")
    open_runs = state.where("stop_reason is null").select(
        "run_id", "max_pages", "max_studies", "pages_taken", F.col("studies_taken").alias("_had")
    )
    landed = usable.groupBy("run_id", "page_no").agg(F.min("landed_on").alias("landed_on"))
    reached = (
        landed.join(open_runs, "run_id").where("page_no > pages_taken")
        .withColumn("_next", F.col("pages_taken") + F.row_number().over(pages))
        .withColumn("refresh_date", F.max("landed_on").over(pages))
        .where("page_no = _next and (max_pages is null or page_no <= max_pages)")
        .drop("landed_on", "pages_taken", "_next")
    )
    file = F.struct((F.col("file_id") % 2).alias("retry"), "page_id", "file_id", "n_studies", "next_page_token")
    chosen = (
        usable.join(reached, ["run_id", "page_no"]).where("landed_on <= refresh_date")
        .groupBy(*reached.columns).agg(F.min(file).alias("_file")).select(*reached.columns, "_file.*")
    )
    last = (F.coalesce("next_page_token", F.lit("")) == "").cast("int")
    walked = chosen.withColumn("_ended", F.coalesce(F.sum(last).over(before), F.lit(0))).withColumn(
        "_had", F.col("_had") + F.coalesce(F.sum("n_studies").over(before), F.lit(0))
    )
    room = F.coalesce(F.col("max_studies") - F.col("_had"), F.col("n_studies"))
    return walked.where((F.col("_ended") == 0) & (room > 0)).select(
        "run_id", "page_no", "page_id", "file_id", "refresh_date",
        F.least("n_studies", room).cast("int").alias("studies_taken"), "next_page_token",
    )


def unreadable(facts: DataFrame) -> DataFrame:
    """Pages of which no file could be read."""
    pages = facts.groupBy("run_id", "page_no").agg(F.max("parseable").alias("_readable"), F.count("*").alias("files"))
    return pages.where("not _readable").drop("_readable")


def documents_of(taken: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents of taken pages with key, fingerprint and arrival order; `page_id` holds the file's unique id."""
    bodies = files.select("file_id", "body").join(
        taken.select("file_id", "run_id", "page_no", "refresh_date", "studies_taken"), "file_id"
    )
    docs = page_documents(parse_pages(bodies)).where("position < studies_taken")
    docs = docs.join(runs.select("run_id", "source", "started_at"), "run_id").select(
        *ARRIVAL_ORDER, "source", F.col("file_id").alias("page_id"), F.col("position").cast("int").alias("position"),
        "study_json",
    )
    return with_fingerprint(key_check(docs))


def run_progress(state: DataFrame, facts: DataFrame) -> DataFrame:
    """Per run: whether it is finished, why it stopped, and the page to get next."""
    readable = F.col("parseable")
    ended = readable & (F.coalesce("next_page_token", F.lit("")) == "")
    following = facts.groupBy("run_id", (F.col("page_no") - 1).alias("pages_taken")).agg(
        F.max(readable).alias("_readable"), F.max(ended).alias("_ended")
    )
    reason = (
        F.when(F.col("stop_reason").isNotNull(), F.col("stop_reason"))
        .when(F.col("_readable").isNull(), "missing_page")
        .when(~F.col("_readable"), "unreadable_page")
        .when(F.col("_ended"), "no_more_studies")
        .otherwise("empty_page")
    )
    finished = ~F.col("stop_reason").isin("missing_page", "unreadable_page", "empty_page")
    known = state.join(following, ["run_id", "pages_taken"], "left").withColumn("stop_reason", reason)
    return known.withColumn("finished", finished).select(
        "run_id", "pages_taken", "studies_taken", "stop_reason", "finished",
        F.when(~F.col("finished"), F.col("pages_taken") + 1).alias("next_page_no"),
        F.when(~F.col("finished"), F.col("last_token")).alias("next_page_token"),
    )
