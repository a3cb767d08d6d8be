"""Ingest landed pages into the raw store: bound, key check, fingerprint, deduplicate, append.

Plan shape, chosen for scale:

* Pages are parsed once. The page walk of each run (page cap, study cap and
  stop rules) runs over a payload-free summary of one small row per page, so
  the window per run never carries page bodies.
* Only documents of taken pages are fingerprinted (the one Python step,
  Arrow-batched).
* "First arrival wins" is a combinable `min(arrival)` per fingerprint, so a
  fingerprint repeated millions of times is reduced map-side; the winners are
  joined back on their unique (page_id, position).
* New content is a left-anti join against the store's `content_hash` column
  only. Ids continue from the store maximum, increasing in arrival order,
  from a distributed dense index.
* The outcome table is materialised before the append, since it reads the
  table that the append extends.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub.functions import content_hash
from studyhub.operators.sequence import ordered_index
from studyhub.sources.landing import page_documents, parse_pages

_KEY_PATH = ("protocolSection", "identificationModule", "nctId")
_UPDATE_PATH = ("protocolSection", "statusModule", "lastUpdatePostDateStruct", "date")


def parse_document_fields(docs: DataFrame, **paths) -> DataFrame:
    """Adds one text column per named path of `study_json`, from a single parse.

    The parse sits behind a generator, so later filters on these columns do
    not make the optimizer parse the document again below them.
    """
    schema = ", ".join(f"`{top}` {typ}" for top, typ in _top_level_types(paths.values()).items())
    parsed = docs.select("*", F.inline_outer(F.array(F.from_json("study_json", schema))))
    cols = []
    for name, path in paths.items():
        node = F.col(path[0])
        for part in path[1:]:
            node = node.getField(part)
        cols.append(node.alias(name))
    return parsed.select(*docs.columns, *cols)


def _top_level_types(paths):
    """DDL type of each top-level key of a set of nested paths (leaves as text)."""
    tree = {}
    for path in paths:
        node = tree
        for part in path[:-1]:
            node = node.setdefault(part, {})
        node[path[-1]] = None

    def build(node):
        return "struct<" + ", ".join(
            f"`{k}`: {'string' if v is None else build(v)}" for k, v in node.items()
        ) + ">"

    return {k: ("string" if v is None else build(v)) for k, v in tree.items()}


def key_check(docs: DataFrame) -> DataFrame:
    """Adds `nct_id` (protocolSection.identificationModule.nctId as text; null when it or an
    enclosing object is missing) and `has_key` (the empty string is a key) to document rows."""
    return parse_document_fields(docs, nct_id=_KEY_PATH).withColumn("has_key", F.col("nct_id").isNotNull())


def with_fingerprint(docs: DataFrame, keyed_only=True) -> DataFrame:
    """Adds `content_hash`; with `keyed_only`, documents without a key get null and are not hashed."""
    h = content_hash(F.col("study_json"))
    if keyed_only:
        h = F.when(F.col("nct_id").isNotNull(), h)
    return docs.withColumn("content_hash", h)


def page_summary(parsed_pages: DataFrame) -> DataFrame:
    """One payload-free row per (run_id, page_no): the smallest page_id among re-deliveries and its facts."""
    pick = F.min(F.struct("page_id", "parseable", "n_studies", "has_token"))
    return (
        parsed_pages.select("run_id", "page_no", "page_id", "parseable", "n_studies", "has_token")
        .groupBy("run_id", "page_no")
        .agg(pick.alias("_p"))
        .select("run_id", "page_no", "_p.*")
    )


def page_walk(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Per run and page: whether the walk takes it, how many documents, and whether it stopped on an error.

    Walk pages n = 1, 2, ... (lower numbers are no pages): stop before page n at the page cap, at the study
    cap, at a missing page, at an unparseable page (an error) or at a page with
    no studies; stop after a page without a next-page token. The study cap
    trims the last page taken.
    """
    w = Window.partitionBy("run_id").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = summary.where("page_no >= 1").join(runs.select("run_id", "max_pages", "max_studies"), "run_id")
    s = s.withColumn("_rn", F.row_number().over(w))
    missing = F.col("page_no") != F.col("_rn")
    empty = F.coalesce(F.col("n_studies"), F.lit(0)) == 0
    blocks = missing | ~F.col("parseable") | empty
    ends = blocks | ~F.col("has_token")
    s = s.withColumn("_blocks", blocks).withColumn(
        "_prior_ends", F.coalesce(F.sum(ends.cast("int")).over(before), F.lit(0))
    ).withColumn("_prior_docs", F.coalesce(F.sum(F.coalesce("n_studies", F.lit(0))).over(before), F.lit(0)))
    reached = (
        (F.col("_prior_ends") == 0)
        & (F.col("max_pages").isNull() | (F.col("_rn") <= F.col("max_pages")))
        & (F.col("max_studies").isNull() | (F.col("_prior_docs") < F.col("max_studies")))
    )
    room = F.col("max_studies") - F.col("_prior_docs")
    return s.select(
        "run_id",
        "page_no",
        "page_id",
        (reached & ~F.col("_blocks")).alias("taken"),
        F.when(F.col("max_studies").isNull(), F.col("n_studies"))
        .otherwise(F.least(F.col("n_studies"), room))
        .cast("int")
        .alias("studies_taken"),
        (reached & ~missing & ~F.col("parseable")).alias("error"),
        "has_token",
    )


def bounded_ingest(runs: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Taken pages per run: run_id, page_no, page_id, studies_taken."""
    walk = page_walk(runs, page_summary(parsed_pages))
    return walk.where("taken").select("run_id", "page_no", "page_id", "studies_taken")


def finished_runs(runs: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Ids of the runs whose walk reached a cap or a page without a next-page token.

    A run that stopped at a missing, empty or unreadable page isn't finished:
    the page may land later.
    """
    taken = page_walk(runs, page_summary(parsed_pages)).where("taken").groupBy("run_id").agg(
        F.count("*").alias("_pages"), F.sum("studies_taken").alias("_docs"), F.max(~F.col("has_token")).alias("_last")
    )
    at_cap = (F.coalesce("_pages", F.lit(0)) >= F.col("max_pages")) | (F.coalesce("_docs", F.lit(0)) >= F.col("max_studies"))
    return runs.join(taken, "run_id", "left").where(F.col("_last") | at_cap).select("run_id").distinct()


def taken_documents(runs: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """The documents an ingest takes, with arrival order columns and the run's source.

    Arrival order: runs by (started_at, run_id), then page_no, then position.
    """
    taken = bounded_ingest(runs, parsed_pages).select("page_id", "studies_taken")
    docs = page_documents(parsed_pages.join(taken, "page_id"))
    docs = docs.where(F.col("position") < F.col("studies_taken"))
    return docs.join(runs.select("run_id", "source", "started_at"), "run_id").select(
        "run_id", "started_at", "source", "page_no", "page_id",
        F.col("position").cast("int").alias("position"), "study_json",
    )


def first_arrivals(docs: DataFrame, order_cols) -> DataFrame:
    """Per fingerprint of keyed documents, the (page_id, position) of its first arrival."""
    arrival = F.struct(*order_cols, "page_id", "position")
    return (
        docs.where(F.col("content_hash").isNotNull())
        .groupBy("content_hash")
        .agg(F.min(arrival).alias("_first"))
        .select("content_hash", F.col("_first.page_id").alias("page_id"), F.col("_first.position").alias("position"))
    )


def new_content(candidates: DataFrame, store_hashes: DataFrame) -> DataFrame:
    """Candidates whose fingerprint is not already stored.

    The store side is first semi-joined with the candidates' distinct
    fingerprints: that join may build on the (per-ingest) candidate side, so
    a store far larger than the batch is filtered where it is scanned instead
    of being shuffled whole. The final anti-join then sees only the hits.
    """
    wanted = candidates.select("content_hash").distinct()
    hits = store_hashes.select("content_hash").join(wanted, "content_hash", "left_semi")
    return candidates.join(hits, "content_hash", "left_anti")


def outcomes(docs: DataFrame, winners: DataFrame) -> DataFrame:
    """Adds `outcome`: inserted, duplicate or missing_key."""
    won = winners.select("page_id", "position", F.lit(True).alias("_won"))
    return docs.join(won, ["page_id", "position"], "left").withColumn(
        "outcome",
        F.when(F.col("nct_id").isNull(), F.lit("missing_key"))
        .when(F.col("_won"), F.lit("inserted"))
        .otherwise(F.lit("duplicate")),
    ).drop("_won")


def stamp_new_rows(inserted_keys: DataFrame, docs: DataFrame, order_cols, base_id, ingested_at) -> DataFrame:
    """Store rows for inserted documents: ids after `base_id` in arrival order, source, timestamp.

    The texts are left out: only narrow rows are sorted, indexed and kept, and
    `with_documents` joins the texts in when the rows are stored.
    """
    indexed = ordered_index(
        inserted_keys.select(*order_cols, "page_id", "position"),
        [F.col(c).asc() for c in [*order_cols, "page_id", "position"]],
        name="_seq",
    ).select("page_id", "position", "_seq")
    payload = docs.select("page_id", "position", "nct_id", "source", "content_hash")
    return indexed.join(payload, ["page_id", "position"]).select(
        (F.lit(base_id) + 1 + F.col("_seq")).cast("bigint").alias("id"),
        "nct_id",
        "source",
        "content_hash",
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        "page_id",
        "position",
    )


def with_documents(new_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds `raw_json`, the document's text, to rows made by `stamp_new_rows`."""
    texts = docs.select("page_id", "position", F.col("study_json").alias("raw_json"))
    return new_rows.join(texts, ["page_id", "position"])


def max_store_id(store_rows: DataFrame) -> int:
    """Largest stored id (0 for an empty store); a one-column aggregate."""
    value = store_rows.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


@dataclass
class IngestResult:
    """What one ingest produced: per-document outcomes, per-run report, and the rows appended."""

    outcomes: DataFrame
    report: DataFrame
    appended: DataFrame

    @property
    def failed(self) -> bool:
        """True when any run stopped at an unparseable page."""
        return self.report.where(F.col("errors") > 0).limit(1).count() > 0


def ingest_report(runs: DataFrame, outcome_rows: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Per run (runs without pages included): inserted, skipped, pages, errors, total_processed."""
    walk = page_walk(runs, page_summary(parsed_pages))
    pages = walk.groupBy("run_id").agg(
        F.count_if("taken").cast("bigint").alias("pages"),
        F.max(F.col("error").cast("bigint")).alias("errors"),
    )
    counts = outcome_rows.groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("outcome") != "inserted").cast("bigint").alias("skipped"),
    )
    return (
        runs.select("run_id")
        .join(counts, "run_id", "left")
        .join(pages, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
            (F.coalesce("inserted", F.lit(0)) + F.coalesce("skipped", F.lit(0))).cast("bigint").alias("total_processed"),
        )
    )


def parse_landed(pages: DataFrame) -> DataFrame:
    """Landed pages parsed once, without the body text."""
    return parse_pages(pages).drop("body")


def unreadable_pages(runs: DataFrame, landed: DataFrame, retries: DataFrame) -> DataFrame:
    """Pages of which no landed file can be read, with what is needed to fetch them again.

    Files of the first fetch and of later ones count together. The token is
    that of the file that landed last, a retry before a first fetch.
    """
    cols = ["run_id", "page_no", "page_id", "page_token", "landed_at", "body"]
    files = landed.select(*cols, F.lit(0).alias("retry")).unionByName(retries.select(*cols, F.lit(1).alias("retry")))
    newest = F.struct("landed_at", "retry", "page_id")
    pages = parse_pages(files).groupBy("run_id", "page_no").agg(
        F.count_if("parseable").alias("readable"),
        F.count(F.lit(1)).alias("files"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by(F.struct("page_token"), newest).alias("last"),
    )
    return pages.where("readable = 0").join(runs.select("run_id", "source", "page_size"), "run_id", "left").select(
        "run_id", "page_no", "source", "page_size", "last.page_token", "files", "last_landed_at"
    )
