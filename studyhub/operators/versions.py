"""Version-level views of the raw store: latest version, history, counts, status changes.

A single study key can hold a large share of all rows (one hot study), so no
operator here sorts or collects a whole key's versions in one task: the
latest version is a combinable max aggregate, and per-key ordering uses a
global range-partitioned index (see `sequence.ordered_index`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub.functions import full_date, month_diff, section_hashes
from studyhub.operators.sequence import ordered_index
from studyhub.operators.staging import parse_fields


def _newest_first():
    """A null ingested_at is older than any timestamp; ties by id, larger first."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("id").desc()]


def _oldest_first():
    """The exact reverse of _newest_first."""
    return [F.col("ingested_at").asc_nulls_first(), F.col("id").asc()]


def _newest_order():
    """Ordering of versions within a key: a null ingested_at is oldest; ties by larger id."""
    return F.struct(F.col("ingested_at").isNotNull().alias("k"), "ingested_at", "id")


def latest_ids(raw: DataFrame) -> DataFrame:
    """`nct_id`, `id` of the newest stored version of every key (partial aggregation, skew-safe)."""
    newest = F.max(_newest_order())
    return raw.groupBy("nct_id").agg(newest.alias("_m")).select("nct_id", F.col("_m.id").alias("id"))


def newest_per_key(rows: DataFrame, key: str, value_cols) -> DataFrame:
    """The `value_cols` of the newest version of each `key`, by a combinable `max_by` aggregate.

    `rows` must carry `ingested_at` and `id`. Each map task keeps only the
    newest version per key it has seen before the shuffle, so a key with a
    huge number of versions moves one row per task, and the payload is never
    joined back.
    """
    picked = F.max_by(F.struct(*value_cols), _newest_order())
    return rows.groupBy(key).agg(picked.alias("_v")).select("_v.*")


def latest_study(raw: DataFrame) -> DataFrame:
    """All six store columns of the newest version of each key."""
    cols = ["nct_id", "id", "source", "raw_json", "content_hash", "ingested_at"]
    return newest_per_key(raw, "nct_id", cols)


def count_studies(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


def count_unique_studies(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_distinct("nct_id").alias("n_studies"))


def approx_unique_studies(raw: DataFrame, rsd=0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys; rsd 0.5% keeps the error far inside 2%."""
    return raw.agg(F.approx_count_distinct("nct_id", rsd).cast("double").alias("n_studies_est"))


def version_counts(raw: DataFrame) -> DataFrame:
    """Versions per key and the first and last ingest times."""
    return raw.groupBy("nct_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def ingest_volume_by_day(raw: DataFrame) -> DataFrame:
    """Stored rows and distinct keys per (ingest date, source)."""
    return raw.groupBy(F.to_date("ingested_at").alias("ingest_date"), "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("nct_id").alias("studies")
    )


def study_history(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of each requested key, with version_rank 1 = newest.

    Ranks are computed on narrow (key, time, id) rows; the documents join back
    on the unique `id`, so no payload is sorted or checkpointed.
    """
    keys = requests.select("nct_id").distinct()
    rows = raw.join(keys, "nct_id", "left_semi")
    narrow = rows.select("nct_id", "ingested_at", "id")
    indexed = ordered_index(narrow, [F.col("nct_id").asc(), *_newest_first()])
    firsts = indexed.groupBy("nct_id").agg(F.min("seq").alias("_first"))
    ranks = indexed.join(firsts, "nct_id").select(
        "id", (F.col("seq") - F.col("_first") + 1).cast("int").alias("version_rank")
    )
    return rows.join(ranks, "id").select(
        "nct_id", "id", "source", "raw_json", "content_hash", "ingested_at", "version_rank"
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Consecutive versions of a key whose overall status differs (null vs value is a change)."""
    statuses = parse_fields(raw, ["overall_status"], keep=("nct_id", "id", "ingested_at"))
    indexed = ordered_index(statuses, [F.col("nct_id").asc(), *_oldest_first()])
    prev = indexed.select(
        (F.col("seq") + 1).alias("seq"),
        F.col("nct_id").alias("_prev_key"),
        F.col("overall_status").alias("from_status"),
    )
    return (
        indexed.join(prev, "seq")
        .where((F.col("_prev_key") == F.col("nct_id")) & ~F.col("from_status").eqNullSafe(F.col("overall_status")))
        .select(
            "nct_id",
            "id",
            "from_status",
            F.col("overall_status").alias("to_status"),
            "ingested_at",
        )
    )


def study_lookup(raw: DataFrame, nct_id: str, latest_only=False) -> DataFrame:
    """Stored versions of one key, ranked newest first, or only the newest; none for an unknown key.

    The key is matched by exact text at the scan. The newest alone is picked by
    a combinable aggregate; a full history is ranked over partitions of its own
    order, however many versions the key has.
    """
    own = raw.where(F.col("nct_id") == nct_id)
    cols = ["id", "nct_id", "source", "raw_json", "content_hash", "ingested_at"]
    if latest_only:
        return newest_per_key(own, "nct_id", cols).withColumn("version_rank", F.lit(1))
    ranks = ordered_index(own.select("id", "ingested_at"), _newest_first(), "rank")
    ranks = ranks.select("id", (F.col("rank") + 1).cast("int").alias("version_rank"))
    return own.join(ranks, "id").select(*cols, "version_rank")


def stale_studies(raw: DataFrame, max_age_days=180, as_of=None) -> DataFrame:
    """Keys whose newest version is more than `max_age_days` days of 24 hours older than `as_of`.

    `as_of` defaults to the latest ingest time in the store. A key without any
    ingest time is of unknown age and is listed with a null age.
    """
    newest = newest_per_key(raw.select("nct_id", "id", "ingested_at"), "nct_id", ["nct_id", "id", "ingested_at"])
    until = F.lit(as_of).cast("timestamp_ntz") if as_of else raw.agg(F.max("ingested_at")).scalar()
    age = F.timestamp_diff("MICROSECOND", F.col("ingested_at"), until)
    day = 86_400_000_000
    aged = newest.withColumn("_age", age).where(F.col("ingested_at").isNull() | (F.col("_age") > max_age_days * day))
    return aged.select("nct_id", "id", "ingested_at", F.floor(F.col("_age") / day).cast("bigint").alias("age_days"))


def _with_previous(versions: DataFrame, *cols) -> DataFrame:
    """Adds `previous`: a struct of `cols` of the same key's version before; null for its first one."""
    indexed = ordered_index(versions, [F.col("nct_id").asc(), *_oldest_first()])
    before = indexed.select(
        (F.col("seq") + 1).alias("seq"), F.col("nct_id").alias("_key"), F.struct(*cols).alias("previous")
    )
    same_key = F.col("_key").eqNullSafe(F.col("nct_id")) & F.col("previous").isNotNull()
    return indexed.join(before, "seq", "left").withColumn("previous", F.when(same_key, F.col("previous"))).drop("_key")


def completion_delays(raw: DataFrame) -> DataFrame:
    """How far each key's primary completion date moved between its first and its newest dated version.

    Only full dates count; keys without any are left out.
    """
    texts = parse_fields(raw, ["completion_date"], keep=("nct_id", "id", "ingested_at"))
    dated = texts.select("nct_id", "id", "ingested_at", full_date(F.col("completion_date")).alias("day"))
    versions = _with_previous(dated.where("day is not null"), "day")
    return versions.groupBy("nct_id").agg(
        F.min_by("day", "seq").alias("first_completion"),
        F.max_by("day", "seq").alias("latest_completion"),
        F.count_if(F.col("previous.day") != F.col("day")).alias("date_changes"),
    ).select(
        "nct_id", "first_completion", "latest_completion",
        month_diff(F.col("first_completion"), F.col("latest_completion")).alias("months_moved"), "date_changes",
    )


def status_by_month(raw: DataFrame) -> DataFrame:
    """Studies per overall status at each month's end, by the versions stored until then.

    A key's newest version of a month counts from that month until the next
    month in which the key got one. Only these changes are summed up, one row
    per month and status, and months between them are filled in last.
    """
    known = raw.where("ingested_at is not null")
    month = F.trunc(F.to_date("ingested_at"), "month").alias("month")
    statuses = parse_fields(known, ["overall_status"], keep=("nct_id", "id", "ingested_at"))
    newest = statuses.groupBy("nct_id", month).agg(
        F.max_by(F.struct("overall_status"), F.struct("ingested_at", "id")).alias("_v")
    )
    until = F.lead("month").over(Window.partitionBy("nct_id").orderBy("month"))
    spans = newest.select("month", until.alias("until"), "_v.overall_status")
    steps = F.array(
        F.struct("month", F.lit(1).alias("step")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("step"))
    )
    changes = spans.select("overall_status", F.inline(steps)).where("month is not null")
    changes = changes.groupBy("overall_status", "month").agg(F.sum("step").alias("step"))
    by_month = Window.partitionBy("overall_status").orderBy("month")
    last = known.agg(F.trunc(F.to_date(F.max("ingested_at")), "month")).scalar()
    counts = changes.select(
        "overall_status", "month", F.sum("step").over(by_month).alias("studies"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("through"),
    )
    months = F.explode(F.sequence("month", "through", F.expr("interval 1 month"))).alias("month")
    return counts.where("studies > 0").select(months, "overall_status", "studies")


def sections(raw: DataFrame) -> DataFrame:
    """Each stored version with the digests of its document's sections (null if it is no JSON object)."""
    return raw.select("id", "nct_id", "ingested_at", section_hashes("raw_json").alias("sections"))


def section_changes(versions: DataFrame) -> DataFrame:
    """Sections that a version added, removed or changed against the one before; takes `sections` rows."""
    pairs = _with_previous(versions.where("sections is not null"), "sections").where("previous is not null")
    new, old = F.col("sections"), F.col("previous.sections")
    names = F.array_union(F.map_keys(new), F.map_keys(old))
    compared = F.transform(names, lambda name: F.struct(
        name.alias("section"), F.try_element_at(new, name).alias("new"), F.try_element_at(old, name).alias("old")
    ))
    differing = F.filter(compared, lambda s: ~s["new"].eqNullSafe(s["old"]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select("id", "nct_id", "ingested_at", F.inline(differing)).select(
        "id", "nct_id", "ingested_at", "section", change.alias("change")
    )
