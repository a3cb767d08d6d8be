"""The registry analytics: phase mix, top conditions, completion rates, geography, duration.

Inputs are staging DataFrames; outputs are small result sets. Shares divide
by a total taken over the aggregated rows (one per category value), so the
documents are parsed and shuffled once.

The completion-rate join is many-to-many on the study key (every version of a
study pairs with every intervention row of every version). Rather than emit
those pairs, each side is pre-aggregated per key and the counts are
multiplied, so a study with thousands of versions costs a handful of rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub import schemas
from studyhub.functions import first_element, full_date, month_diff, partial_date, round_half_away
from studyhub.functions.codes import PHASE_ORDER
from studyhub.operators.staging import parse_fields

COMPLETED = "COMPLETED"


def _asc(*names):
    return [F.col(n).asc_nulls_last() for n in names]


def _with_share(counts: DataFrame, measure: str, out: str) -> DataFrame:
    """Adds `out` = 100 * measure / sum(measure) over all groups, rounded half away to 2 dp.

    `counts` holds one row per category value (study type x phase, country),
    so the total runs over the aggregated rows only; a window over them keeps
    the plan to one pass over the documents.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return counts.withColumn(out, round_half_away(F.lit(100.0) * F.col(measure) / total, 2))


def trials_by_phase(studies: DataFrame) -> DataFrame:
    """Rows per (study_type, phase), nulls as groups, with their share of all rows."""
    counts = studies.groupBy("study_type", "phase").agg(F.count(F.lit(1)).alias("trial_count"))
    return _with_share(counts, "trial_count", "pct_of_total").orderBy(
        F.desc("trial_count"), *_asc("study_type", "phase")
    )


def sponsor_class_mix(studies: DataFrame) -> DataFrame:
    """Rows per (sponsor_class, study_type), nulls as groups, with their share of all rows."""
    counts = studies.groupBy("sponsor_class", "study_type").agg(F.count(F.lit(1)).alias("trial_count"))
    return _with_share(counts, "trial_count", "pct_of_total").orderBy(
        F.desc("trial_count"), *_asc("sponsor_class", "study_type")
    )


def top_conditions(conditions: DataFrame, k=20) -> DataFrame:
    """The k conditions (exact text, null a group) with the most distinct study keys."""
    counts = conditions.groupBy("condition_name").agg(
        F.count_distinct("nct_id").alias("trial_count")
    )
    return counts.orderBy(F.desc("trial_count"), *_asc("condition_name")).limit(k)


def intervention_key_counts(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """Per (key, intervention type): intervention rows, and the key's study rows and completed study rows.

    Built from two staging sets (for example published tables): each side is
    aggregated per key before the join, so the join never emits pairs.
    """
    inter = (
        interventions.where(F.col("nct_id").isNotNull())
        .groupBy("nct_id", "intervention_type")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    stud = (
        studies.where(F.col("nct_id").isNotNull())
        .groupBy("nct_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_if(F.col("overall_status") == COMPLETED).alias("n_completed"),
        )
    )
    return inter.join(stud, "nct_id")


def intervention_key_counts_from_store(raw: DataFrame, only_ids: DataFrame = None) -> DataFrame:
    """The same counts as `intervention_key_counts`, from one parse of the stored documents.

    Each version contributes one marker row (its own status) and one row per
    listed intervention. A single aggregation per (key, marker, type) yields
    the version counts and the item counts; a window over each key's few
    aggregated rows then attaches the version counts to the item rows. With
    `only_ids`, only those store rows count (for example the newest versions).
    """
    keep = ("id",) if only_ids is not None else ()
    parsed = parse_fields(raw, ["nct_id", "overall_status", "interventions"], keep=keep)
    if only_ids is not None:
        parsed = parsed.join(only_ids.select("id"), "id", "left_semi")
    return intervention_key_counts_from_parsed(parsed)


def intervention_key_counts_from_parsed(parsed: DataFrame) -> DataFrame:
    """Key counts from rows holding `nct_id`, `overall_status` and `interventions` (JSON texts)."""
    parsed = parsed.where(F.col("nct_id").isNotNull())
    marker = F.array(F.struct(F.lit(True).alias("v"), F.lit(None).cast("string").alias("t")))
    items = F.transform(
        F.coalesce(F.col("interventions"), F.array().cast("array<string>")),
        lambda e: F.struct(
            F.lit(False).alias("v"), F.from_json(e, schemas.INTERVENTION_ELEMENT).getField("type").alias("t")
        ),
    )
    # Every exploded array holds the marker, so the outer form changes nothing
    # but keeps the optimizer from re-parsing documents for a size filter.
    rows = parsed.select(
        "nct_id",
        (F.col("overall_status") == COMPLETED).alias("_done"),
        F.explode_outer(F.concat(marker, items)).alias("_x"),
    )
    per = rows.groupBy("nct_id", F.col("_x.v").alias("_is_version"), F.col("_x.t").alias("intervention_type")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce("_done", F.lit(False))).alias("_c")
    )
    by_key = Window.partitionBy("nct_id")
    return (
        per.withColumn("n_versions", F.max(F.when(F.col("_is_version"), F.col("_n"))).over(by_key))
        .withColumn("n_completed", F.max(F.when(F.col("_is_version"), F.col("_c"))).over(by_key))
        .where(~F.col("_is_version"))
        .select("nct_id", "intervention_type", F.col("_n").alias("n_items"), "n_versions", "n_completed")
    )


def completion_rate(counts: DataFrame, min_trials=1) -> DataFrame:
    """Per intervention type: distinct studies, completed pairs, and the pair-weighted rate."""
    agg = counts.groupBy("intervention_type").agg(
        F.count(F.lit(1)).alias("trial_count"),
        F.sum(F.col("n_items") * F.col("n_completed")).alias("completed_count"),
        F.sum(F.col("n_items") * F.col("n_versions")).alias("_pairs"),
    )
    return (
        agg.where(F.col("trial_count") >= min_trials)
        .withColumn(
            "completion_rate",
            round_half_away(F.lit(100.0) * F.col("completed_count") / F.col("_pairs"), 2),
        )
        .select("intervention_type", "trial_count", "completed_count", "completion_rate")
        .orderBy(F.desc("completion_rate"), *_asc("intervention_type"))
    )


def completion_rate_by_study(counts: DataFrame) -> DataFrame:
    """Per intervention type: share of distinct studies with a completed version."""
    agg = counts.groupBy("intervention_type").agg(
        F.count(F.lit(1)).alias("trial_count"),
        F.count_if(F.col("n_completed") > 0).alias("completed_count"),
    )
    return (
        agg.withColumn(
            "completion_rate",
            round_half_away(F.lit(100.0) * F.col("completed_count") / F.col("trial_count"), 2),
        )
        .select("intervention_type", "trial_count", "completed_count", "completion_rate")
        .orderBy(F.desc("completion_rate"), *_asc("intervention_type"))
    )


def interventions_completion_rate(interventions: DataFrame, studies: DataFrame, min_trials=1) -> DataFrame:
    """Per intervention type: distinct studies, completed joined rows, row-weighted completion rate."""
    return completion_rate(intervention_key_counts(interventions, studies), min_trials)


def interventions_completion_rate_by_study(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """Per intervention type: share of distinct studies that have a completed version."""
    return completion_rate_by_study(intervention_key_counts(interventions, studies))


def intervention_study_join(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """The intervention x study-version pairs on equal non-null key, as a counted multiset."""
    inter = (
        interventions.where(F.col("nct_id").isNotNull())
        .groupBy("nct_id", "intervention_type", "intervention_name")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    stud = (
        studies.where(F.col("nct_id").isNotNull())
        .groupBy("nct_id", "overall_status")
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return inter.join(stud, "nct_id").select(
        "nct_id",
        "intervention_type",
        "intervention_name",
        "overall_status",
        (F.col("n_items") * F.col("n_versions")).alias("pairs"),
    )


def intervention_study_join_from_store(raw: DataFrame) -> DataFrame:
    """`intervention_study_join` from one parse of the stored documents.

    One aggregation counts, per key, the versions with each status (marker
    rows) and the intervention rows with each (type, name). A window over
    each key's few aggregated rows hands the status counts to the
    intervention rows, which multiply them out; no pairs of stored rows are
    ever formed and the documents are parsed once.
    """
    parsed = parse_fields(raw, ["nct_id", "overall_status", "interventions"]).where(F.col("nct_id").isNotNull())
    none = F.lit(None).cast("string")
    marker = F.array(F.struct(F.lit(True).alias("v"), none.alias("t"), none.alias("n")))
    elements = F.transform(
        F.coalesce(F.col("interventions"), F.array().cast("array<string>")),
        lambda e: F.from_json(e, schemas.INTERVENTION_ELEMENT),
    )
    items = F.transform(
        elements, lambda x: F.struct(F.lit(False).alias("v"), x.getField("type").alias("t"), x.getField("name").alias("n"))
    )
    rows = parsed.select("nct_id", "overall_status", F.explode_outer(F.concat(marker, items)).alias("_x"))
    counted = rows.groupBy(
        "nct_id",
        F.col("_x.v").alias("_is_version"),
        F.col("_x.t").alias("intervention_type"),
        F.col("_x.n").alias("intervention_name"),
        F.when(F.col("_x.v"), F.col("overall_status")).alias("overall_status"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy("nct_id")
    statuses = F.collect_list(
        F.when(F.col("_is_version"), F.struct(F.col("overall_status").alias("s"), F.col("_n").alias("k")))
    ).over(by_key)
    return (
        counted.withColumn("_statuses", statuses)
        .where(~F.col("_is_version"))
        .select("nct_id", "intervention_type", "intervention_name", "_n", F.explode("_statuses").alias("_st"))
        .select(
            "nct_id",
            "intervention_type",
            "intervention_name",
            F.col("_st.s").alias("overall_status"),
            (F.col("_n") * F.col("_st.k")).alias("pairs"),
        )
    )


def country_counts(locations: DataFrame) -> DataFrame:
    """Per non-null country: distinct studies and site rows."""
    return (
        locations.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count_distinct("nct_id").alias("trial_count"),
            F.count(F.lit(1)).alias("location_count"),
        )
    )


def trials_by_country(locations: DataFrame, k=20) -> DataFrame:
    """The k countries with the most distinct studies; the share's denominator covers every country."""
    shared = _with_share(country_counts(locations), "trial_count", "pct_of_trials")
    return (
        shared.select("country", "trial_count", "location_count", "pct_of_trials")
        .orderBy(F.desc("trial_count"), *_asc("country"))
        .limit(k)
    )


def approx_trials_by_country(locations: DataFrame, rsd=0.005) -> DataFrame:
    """Every country with an estimated distinct-study count (HyperLogLog++) and exact site count."""
    return (
        locations.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.approx_count_distinct("nct_id", rsd).cast("double").alias("trial_count_est"),
            F.count(F.lit(1)).alias("location_count"),
        )
    )


def study_months(studies: DataFrame, partial_dates=False) -> DataFrame:
    """Rows with both date texts given, their parsed days and the month difference."""
    parse = partial_date if partial_dates else full_date
    both = studies.where(F.col("start_date").isNotNull() & F.col("completion_date").isNotNull())
    days = both.withColumn("start_day", parse(F.col("start_date"))).withColumn(
        "completion_day", parse(F.col("completion_date"))
    )
    return days.withColumn("duration_months", month_diff(F.col("start_day"), F.col("completion_day")))


def study_duration(studies: DataFrame, partial_dates=False) -> DataFrame:
    """Per (study_type, phase): dated rows, and mean/min/max duration in months."""
    months = study_months(studies, partial_dates)
    agg = months.groupBy("study_type", "phase").agg(
        F.count(F.lit(1)).alias("trial_count"),
        F.avg("duration_months").alias("_avg"),
        F.min("duration_months").alias("min_duration_months"),
        F.max("duration_months").alias("max_duration_months"),
    )
    return agg.select(
        "study_type",
        "phase",
        "trial_count",
        round_half_away(F.col("_avg"), 1).alias("avg_duration_months"),
        "min_duration_months",
        "max_duration_months",
    ).orderBy(F.desc_nulls_last("avg_duration_months"), *_asc("study_type", "phase"))


def treatment_landscape(latest: DataFrame) -> DataFrame:
    """Per combination of condition and intervention that a document lists: studies, those recruiting, highest phase.

    `latest` holds one document per study; names are exact text.
    """
    parsed = parse_fields(latest, ["overall_status", "phases", "conditions", "interventions"])
    names = F.transform("interventions", lambda item: F.from_json(item, schemas.INTERVENTION_ELEMENT)["name"])
    # In this order the names of the phases sort as the phases do.
    phase = F.when(first_element(F.col("phases")).isin("EARLY_PHASE1", *PHASE_ORDER), first_element(F.col("phases")))
    listed = parsed.select("overall_status", phase.alias("phase"), F.array_distinct("conditions").alias("c"), F.array_distinct(names).alias("i"))
    pairs = listed.select("*", F.explode_outer("c").alias("condition_name")).select("*", F.explode_outer("i").alias("intervention_name"))
    return pairs.where("condition_name is not null and intervention_name is not null").groupBy("condition_name", "intervention_name").agg(
        F.count("*").alias("studies"), F.count_if(F.coalesce(F.col("overall_status") == "RECRUITING", F.lit(False))).alias("recruiting"), F.max("phase").alias("top_phase")
    )
