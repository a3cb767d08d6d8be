"""Dashboard result sets derived from the staging sets and the analytics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyhub.functions import concat_label, normalize_phase, phase_order, whole_percent_half_even
from studyhub.operators import analytics, staging
from studyhub.operators.staging import parse_fields

log = logging.getLogger(__name__)

COMPLETED = analytics.COMPLETED


def overview_kpis(studies: DataFrame, conditions: DataFrame, locations: DataFrame) -> DataFrame:
    """One row: study rows, completed rows and whole percent, distinct conditions and countries.

    The three inputs are stacked as (kind, value) rows and counted by one
    aggregation, so no join of partial results is needed.
    """
    rows = (
        studies.select(F.lit("study").alias("kind"), F.col("overall_status").alias("value"))
        .unionByName(conditions.select(F.lit("condition").alias("kind"), F.col("condition_name").alias("value")))
        .unionByName(locations.select(F.lit("country").alias("kind"), F.col("country").alias("value")))
    )
    return _kpis(rows)


def _kpis(rows: DataFrame) -> DataFrame:
    return kpis_from_counts(rows.groupBy("kind", "value").count())


def kpis_from_counts(counts: DataFrame) -> DataFrame:
    """The headline row from the number of rows (`count`) of each `kind` and `value`."""
    is_study, n = F.col("kind") == "study", F.col("count")
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, n)), F.lit(0))
    distinct = lambda kind: F.count_if((F.col("kind") == kind) & F.col("value").isNotNull())
    totals = counts.agg(
        total(is_study).alias("total_studies"),
        total(is_study & (F.col("value") == COMPLETED)).alias("completed"),
        distinct("condition").alias("total_conditions"),
        distinct("country").alias("total_countries"),
    )
    return totals.select(
        "total_studies",
        "completed",
        whole_percent_half_even(F.col("completed"), F.col("total_studies")).alias("completed_pct"),
        "total_conditions",
        "total_countries",
    )


def overview_kpis_from_store(raw: DataFrame) -> DataFrame:
    """The headline row from one parse of the stored documents."""
    return _kpis(kpi_values(raw))


def kpi_values(raw: DataFrame) -> DataFrame:
    """What the headline numbers count, as `kind` and `value`.

    Each version yields one `study` row (its status) plus one row per listed
    `condition` and per site `country`.
    """
    parsed = parse_fields(raw, ["overall_status", "conditions", "locations"])
    empty = F.array().cast("array<string>")
    marker = F.array(F.struct(F.lit("study").alias("kind"), F.col("overall_status").alias("value")))
    conds = F.transform(
        F.coalesce(F.col("conditions"), empty), lambda c: F.struct(F.lit("condition").alias("kind"), c.alias("value"))
    )
    countries = F.transform(
        F.coalesce(F.col("locations"), empty),
        lambda e: F.struct(
            F.lit("country").alias("kind"), F.from_json(e, "country string").getField("country").alias("value")
        ),
    )
    # The marker is always present, so the outer explode only keeps the
    # optimizer from adding a size filter that would re-parse documents.
    return parsed.select(F.explode_outer(F.concat(marker, conds, countries)).alias("_x")).select("_x.*")


def phase_distribution(by_phase: DataFrame) -> DataFrame:
    """trials_by_phase re-summed over study types after phase normalisation, in clinical order."""
    norm = by_phase.withColumn("phase", normalize_phase(F.col("phase")))
    return (
        norm.groupBy("phase")
        .agg(F.sum("trial_count").cast("bigint").alias("trial_count"))
        .withColumn("phase_order", phase_order(F.col("phase")))
        .orderBy("phase_order", "phase")
    )


def top_interventions(rates: DataFrame, k=10) -> DataFrame:
    """The k intervention types with the highest completion rate."""
    return rates.orderBy(
        F.desc("completion_rate"), F.col("intervention_type").asc_nulls_last()
    ).limit(k)


def top_durations(durations: DataFrame, k=10) -> DataFrame:
    """The k (type, phase) rows with the longest mean duration, phase normalised without regrouping, labelled."""
    kept = durations.where(F.col("avg_duration_months").isNotNull())
    top = kept.orderBy(
        F.desc("avg_duration_months"),
        F.col("study_type").asc_nulls_last(),
        F.col("phase").asc_nulls_last(),
    ).limit(k)
    return top.withColumn("phase", normalize_phase(F.col("phase"))).withColumn(
        "label", concat_label(F.col("study_type"), F.col("phase"))
    )


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("is_empty", T.BooleanType()),
    ]
)


def gold_results(sets: dict) -> dict:
    """The five analytics over a dict of staging DataFrames."""
    return {
        "trials_by_phase": analytics.trials_by_phase(sets["stg_studies"]),
        "top_conditions": analytics.top_conditions(sets["stg_conditions"]),
        "interventions_completion_rate": analytics.interventions_completion_rate(
            sets["stg_interventions"], sets["stg_studies"]
        ),
        "trials_by_country": analytics.trials_by_country(sets["stg_locations"]),
        "study_duration": analytics.study_duration(sets["stg_studies"]),
    }


def gold_from_store(raw: DataFrame) -> dict:
    """The five analytics over the store, each parsing the documents once."""
    return {
        "trials_by_phase": analytics.trials_by_phase(staging.stg_studies(raw, columns=["study_type", "phase"])),
        "top_conditions": analytics.top_conditions(staging.stg_conditions(raw)),
        "interventions_completion_rate": analytics.completion_rate(analytics.intervention_key_counts_from_store(raw)),
        "trials_by_country": analytics.trials_by_country(staging.stg_locations(raw)),
        "study_duration": analytics.study_duration(
            staging.stg_studies(raw, columns=["study_type", "phase", "start_date", "completion_date"])
        ),
    }


GOLD_FIELDS = [
    "nct_id", "study_type", "phases", "overall_status", "start_date", "completion_date",
    "conditions", "interventions", "locations",
]


def gold_from_parsed(parsed: DataFrame) -> dict:
    """The five analytics from one table of parsed `GOLD_FIELDS` (lists still as JSON texts)."""
    studies = parsed.select(
        "nct_id", "study_type", F.get(F.col("phases"), 0).alias("phase"), "overall_status",
        "start_date", "completion_date",
    )
    return {
        "trials_by_phase": analytics.trials_by_phase(studies),
        "top_conditions": analytics.top_conditions(staging.condition_rows(parsed)),
        "interventions_completion_rate": analytics.completion_rate(analytics.intervention_key_counts_from_parsed(parsed)),
        "trials_by_country": analytics.trials_by_country(staging.location_rows(parsed)),
        "study_duration": analytics.study_duration(studies),
    }


def row_counts(spark, frames: dict, name_col="query_name") -> DataFrame:
    """One row per named DataFrame with its row count, computed in a single Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_analytics(spark, gold: dict) -> DataFrame:
    """Row counts of the analytics; warns (does not fail) for each empty result."""
    rows = row_counts(spark, gold).collect()  # one small row per analytic
    result = []
    for r in rows:
        empty = r["row_count"] == 0
        if empty:
            log.warning("analytic %s returned no rows", r["query_name"])
        result.append((r["query_name"], int(r["row_count"]), empty))
    return spark.createDataFrame(result, VALIDATION_SCHEMA)
