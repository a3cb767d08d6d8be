"""Analytics and dashboard jobs over a table folder's store."""

import logging

from pyspark.sql import functions as F

from studyhub.operators import analytics, reports, staging, versions
from studyhub.operators.staging import parse_fields
from studyhub.plans.common import raw
from studyhub.plans.staging import full_date_sql, partial_date_sql, with_staging, STG_INTERVENTIONS_SQL
from studyhub.session import fresh_dir
from studyhub.sources import filesystem

log = logging.getLogger(__name__)


def _studies(spark, tables_dir, columns):
    return staging.stg_studies(raw(spark, tables_dir), columns=columns)


def trials_by_phase(spark, tables_dir):
    """Rows per (study type, first phase) with their share of all rows."""
    return analytics.trials_by_phase(_studies(spark, tables_dir, ["study_type", "phase"]))


def trials_by_phase_latest(spark, tables_dir):
    """Phase mix over only the newest version of each key."""
    store = raw(spark, tables_dir).withColumnRenamed("nct_id", "_store_key")
    studies = staging.stg_studies(store, columns=["study_type", "phase"], keep=("_store_key", "id", "ingested_at"))
    return analytics.trials_by_phase(versions.newest_per_key(studies, "_store_key", ["study_type", "phase"]))


def sponsor_class_mix(spark, tables_dir):
    """Staged study rows per lead-sponsor class and study type, with their share of all rows."""
    return analytics.sponsor_class_mix(_studies(spark, tables_dir, ["sponsor_class", "study_type"]))


def top_conditions(spark, tables_dir, k=20):
    """The k conditions with the most distinct study keys."""
    return analytics.top_conditions(staging.stg_conditions(raw(spark, tables_dir)), k=k)


def top10_conditions(spark, tables_dir):
    return top_conditions(spark, tables_dir, k=10)


def interventions_completion_rate(spark, tables_dir):
    """Per intervention type: distinct studies, completed pairs and the row-weighted rate (one parse)."""
    return analytics.completion_rate(analytics.intervention_key_counts_from_store(raw(spark, tables_dir)))


def interventions_completion_rate_by_study(spark, tables_dir):
    """Per intervention type: share of distinct studies with a completed version (one parse)."""
    return analytics.completion_rate_by_study(analytics.intervention_key_counts_from_store(raw(spark, tables_dir)))


def interventions_completion_rate_latest(spark, tables_dir):
    """Row-weighted completion rate using only the newest version of each key on both sides."""
    store = raw(spark, tables_dir).withColumnRenamed("nct_id", "_store_key")
    fields = ["nct_id", "overall_status", "interventions"]
    parsed = parse_fields(store, fields, keep=("_store_key", "id", "ingested_at"))
    newest = versions.newest_per_key(parsed, "_store_key", fields)
    return analytics.completion_rate(analytics.intervention_key_counts_from_parsed(newest))


def top_interventions(spark, tables_dir, k=10):
    """The k intervention types with the highest completion rate."""
    return reports.top_interventions(interventions_completion_rate(spark, tables_dir), k=k)


def trials_by_country(spark, tables_dir, k=20):
    """The k countries with the most distinct studies, with sites and share."""
    return analytics.trials_by_country(staging.stg_locations(raw(spark, tables_dir)), k=k)


def top10_countries(spark, tables_dir):
    return trials_by_country(spark, tables_dir, k=10)


def approx_trials_by_country(spark, tables_dir):
    """Every country with an estimated distinct-study count and exact site count."""
    return analytics.approx_trials_by_country(staging.stg_locations(raw(spark, tables_dir)))


_DURATION_COLUMNS = ["study_type", "phase", "start_date", "completion_date"]


def study_duration(spark, tables_dir):
    """Per (type, phase): dated rows and mean/min/max months (full dates only)."""
    return analytics.study_duration(_studies(spark, tables_dir, _DURATION_COLUMNS))


def study_duration_partial_dates(spark, tables_dir):
    """As study_duration, reading yyyy-mm and yyyy as the first day of the period."""
    return analytics.study_duration(_studies(spark, tables_dir, _DURATION_COLUMNS), partial_dates=True)


def top_durations(spark, tables_dir, k=10):
    """The k longest mean durations, labelled for display."""
    return reports.top_durations(study_duration(spark, tables_dir), k=k)


def overview_kpis(spark, tables_dir):
    """Headline numbers of the dashboard."""
    return reports.overview_kpis_from_store(raw(spark, tables_dir))


def phase_distribution(spark, tables_dir):
    """Rows per normalised phase in clinical order."""
    return reports.phase_distribution(trials_by_phase(spark, tables_dir))


def gold(spark, tables_dir):
    """The five analytics over the folder's store (each parses the documents once)."""
    return reports.gold_from_store(raw(spark, tables_dir))


def gold_parsed_once(spark, store_rows):
    """The five analytics from one parse of `store_rows`, written to the work folder first."""
    parsed = parse_fields(store_rows, reports.GOLD_FIELDS)
    return reports.gold_from_parsed(filesystem.materialize(parsed, fresh_dir(spark, "gold-fields")))


def validate_analytics(spark, tables_dir):
    """Row counts of the five analytics, warning on empty ones."""
    return reports.validate_analytics(spark, gold_parsed_once(spark, raw(spark, tables_dir)))


def dashboard_datasets(spark, tables_dir):
    """Every dashboard result set, computed in one job over one parse of the store.

    The fields the dashboard needs (key, type, phases, status, dates and the
    condition, intervention and site lists as JSON texts) are parsed once and
    written to the work folder; all six result sets are derived from that
    table, which also makes them safe to recompute if an executor is lost.
    The result is one DataFrame of (dataset, row) with each row as JSON text.
    """
    store = raw(spark, tables_dir)
    fields = ["nct_id", "study_type", "phases", "overall_status", "start_date", "completion_date",
              "conditions", "interventions", "locations"]
    parsed = filesystem.materialize(parse_fields(store, fields), fresh_dir(spark, "dashboard"))
    studies = parsed.select(
        "nct_id", "study_type", F.get(F.col("phases"), 0).alias("phase"), "overall_status",
        "start_date", "completion_date",
    )
    conds = staging.condition_rows(parsed)
    locs = staging.location_rows(parsed)
    by_phase = analytics.trials_by_phase(studies)
    rates = analytics.completion_rate(analytics.intervention_key_counts_from_parsed(parsed))
    datasets = {
        "overview_kpis": reports.overview_kpis(studies, conds, locs),
        "phase_distribution": reports.phase_distribution(by_phase),
        "top_interventions": reports.top_interventions(rates),
        "top10_conditions": analytics.top_conditions(conds, k=10),
        "top10_countries": analytics.trials_by_country(locs, k=10),
        "top_durations": reports.top_durations(analytics.study_duration(studies)),
    }
    parts = [
        df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_from_published(spark, staging_root):
    """The five analytics over staging tables published by `publish_staging` (no JSON parsing)."""
    from studyhub.plans.staging import read_published_staging

    return reports.gold_results(read_published_staging(spark, staging_root))


def materialize_gold(spark, tables_dir, target_root=None):
    """Writes the five analytics as tables (each a new committed version) and returns rows written."""
    root = target_root or fresh_dir(spark, "gold")
    written = {}
    for name, df in gold_parsed_once(spark, raw(spark, tables_dir)).items():
        filesystem.publish(df, f"{root}/{name}")
        written[name] = filesystem.read_published(spark, f"{root}/{name}")
    return reports.row_counts(spark, written)


def run_query(spark, tables_dir, query="trials_by_phase"):
    """Runs a named analytic, or ad-hoc SQL text, over the registered store and staging views."""
    staging.register_views(spark, raw(spark, tables_dir))
    named = {
        "trials_by_phase": trials_by_phase,
        "top_conditions": top_conditions,
        "interventions_completion_rate": interventions_completion_rate,
        "trials_by_country": trials_by_country,
        "study_duration": study_duration,
    }
    if query in named:
        return named[query](spark, tables_dir)
    return spark.sql(query)


# Equivalent SQL (DuckDB dialect) for the analytics above; tests compare each
# job with its statement over the same tables.
def _round(expr, digits):
    """Half away from zero, judged on the scaled double."""
    scale = 10**digits
    return f"(round(({expr}) * {scale}.0) / {scale}.0)"


_PCT = "100.0::DOUBLE * {num} / {den}"

TRIALS_BY_PHASE_SQL = with_staging(
    f"""SELECT study_type, phase, COUNT(*) AS trial_count,
       {_round(_PCT.format(num="COUNT(*)", den="SUM(COUNT(*)) OVER ()"), 2)} AS pct_of_total
FROM stg_studies GROUP BY study_type, phase"""
)

SPONSOR_CLASS_MIX_SQL = with_staging(
    f"""SELECT sponsor_class, study_type, COUNT(*) AS trial_count,
       {_round(_PCT.format(num="COUNT(*)", den="SUM(COUNT(*)) OVER ()"), 2)} AS pct_of_total
FROM stg_studies GROUP BY sponsor_class, study_type"""
)

TRIALS_BY_PHASE_LATEST_SQL = with_staging(
    f"""SELECT study_type, phase, COUNT(*) AS trial_count,
       {_round(_PCT.format(num="COUNT(*)", den="SUM(COUNT(*)) OVER ()"), 2)} AS pct_of_total
FROM current_studies GROUP BY study_type, phase"""
)


def _top_conditions_sql(k):
    return with_staging(
        f"""SELECT condition_name, COUNT(DISTINCT nct_id) AS trial_count
FROM stg_conditions GROUP BY condition_name
ORDER BY trial_count DESC, condition_name ASC NULLS LAST LIMIT {k}"""
    )


TOP_CONDITIONS_SQL = _top_conditions_sql(20)
TOP10_CONDITIONS_SQL = _top_conditions_sql(10)


def _country_sql(k):
    return with_staging(
        f"""SELECT country, COUNT(DISTINCT nct_id) AS trial_count, COUNT(*) AS location_count,
       {_round(_PCT.format(num="COUNT(DISTINCT nct_id)", den="SUM(COUNT(DISTINCT nct_id)) OVER ()"), 2)} AS pct_of_trials
FROM stg_locations WHERE country IS NOT NULL GROUP BY country
ORDER BY trial_count DESC, country ASC LIMIT {k}"""
    )


TRIALS_BY_COUNTRY_SQL = _country_sql(20)
TOP10_COUNTRIES_SQL = _country_sql(10)


def _duration_sql(parse):
    return f"""SELECT study_type, phase, COUNT(*) AS trial_count,
       {_round("AVG(months)", 1)} AS avg_duration_months,
       MIN(months) AS min_duration_months, MAX(months) AS max_duration_months
FROM (SELECT study_type, phase,
             CAST((year(c) - year(s)) * 12 + month(c) - month(s) AS BIGINT) AS months
      FROM (SELECT study_type, phase, {parse('start_date')} AS s, {parse('completion_date')} AS c
            FROM stg_studies WHERE start_date IS NOT NULL AND completion_date IS NOT NULL))
GROUP BY study_type, phase"""


STUDY_DURATION_SQL = with_staging(_duration_sql(full_date_sql))
STUDY_DURATION_PARTIAL_DATES_SQL = with_staging(_duration_sql(partial_date_sql))

_NORMAL_PHASE = "CASE WHEN phase IS NULL OR phase IN ('NA', '') THEN 'Unknown' ELSE phase END"

TOP_DURATIONS_SQL = with_staging(
    f"""SELECT study_type, {_NORMAL_PHASE} AS phase, trial_count, avg_duration_months,
       min_duration_months, max_duration_months,
       study_type || ' / ' || ({_NORMAL_PHASE}) AS label
FROM ({_duration_sql(full_date_sql)})
WHERE avg_duration_months IS NOT NULL
ORDER BY avg_duration_months DESC, study_type ASC NULLS LAST, phase ASC NULLS LAST LIMIT 10"""
)

OVERVIEW_KPIS_SQL = with_staging(
    """SELECT t.total_studies, t.completed,
       CASE WHEN t.total_studies > 0 THEN CAST(round_even(100.0::DOUBLE * t.completed / t.total_studies, 0) AS BIGINT) END AS completed_pct,
       (SELECT COUNT(DISTINCT condition_name) FROM stg_conditions) AS total_conditions,
       (SELECT COUNT(DISTINCT country) FROM stg_locations) AS total_countries
FROM (SELECT COUNT(*) AS total_studies,
             COUNT(*) FILTER (WHERE overall_status = 'COMPLETED') AS completed FROM stg_studies) t"""
)

PHASE_DISTRIBUTION_SQL = with_staging(
    f"""SELECT phase, CAST(SUM(n) AS BIGINT) AS trial_count,
       CAST(CASE phase WHEN 'PHASE1' THEN 0 WHEN 'PHASE2' THEN 1 WHEN 'PHASE3' THEN 2 WHEN 'PHASE4' THEN 3
                       WHEN 'Unknown' THEN 4 ELSE 5 END AS INTEGER) AS phase_order
FROM (SELECT {_NORMAL_PHASE} AS phase, COUNT(*) AS n FROM stg_studies GROUP BY study_type, phase)
GROUP BY phase"""
)

_GOLD_COUNTS = """SELECT 'trials_by_phase' AS query_name, (SELECT COUNT(*) FROM (SELECT 1 FROM stg_studies GROUP BY study_type, phase)) AS row_count
UNION ALL SELECT 'top_conditions', LEAST(20, (SELECT COUNT(DISTINCT condition_name) + coalesce(MAX(CASE WHEN condition_name IS NULL THEN 1 ELSE 0 END), 0) FROM stg_conditions))
UNION ALL SELECT 'interventions_completion_rate', (SELECT COUNT(DISTINCT coalesce(i.intervention_type, '<null>')) FROM stg_interventions i JOIN stg_studies s ON i.nct_id = s.nct_id)
UNION ALL SELECT 'trials_by_country', LEAST(20, (SELECT COUNT(DISTINCT country) FROM stg_locations))
UNION ALL SELECT 'study_duration', (SELECT COUNT(*) FROM (SELECT 1 FROM stg_studies WHERE start_date IS NOT NULL AND completion_date IS NOT NULL GROUP BY study_type, phase))"""

VALIDATE_ANALYTICS_SQL = with_staging(
    f"SELECT query_name, CAST(row_count AS BIGINT) AS row_count, row_count = 0 AS is_empty FROM ({_GOLD_COUNTS})"
)
MATERIALIZE_GOLD_SQL = with_staging(
    f"SELECT query_name, CAST(row_count AS BIGINT) AS row_count FROM ({_GOLD_COUNTS})"
)
