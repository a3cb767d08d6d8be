"""Composite jobs: dashboard sets, ad-hoc queries, publishing, the scheduled refresh, estimates."""

import contextlib
import io

from pyspark.sql import functions as F

from studyhub.operators import reports
from studyhub.operators import staging as staging_ops
from studyhub.plans import gold, ingest, store
from studyhub.sources import filesystem
from tests.conftest import assert_same_rows, rows_of_spark


def test_dashboard_sets_equal_the_single_queries(spark, sf001):
    got = {}
    for r in gold.dashboard_datasets(spark, sf001).collect():
        got.setdefault(r.dataset, []).append(r.row)
    singles = {
        "overview_kpis": gold.overview_kpis,
        "phase_distribution": gold.phase_distribution,
        "top_interventions": gold.top_interventions,
        "top10_conditions": gold.top10_conditions,
        "top10_countries": gold.top10_countries,
        "top_durations": gold.top_durations,
    }
    assert set(got) == set(singles)
    for name, job in singles.items():
        df = job(spark, sf001)
        want = [r.j for r in df.select(F.to_json(F.struct(*df.columns)).alias("j")).collect()]
        assert sorted(got[name]) == sorted(want), name


def test_run_query_accepts_names_and_sql(spark, sf001):
    by_name = rows_of_spark(gold.run_query(spark, sf001, "top_conditions"))
    assert by_name == rows_of_spark(gold.top_conditions(spark, sf001))
    adhoc = gold.run_query(spark, sf001, "SELECT COUNT(*) AS n FROM stg_studies WHERE overall_status = 'COMPLETED'")
    assert adhoc.first().n == gold.overview_kpis(spark, sf001).first().completed


def test_scheduled_refresh_validates_the_grown_store(spark, sf001):
    _, grown = ingest.ingest_into_fresh_store(spark, sf001)
    want = reports.validate_analytics(spark, reports.gold_results(staging_ops.staging_sets(grown.scan(spark))))
    got = ingest.scheduled_refresh(spark, sf001)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    # The refresh sees the appended rows: the store grew.
    assert grown.scan(spark).count() > store.count_studies(spark, sf001).first()[0]


def test_estimates_are_within_two_percent(spark, sf001):
    exact = store.count_unique_studies(spark, sf001).first()[0]
    est = store.approx_unique_studies(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    exact_c = {r.country: r.trial_count for r in gold.trials_by_country(spark, sf001, k=10**6).collect()}
    approx_c = {r.country: r for r in gold.approx_trials_by_country(spark, sf001).collect()}
    assert set(approx_c) == set(exact_c)
    for c, n in exact_c.items():
        assert abs(approx_c[c].trial_count_est - n) <= 0.02 * n


def test_export_by_month_writes_every_row_once(spark, sf001):
    from studyhub.session import fresh_dir

    root = fresh_dir(spark, "export")
    counts = store.export_store_by_month(spark, sf001, export_root=root)
    total = sum(r.rows for r in counts.collect())
    assert total == store.count_studies(spark, sf001).first()[0]
    written = filesystem.read_published(spark, root)
    assert written.select("id").distinct().count() == total


def test_quarantine_is_written_as_a_table(spark, sf001):
    from studyhub.session import fresh_dir

    root = fresh_dir(spark, "quarantine")
    got = ingest.quarantine_bad_pages(spark, sf001, target_root=root).collect()
    assert filesystem.read_published(spark, root).count() == len(got) >= 1
    assert all(r.file_name for r in got)


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_analytics_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (gold.trials_by_phase, gold.top_conditions, gold.interventions_completion_rate,
                gold.trials_by_country, gold.study_duration, gold.overview_kpis):
        plan = _plan(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__
        assert "ReadSchema: struct<raw_json:string>" in plan, job.__name__
