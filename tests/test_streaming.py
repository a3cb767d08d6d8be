"""Streaming jobs reach the same final state as the batch jobs, also across a restart."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from studyhub.operators import reports, staging
from studyhub.plans import gold, ingest
from studyhub.plans.common import raw
from studyhub.session import fresh_dir
from studyhub.sources.raw_store import RawStore
from studyhub.sources.tables import read_table, table_path
from studyhub.streaming import jobs, stalled
from tests import builders as B
from tests.conftest import assert_same_rows, rows_of_spark


def _split(src, folder, parts, sort_key):
    """Write the rows of one Parquet file as `parts` files in `sort_key` order; returns the file paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(k, "ascending") for k in sort_key]))
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(params=[3, 0])
def in_folders(request, tmp_path):
    """Tables as folders of several files each; with 0, pages and stored rows are still to come."""
    status = {"statusModule": {"overallStatus": "COMPLETED"}}
    stored = [B.raw_row(i, B.study(f"NCT{i}", conditionsModule={"conditions": ["a", f"c{i}"]}, **status)) for i in range(1, 6)]
    pages = [B.page_row(at, run, 1 + at % 2, [B.study(f"NCT{at}", **status), B.study("NCT9")]) for at, run in ((2, 1), (3, 1), (300, 2))]
    tables = {"raw_studies": stored, "landed_pages": pages, "page_retries": pages[:1], "ingest_runs": [B.run_row(1), B.run_row(2)]}
    (tmp_path / "files").mkdir()
    src = B.write_tables(tables, str(tmp_path / "files"))
    for name in tables:
        folder = table_path(tmp_path / "folders", name)
        os.makedirs(folder)
        if request.param or name == "ingest_runs":
            _split(table_path(src, name), folder, 3, pq.read_schema(table_path(src, name)).names[:1])
    return str(tmp_path / "folders")


def test_ingest_stream_reads_tables_kept_as_folders(spark, in_folders):
    streamed = rows_of_spark(jobs.ingest_stream(spark, in_folders))
    assert_same_rows(streamed, rows_of_spark(ingest.dedup_append(spark, in_folders)))
    assert bool(streamed) == any(os.scandir(table_path(in_folders, "landed_pages")))


def test_stalled_runs_are_found_in_tables_kept_as_folders(spark, in_folders):
    warned = {r.run_id for r in stalled.stalled_runs_stream(spark, in_folders).collect()}
    assert warned == ({1, 2} if any(os.scandir(table_path(in_folders, "landed_pages"))) else set())


def test_kpi_stream_reads_a_store_kept_as_a_folder(spark, in_folders):
    assert_same_rows(rows_of_spark(jobs.stream_overview_kpis(spark, in_folders)), rows_of_spark(gold.overview_kpis(spark, in_folders)))


def test_staging_stream_reads_a_store_kept_as_a_folder(spark, in_folders):
    sizes = reports.row_counts(spark, staging.staging_sets(raw(spark, in_folders)), "view_name")
    assert_same_rows(rows_of_spark(jobs.stream_staging(spark, in_folders)), rows_of_spark(sizes))


def test_ingest_stream_equals_dedup_append(spark, sf001):
    streamed = rows_of_spark(jobs.ingest_stream(spark, sf001))
    batch = rows_of_spark(ingest.dedup_append(spark, sf001))
    assert_same_rows(streamed, batch)


def test_ingest_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    staged = _split(table_path(sf001, "landed_pages"), str(tmp_path / "all"), 3, ["landed_at", "page_id"])
    landing = tmp_path / "landing"
    landing.mkdir()
    work = fresh_dir(spark, "stream-restart")
    store = RawStore(f"{work}/store", [table_path(sf001, "raw_studies")]).create(spark)
    runs = read_table(spark, sf001, "ingest_runs")
    shutil.copy(staged[0], landing / "a.parquet")
    jobs.start_ingest_stream(spark, str(landing), runs, store, work, max_files=1)
    first = jobs.appended_by_stream(spark, work, store).count()
    for i, path in enumerate(staged[1:]):
        shutil.copy(path, landing / f"b{i}.parquet")
    jobs.start_ingest_stream(spark, str(landing), runs, store, work, max_files=1)
    final = rows_of_spark(jobs.appended_by_stream(spark, work, store))
    assert len(final) >= first
    assert_same_rows(final, rows_of_spark(ingest.dedup_append(spark, sf001)))
    hashes = [r.content_hash for r in store.scan(spark).select("content_hash").collect()]
    assert len(hashes) == len(set(hashes))
    base_max = read_table(spark, sf001, "raw_studies").agg({"id": "max"}).first()[0]
    new_ids = [r.id for r in store.scan(spark).where(f"id > {base_max}").select("id").collect()]
    assert len(new_ids) == len(final) and len(set(new_ids)) == len(new_ids)


def test_staging_stream_restart_equals_batch_staging(spark, sf001, tmp_path):
    parts = _split(table_path(sf001, "raw_studies"), str(tmp_path / "all"), 2, ["id"])
    source = tmp_path / "store"
    source.mkdir()
    sink = fresh_dir(spark, "staging-sink")
    shutil.copy(parts[0], source / "a.parquet")
    jobs.start_staging_stream(spark, str(source), sink)
    shutil.copy(parts[1], source / "b.parquet")
    jobs.start_staging_stream(spark, str(source), sink)
    sinks = jobs.staging_sinks(spark, sink)
    batch = staging.staging_sets(raw(spark, sf001))
    for name in staging.STAGING_BUILDERS:
        assert_same_rows(rows_of_spark(sinks[name].select(*batch[name].columns)), rows_of_spark(batch[name]))


def test_stream_staging_job_reports_sizes(spark, sf001):
    got = {r.view_name: r.row_count for r in jobs.stream_staging(spark, sf001).collect()}
    want = {r.view_name: r.row_count for r in reports.row_counts(spark, staging.staging_sets(raw(spark, sf001)), "view_name").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kpi_stream_equals_batch_kpis(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(jobs.stream_overview_kpis(spark, tables_dir)),
                     rows_of_spark(gold.overview_kpis(spark, tables_dir)))


def test_kpi_stream_restart(spark, sf001, tmp_path):
    parts = _split(table_path(sf001, "raw_studies"), str(tmp_path / "all"), 3, ["id"])
    source = tmp_path / "store"
    source.mkdir()
    state = fresh_dir(spark, "kpi-state")
    shutil.copy(parts[0], source / "a.parquet")
    jobs.start_kpi_stream(spark, str(source), state)
    for i, p in enumerate(parts[1:]):
        shutil.copy(p, source / f"b{i}.parquet")
    jobs.start_kpi_stream(spark, str(source), state)
    assert_same_rows(rows_of_spark(jobs.kpis_from_state(spark, state)), rows_of_spark(gold.overview_kpis(spark, sf001)))


def test_timed_kpi_stream_follows_new_rows(spark, tmp_path):
    source, state = tmp_path / "store", fresh_dir(spark, "kpi-timed")
    source.mkdir()

    def store(name, n, first):
        places = [{"country": f"C{first + i}"} for i in range(n)]
        modules = {"conditionsModule": {"conditions": [f"c{first + i}" for i in range(n)]}, "contactsLocationsModule": {"locations": places}}
        status = {"statusModule": {"overallStatus": "COMPLETED"}}
        rows = [B.raw_row(first, B.study("NCT1", **modules, **status)), B.raw_row(first + 1, B.study("NCT2"))][: 3 - n]
        shutil.copy(table_path(B.write_tables({"raw_studies": rows}), "raw_studies"), source / name)

    store("a.parquet", 1, 1)
    query = jobs.start_kpi_stream(spark, str(source), state, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert tuple(jobs.kpis_from_state(spark, state).first()) == (2, 1, 50, 1, 1)
        store("b.parquet", 2, 5)
        query.processAllAvailable()
        assert tuple(jobs.kpis_from_state(spark, state).first()) == (3, 2, 67, 3, 3)
    finally:
        query.stop()


@pytest.mark.parametrize("stored", [False, True])
def test_ingest_stream_survives_a_stop_around_the_append(spark, sf001, monkeypatch, stored):
    """The first append fails before or after it has stored its rows; the restart ends with the same rows."""
    work = fresh_dir(spark, "stream-stop")
    append = RawStore.append

    def stop(store, rows):
        if stored:
            append(store, rows)
        raise RuntimeError("stopped")

    monkeypatch.setattr(RawStore, "append", stop)
    with pytest.raises(Exception):
        jobs.ingest_stream(spark, sf001, work_dir=work)
    monkeypatch.setattr(RawStore, "append", append)
    assert_same_rows(rows_of_spark(jobs.ingest_stream(spark, sf001, work_dir=work)), rows_of_spark(ingest.dedup_append(spark, sf001)))
