"""The command-line entry and the scheduled refresh's retry of a failed step."""

import os

import pytest

from studyhub import __main__ as cli
from studyhub.plans import ingest
from tests import builders as B


def test_cli_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["top10_conditions", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cli_ingest_exits_nonzero_after_appending_when_a_page_is_unreadable(spark, tmp_path):
    folder = B.write_tables({
        "ingest_runs": [B.run_row(1), B.run_row(2)],
        "landed_pages": [
            B.page_row(1, 1, 1, [B.study("NCT1")], token=None),
            B.page_row(2, 2, 1, None, body="not json at all"),  # made-up broken page
        ],
        "raw_studies": [],
    })
    store_path = str(tmp_path / "store")
    assert cli.main(["ingest", "--tables", folder, "--store", store_path]) == 1
    assert spark.read.parquet(store_path).count() == 1
    # A second run appends nothing more.
    assert cli.main(["ingest", "--tables", folder, "--store", store_path]) == 1
    assert spark.read.parquet(store_path).count() == 1


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--tables", "."])


def test_scheduled_refresh_retries_a_failed_step_once(spark, sf001, monkeypatch):
    calls = {"n": 0}
    real = ingest.ingest_into_fresh_store

    def flaky(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("simulated lost executor")
        return real(*args, **kwargs)

    monkeypatch.setattr(ingest, "ingest_into_fresh_store", flaky)
    rows = ingest.scheduled_refresh(spark, sf001).collect()
    assert calls["n"] == 2 and len(rows) == 5


def test_scheduled_refresh_gives_up_after_the_retry(spark, sf001, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("simulated outage")

    monkeypatch.setattr(ingest, "ingest_into_fresh_store", broken)
    with pytest.raises(RuntimeError):
        ingest.scheduled_refresh(spark, sf001)
    assert os.path.isdir(sf001)
