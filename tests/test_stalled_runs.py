"""Warnings about silent fetch runs, against a plain statement of the rule and across restarts."""

import json
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studyhub.session import fresh_dir
from studyhub.sources.tables import read_table
from studyhub.streaming import stalled

HOUR = timedelta(hours=1)


def is_last_page(body):
    try:
        page = json.loads(body)
    except ValueError:
        return False
    return isinstance(page, dict) and not page.get("nextPageToken")


def plain_warnings(runs, files):
    newest = max((f["landed_at"] for f in files), default=None)
    out = []
    for run in runs:
        own = [f for f in files if f["run_id"] == run["run_id"]]
        complete = min((f["landed_at"] for f in own if is_last_page(f["body"])), default=datetime.max)
        signs = {run["started_at"], *(f["landed_at"] for f in own)}
        for t in signs:
            if t < complete and not any(t < s <= t + HOUR for s in signs) and newest and newest > t + HOUR:
                out.append((run["run_id"], t, max((f["page_no"] for f in own if f["landed_at"] <= t), default=None)))
    return sorted(out, key=str)


def got(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.mark.parametrize("at_once", [1, None])
def test_warnings_survive_restarts_and_are_given_once(spark, at_once):
    start = datetime(2024, 3, 31, 0, 30)
    minutes = {1: [5, 65, 126, 300], 2: [10, 20], 3: [], 4: [2, 2, 400], 9: [700]}  # run 9 isn't watched
    files = [
        {"run_id": run, "page_no": n, "landed_at": start + timedelta(minutes=m), "body": '{"studies": []}' if (run, m) == (2, 20) else '{"nextPageToken": "a"}'}
        for run, landed in minutes.items() for n, m in enumerate(landed, 1)
    ]
    files.append({"run_id": 4, "page_no": 7, "landed_at": start + timedelta(minutes=401), "body": "{'not': 'JSON'}"})
    files.sort(key=lambda f: f["landed_at"])
    runs = [{"run_id": r, "started_at": start + timedelta(minutes=r)} for r in (1, 2, 3, 4)]
    watched = spark.createDataFrame([(r["run_id"], r["started_at"]) for r in runs], "run_id long, started_at timestamp_ntz")
    folder, work = fresh_dir(spark, "landing"), fresh_dir(spark, "stalled-test")
    local = folder.removeprefix("file:")
    os.makedirs(local)
    schema = pa.schema([("run_id", pa.int64()), ("page_no", pa.int32()), ("landed_at", pa.timestamp("us")), ("body", pa.string())])
    for part in range(0, len(files), 4):
        pq.write_table(pa.Table.from_pylist(files[part : part + 4], schema), f"{local}/part-{part:03d}.parquet")
        if part == 4:
            continue  # two files wait at the next start
        stalled.start_stalled_runs_stream(spark, folder, watched, work, max_files=at_once)
        assert got(stalled.warnings_given(spark, work)) == plain_warnings(runs, files[: part + 4])
    stalled.start_stalled_runs_stream(spark, folder, watched, work, max_files=at_once)
    assert got(stalled.warnings_given(spark, work)) == plain_warnings(runs, files) != []


def test_tables_agree_with_a_plain_statement(spark, sf001):
    runs = [r.asDict() for r in read_table(spark, sf001, "ingest_runs").collect()]
    files = [r.asDict() for name in ("landed_pages", "page_retries") for r in read_table(spark, sf001, name).collect()]
    assert got(stalled.stalled_runs_stream(spark, sf001)) == plain_warnings(runs, files)
