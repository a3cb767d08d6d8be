"""Jobs against plain-Python statements of their rules, on clean and odd tables."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from studyhub.plans import ingest, store
from studyhub.sources.tables import table_path
from tests.conftest import assert_same_rows, rows_of_spark


def table(tables_dir, name):
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def newest_first(rows):
    return sorted(rows, key=lambda r: (r["ingested_at"] is not None, r["ingested_at"] or dt.datetime.min, r["id"]), reverse=True)


def share(part, whole):
    return math.floor(100.0 * part / whole * 100 + 0.5) / 100


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_study_lookup(spark, tables_dir):
    rows = table(tables_dir, "raw_studies")
    for key in ("NCT99999901", rows[0]["nct_id"], "unknown", " "):
        own = newest_first([r for r in rows if r["nct_id"] == key])
        want = [(r["id"], rank) for rank, r in enumerate(own, 1)]
        assert sorted((r.id, r.version_rank) for r in store.study_lookup(spark, tables_dir, key).collect()) == sorted(want)
        assert [(r.id, r.version_rank) for r in store.study_lookup(spark, tables_dir, key, latest_only=True).collect()] == want[:1]


@pytest.mark.parametrize("days", [0, 180])
def test_stale_studies(spark, tables_dir, days):
    rows = table(tables_dir, "raw_studies")
    as_of, keys = max(r["ingested_at"] for r in rows if r["ingested_at"]), defaultdict(list)
    for r in rows:
        keys[r["nct_id"]].append(r)
    want = []
    for key, own in keys.items():
        newest = newest_first(own)[0]
        age = newest["ingested_at"] and as_of - newest["ingested_at"]
        if age is None or age > dt.timedelta(days=days):
            want.append((key, newest["id"], None if age is None else age.days))
    assert sorted((r.nct_id, r.id, r.age_days) for r in store.stale_studies(spark, tables_dir, days).collect()) == sorted(want)


def test_unreadable_pages(spark, tables_dir):
    def readable(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    files = defaultdict(list)
    for retry, name in enumerate(("landed_pages", "page_retries")):
        for p in table(tables_dir, name):
            files[p["run_id"], p["page_no"]].append((p["landed_at"], retry, p["page_id"], p["page_token"], readable(p["body"])))
    runs = {r["run_id"]: (r["source"], r["page_size"]) for r in table(tables_dir, "ingest_runs")}
    want = []
    for (run, page), own in files.items():
        if not any(f[4] for f in own):
            last = max(own, key=lambda f: f[:3])
            want.append((run, page, *runs.get(run, (None, None)), last[3], len(own), last[0].isoformat()))
    got = rows_of_spark(ingest.ingest_errors_by_run(spark, tables_dir))
    assert want and Counter(got) == Counter(want)


def field(document, *path):
    """Text at a path under protocolSection; None where it or anything above it is missing."""
    for part in ("protocolSection", *path):
        document = document.get(part) if isinstance(document, dict) else None
    return document


def day(moment):
    return moment and moment.date().isoformat()


def test_version_counts_and_ingest_volume(spark, tables_dir):
    keys, days = defaultdict(list), defaultdict(list)
    for r in table(tables_dir, "raw_studies"):
        keys[r["nct_id"]].append(r["ingested_at"])
        days[day(r["ingested_at"]), r["source"]].append(r["nct_id"])
    want = []
    for key, moments in keys.items():
        known = [m.isoformat() for m in moments if m]
        want.append((key, len(moments), min(known, default=None), max(known, default=None)))
    assert_same_rows(rows_of_spark(store.version_counts(spark, tables_dir)), want)
    volume = [(*at, len(ids), len(set(ids) - {None})) for at, ids in days.items()]
    assert_same_rows(rows_of_spark(store.ingest_volume_by_day(spark, tables_dir)), volume)
