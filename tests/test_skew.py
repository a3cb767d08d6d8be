"""A store where one study key holds a third of all rows: per-key jobs stay right and spread the hot key."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from studyhub.operators.sequence import ordered_index
from studyhub.plans import gold, store
from studyhub.plans.common import raw
from tests import builders as B
from tests.conftest import assert_same_rows

STATUSES = ["RECRUITING", "COMPLETED", "TERMINATED", None, "completed"]


@pytest.fixture(scope="module")
def hot_store():
    """1,200 made-up versions: key NCT-HOT has 400 of them; times repeat and some are null."""
    rng = random.Random(3)
    rows, base = [], dt.datetime(2025, 1, 1)
    for i in range(1, 1201):
        key = "NCT-HOT" if i % 3 == 0 else f"NCT{rng.randint(1, 300):05d}"
        status = rng.choice(STATUSES)
        doc = B.study(key, statusModule={"overallStatus": status} if status else {},
                      armsInterventionsModule={"interventions": [{"type": rng.choice(["DRUG", "DEVICE"]), "name": "x"}]})
        doc["protocolSection"]["n"] = i
        when = None if rng.random() < 0.02 else base + dt.timedelta(hours=rng.randint(0, 500))
        rows.append(B.raw_row(i, doc, ingested_at=when, nct_id=key))
    return B.write_tables({"raw_studies": rows, "history_requests": [
        {"request_id": 1, "nct_id": "NCT-HOT", "requested_at": base},
        {"request_id": 2, "nct_id": "NCT00007", "requested_at": base},
    ]}), rows


def _order_newest(r):
    return (r["ingested_at"] is not None, r["ingested_at"] or dt.datetime.min, r["id"])


def test_latest_and_history_with_a_hot_key(spark, hot_store):
    folder, rows = hot_store
    by_key = {}
    for r in rows:
        by_key.setdefault(r["nct_id"], []).append(r)
    latest = {r.nct_id: r.id for r in store.latest_study(spark, folder).collect()}
    assert latest == {k: max(v, key=_order_newest)["id"] for k, v in by_key.items()}

    got = [(r.nct_id, r.id, r.version_rank) for r in store.study_history(spark, folder).collect()]
    want = []
    for key in ("NCT-HOT", "NCT00007"):
        for rank, r in enumerate(sorted(by_key.get(key, []), key=_order_newest, reverse=True), start=1):
            want.append((key, r["id"], rank))
    assert_same_rows(got, want)


def test_status_changes_with_a_hot_key(spark, hot_store):
    folder, rows = hot_store
    by_key = {}
    for r in rows:
        by_key.setdefault(r["nct_id"], []).append(r)
    want = []
    for key, versions in by_key.items():
        ordered = sorted(versions, key=_order_newest)
        for prev, cur in zip(ordered, ordered[1:]):
            a = json.loads(prev["raw_json"])["protocolSection"]["statusModule"].get("overallStatus")
            b = json.loads(cur["raw_json"])["protocolSection"]["statusModule"].get("overallStatus")
            if a != b:
                want.append((key, cur["id"], a, b))
    got = [(r.nct_id, r.id, r.from_status, r.to_status) for r in store.status_transitions(spark, folder).collect()]
    assert_same_rows(got, want)


def test_completion_rate_with_a_hot_key(spark, hot_store):
    folder, rows = hot_store
    versions, completed, items = {}, {}, {}
    for r in rows:
        ps = json.loads(r["raw_json"])["protocolSection"]
        k = ps["identificationModule"]["nctId"]
        versions[k] = versions.get(k, 0) + 1
        completed[k] = completed.get(k, 0) + (ps["statusModule"].get("overallStatus") == "COMPLETED")
        for it in ps["armsInterventionsModule"]["interventions"]:
            items[(k, it["type"])] = items.get((k, it["type"]), 0) + 1
    want = {}
    for (k, t), n in items.items():
        s = want.setdefault(t, [set(), 0, 0])
        s[0].add(k)
        s[1] += n * completed[k]
        s[2] += n * versions[k]
    got = {r.intervention_type: (r.trial_count, r.completed_count, r.completion_rate)
           for r in gold.interventions_completion_rate(spark, folder).collect()}
    assert got == {t: (len(v[0]), v[1], round(100.0 * v[1] / v[2] * 100) / 100) for t, v in want.items()}


def test_global_index_splits_the_hot_key_across_partitions(spark, hot_store):
    folder, _ = hot_store
    narrow = raw(spark, folder).select("nct_id", "ingested_at", "id")
    # Small test data would otherwise be coalesced into one partition at run time.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed = ordered_index(narrow, [F.col("nct_id"), F.col("ingested_at").desc_nulls_last(), F.col("id").desc()])
        hot = indexed.where(F.col("nct_id") == "NCT-HOT").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot > 1
    seqs = [r.seq for r in indexed.select("seq").collect()]
    assert sorted(seqs) == list(range(len(seqs)))
