"""Jobs over the versions of each study, against plain-Python statements of their rules."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from studyhub.plans import store
from tests.builders import T0, canonical, study, write_tables
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_contracts import field, newest_first, table


@pytest.fixture(params=["sf001", "odd", "made_up"])
def tables_dir(request):
    if request.param != "made_up":
        return request.getfixturevalue(request.param)
    # Made-up versions: gaps between months, ties in time, unknown times, text that is no object.
    texts = [
        json.dumps(study("A", statusModule={"overallStatus": "OPEN", "primaryCompletionDateStruct": {"date": day}}, **more))
        for day, more in [("2024-01-31", {}), ("2024-01", {"x": None}), ("2023-11-05", {"x": 1}), ("2024-01-31", {"x": 1.0})]
    ]
    texts += ["[1]", "not json", '{"protocolSection": 5, "b": [1, 2]}', '{"b": [2, 1], "protocolSection": {}}', "{}"]
    rows = [
        {"id": n, "nct_id": "AB"[n % 5 == 4], "source": "s", "raw_json": text, "content_hash": str(n),
         "ingested_at": None if n == 2 else T0 + dt.timedelta(days=70 * (n // 2))}
        for n, text in enumerate(texts)
    ]
    return write_tables({"raw_studies": rows})


def histories(tables_dir):
    keys = defaultdict(list)
    for r in table(tables_dir, "raw_studies"):
        try:
            r["document"] = json.loads(r["raw_json"])
        except ValueError:
            r["document"] = None
        keys[r["nct_id"]].append(r)
    return {key: newest_first(rows)[::-1] for key, rows in keys.items()}


def test_completion_delays(spark, tables_dir):
    want = []
    for key, rows in histories(tables_dir).items():
        days = []
        for r in rows:
            text = field(r["document"], "statusModule", "primaryCompletionDateStruct", "date")
            if re.fullmatch(r"[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}", str(text)):
                try:
                    days.append(dt.date(*map(int, re.split("[-/]", text))))
                except ValueError:
                    pass
        if days:
            a, b = days[0], days[-1]
            changes = sum(x != y for x, y in zip(days, days[1:]))
            want.append((key, a.isoformat(), b.isoformat(), (b.year - a.year) * 12 + b.month - a.month, changes))
    assert want
    assert_same_rows(rows_of_spark(store.completion_delays(spark, tables_dir)), want)


def test_status_by_month(spark, tables_dir):
    keys = histories(tables_dir)
    times = [r["ingested_at"] for rows in keys.values() for r in rows if r["ingested_at"]]
    month, want = min(times).date().replace(day=1), []
    while month <= max(times).date():
        following = (month + dt.timedelta(days=32)).replace(day=1)
        counts = Counter()
        for rows in keys.values():
            known = [r for r in rows if r["ingested_at"] and r["ingested_at"].date() < following]
            if known:
                counts[field(known[-1]["document"], "statusModule", "overallStatus")] += 1
        want += [(month.isoformat(), status, n) for status, n in counts.items()]
        month = following
    assert_same_rows(rows_of_spark(store.status_by_month(spark, tables_dir)), want)


def test_section_changes(spark, tables_dir):
    def sections(document):
        inner = document.get("protocolSection")
        if not isinstance(inner, dict):
            return {k: canonical(v) for k, v in document.items()}
        out = {k: canonical(v) for k, v in document.items() if k != "protocolSection"}
        return out | {f"protocolSection.{k}": canonical(v) for k, v in inner.items()}

    want = []
    for key, rows in histories(tables_dir).items():
        rows = [r for r in rows if isinstance(r["document"], dict)]
        for old, new in zip(rows, rows[1:]):
            a, b = sections(old["document"]), sections(new["document"])
            for name in a.keys() | b.keys():
                if a.get(name) != b.get(name):
                    change = "added" if name not in a else "removed" if name not in b else "changed"
                    want.append((new["id"], key, new["ingested_at"] and new["ingested_at"].isoformat(), name, change))
    assert want
    assert_same_rows(rows_of_spark(store.section_changes(spark, tables_dir)), want)
