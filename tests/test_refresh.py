"""The scheduled ingest on a lasting store, against a plain day-by-day simulation of its rules."""

import datetime as dt
import json

import pytest

from studyhub.plans import refresh
from studyhub.sources import filesystem
from studyhub.sources.raw_store import RawStore
from tests.builders import T0, fingerprint_of, study, write_tables
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_contracts import field, table


def page(run, number, day, studies, token="next", retry=False, page_id=None, body=None):
    text = json.dumps({"studies": studies, "nextPageToken": token}) if body is None else body
    return retry, {
        "page_id": page_id or run * 100 + number, "run_id": run, "page_no": number, "file_name": "f", "body": text,
        "fetched_at": T0, "landed_at": T0 + dt.timedelta(days=day, hours=23),
    }


@pytest.fixture(scope="module")
def made_up():
    """Made-up runs: late, broken, empty and repeated pages, both caps, and a run without pages."""
    a, b, c, d, e = (study(key) for key in "ABCDE")
    files = [
        page(1, 1, 0, [a, b]), page(1, 2, 1, None, body="{broken"), page(1, 3, 0, [c], None),
        page(1, 2, 3, [c, d, study()], retry=True, page_id=101), page(1, 2, 5, [e], page_id=90),
        page(2, 1, 2, [a, e, c]), page(2, 2, 2, [d, study("F")]), page(2, 3, 2, [study("G")]),
        page(3, 1, 1, [study("H")]), page(3, 2, 1, [study("I")]),
        page(4, 1, 4, []), page(5, 1, 0, [study("J")]), page(5, 2, 1, [], None), page(6, 1, 0, None, body="[1]"),
        page(9, 1, 0, [study("K")]), page(8, 0, 0, [study("L")]),
    ]
    caps = {1: (None, None), 2: (4, None), 3: (None, 1), 4: (None, None), 5: (None, None), 6: (None, None), 7: (None, 0), 8: (3, 3)}
    runs = [
        {"run_id": r, "source": f"s{r}", "started_at": T0, "page_size": 3, "max_studies": m, "max_pages": p}
        for r, (m, p) in caps.items()
    ]
    stored = {"id": 7, "nct_id": "B", "source": "old", "raw_json": json.dumps(b), "content_hash": fingerprint_of(b), "ingested_at": T0}
    return write_tables({
        "ingest_runs": runs, "raw_studies": [stored],
        "landed_pages": [row for retry, row in files if not retry], "page_retries": [row for retry, row in files if retry],
    })


@pytest.fixture(params=["sf001", "odd", "made_up"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def load(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def simulate(tables_dir):
    """Taken pages and the progress of each run, one refresh per landing day."""
    files = [
        {**p, "retry": retry, "value": load(p["body"])}
        for retry, name in enumerate(("landed_pages", "page_retries")) for p in table(tables_dir, name)
    ]
    stored = {r["content_hash"] for r in table(tables_dir, "raw_studies")}
    runs = sorted(table(tables_dir, "ingest_runs"), key=lambda r: (r["started_at"], r["run_id"]))
    state, taken = {r["run_id"]: [0, 0, None] for r in runs}, []

    def stop(run):
        pages, studies, token = state[run["run_id"]]
        if pages and not token:
            return "last_page"
        if run["max_pages"] is not None and pages >= run["max_pages"]:
            return "page_cap"
        return "study_cap" if run["max_studies"] is not None and studies >= run["max_studies"] else None

    for day in sorted({f["landed_at"].date() for f in files}):
        for run in runs:
            while not stop(run):
                own = state[run["run_id"]]
                usable = [
                    f for f in files
                    if (f["run_id"], f["page_no"]) == (run["run_id"], own[0] + 1) and f["landed_at"].date() <= day
                    and f["value"] and isinstance(f["value"].get("studies"), list) and f["value"]["studies"]
                ]
                if not usable:
                    break
                file = min(usable, key=lambda f: (f["retry"], f["page_id"]))
                room = None if run["max_studies"] is None else run["max_studies"] - own[1]
                documents, inserted = file["value"]["studies"][:room], 0
                for document in documents:
                    digest = fingerprint_of(document)
                    if field(document, "identificationModule", "nctId") is not None and digest not in stored:
                        stored.add(digest)
                        inserted += 1
                own[:] = own[0] + 1, own[1] + len(documents), file["value"].get("nextPageToken")
                taken.append((run["run_id"], own[0], file["page_id"], day.isoformat(), len(documents), inserted))
    progress = []
    for run in runs:
        pages, studies, token = state[run["run_id"]]
        following = [f["value"] for f in files if (f["run_id"], f["page_no"]) == (run["run_id"], pages + 1)]
        readable = [v for v in following if v is not None]
        why = stop(run) or (
            "missing_page" if not following else "unreadable_page" if not readable
            else "no_more_studies" if any(not v.get("nextPageToken") for v in readable) else "empty_page"
        )
        finished = why not in ("missing_page", "unreadable_page", "empty_page")
        progress.append((run["run_id"], pages, studies, why, finished, *((None, None) if finished else (pages + 1, token))))
    return taken, progress


def test_one_catch_up_equals_daily_refreshes(spark, tables_dir):
    taken, progress = simulate(tables_dir)
    assert_same_rows(rows_of_spark(refresh.daily_ingest(spark, tables_dir)), taken)
    assert_same_rows(rows_of_spark(refresh.run_progress(spark, tables_dir)), progress)


class Stopped(Exception):
    pass


def test_daily_refreshes_survive_stops(spark, made_up, tmp_path, monkeypatch):
    """One refresh a day; some stop before or after their append, and the next one completes them."""
    taken, _ = simulate(made_up)
    store = RawStore(f"{tmp_path}/store", [f"{made_up}/raw_studies.parquet"])
    runs, files = refresh._inputs(spark, made_up)
    append = RawStore.append

    def stop_before(self, rows):
        raise Stopped

    def stop_after(self, rows):
        append(self, rows)
        raise Stopped

    for day, stop in enumerate((stop_after, None, stop_before, stop_after, None, None)):
        monkeypatch.setattr(RawStore, "append", stop or append)
        try:
            refresh.refresh(spark, runs, files, store, (T0 + dt.timedelta(days=day)).date())
        except Stopped:
            assert stop
    want = sum(t[-1] for t in taken)
    for _ in range(2):
        assert_same_rows(rows_of_spark(refresh.daily_ingest(spark, made_up, store)), taken)
        rows = store.scan(spark).collect()
        assert len({r.content_hash for r in rows}) == len({r.id for r in rows}) == len(rows) == want + 1
    errors = filesystem.read_published(spark, f"{store.append_path}-refreshes/{(T0 + dt.timedelta(days=1)).date()}/errors")
    assert sorted((r.run_id, r.page_no) for r in errors.collect()) == [(1, 2), (6, 1)]
