"""Ingest steps checked against plain-Python statements of the same rules."""

import json

import duckdb
import pytest

from studyhub.operators import ingest as ops
from studyhub.plans import ingest, refresh
from studyhub.session import fresh_dir
from studyhub.sources import landing
from studyhub.sources.raw_store import RawStore, open_store
from tests import builders as B
from tests.conftest import assert_same_rows


def _pages(tables_dir):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/landed_pages.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _table(tables_dir, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_read_pages_keeps_documents_whole(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = [
        (r.page_id, r.run_id, r.page_no, r.position, B.canonical(json.loads(r.study_json)))
        for r in ingest.read_pages(spark, tables_dir).collect()
    ]
    want = [(p, r, n, i, B.canonical(d)) for p, r, n, i, d in B.page_docs(_pages(tables_dir))]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_content_hash_matches_canonical_sha256(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in ingest.content_hash(spark, tables_dir).collect()]
    want = [(p, i, B.fingerprint_of(d)) for p, _, _, i, d in B.page_docs(_pages(tables_dir))]
    assert_same_rows(got, want)


def test_stored_fingerprints_are_consistent(spark, sf001):
    from studyhub.plans import store

    assert store.rehash_store(spark, sf001).count() == 0


def test_rehash_store_reports_wrong_and_unreadable_rows(spark):
    doc = B.study("NCT1")
    good = B.raw_row(1, doc)
    wrong = dict(B.raw_row(2, B.study("NCT2")), content_hash="0" * 64)
    broken = dict(B.raw_row(3, B.study("NCT3")), raw_json='{"protocolSection": ')  # made-up corrupt text
    folder = B.write_tables({"raw_studies": [good, wrong, broken]})
    from studyhub.plans import store

    got = {r.id: r.recomputed_hash for r in store.rehash_store(spark, folder).collect()}
    assert set(got) == {2, 3}
    assert got[2] == B.fingerprint_of(B.study("NCT2")) and got[3] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_new_content_anti_join(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    stored = {r["content_hash"] for r in _table(tables_dir, "raw_studies")}
    want = []
    for p, _, _, i, d in B.page_docs(_pages(tables_dir)):
        key = B.doc_key(d)
        h = B.fingerprint_of(d)
        if key is not None and h not in stored:
            want.append((p, i, key, h))
    got = [tuple(r) for r in ingest.new_content_anti_join(spark, tables_dir).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedup_append_first_arrival_wins(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    pages = _pages(tables_dir)
    runs = {r["run_id"]: r["source"] for r in _table(tables_dir, "ingest_runs")}
    landed = {p["page_id"]: p["landed_at"] for p in pages}
    seen = {r["content_hash"] for r in _table(tables_dir, "raw_studies")}
    want = []
    for p, run, _, i, d in sorted(B.page_docs(pages), key=lambda x: (landed[x[0]], x[0], x[3])):
        key = B.doc_key(d)
        h = B.fingerprint_of(d)
        if key is None or h in seen:
            continue
        seen.add(h)
        want.append((h, key, runs.get(run), p, i))
    got = [tuple(r) for r in ingest.dedup_append(spark, tables_dir).collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_ingest_matches_stepwise_walk(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    runs, pages, raw = _table(tables_dir, "ingest_runs"), _pages(tables_dir), _table(tables_dir, "raw_studies")
    want_out, want_report = B.ingest_outcomes(runs, pages, {r["content_hash"] for r in raw})
    result, store = ingest.ingest_into_fresh_store(spark, tables_dir)
    got_out = [
        tuple(r) for r in result.outcomes.select(
            "run_id", "page_no", "position", "nct_id", "content_hash", "outcome").collect()
    ]
    assert_same_rows(got_out, want_out)
    assert_same_rows([tuple(r) for r in result.report.collect()], want_report)

    # Appended rows: ids above the old maximum, increasing in arrival order.
    max_id = max(r["id"] for r in raw)
    appended = result.appended.orderBy("id").collect()
    assert len(appended) == sum(1 for o in want_out if o[5] == "inserted")
    assert all(r.id > max_id for r in appended)
    order = {(o[0], o[1], o[2]): n for n, o in enumerate(want_out)}
    runs_by_page = {p["page_id"]: (p["run_id"], p["page_no"]) for p in pages}
    ranks = [order[(*runs_by_page[r.page_id], r.position)] for r in appended]
    assert ranks == sorted(ranks)
    assert store.scan(spark).count() == len(raw) + len(appended)

    # Running the same ingest again against the grown store adds nothing.
    again = ingest.ingest_pages(
        spark,
        ingest._runs(spark, tables_dir),
        ingest._pages(spark, tables_dir),
        store,
        fresh_dir(spark, "again"),
    )
    assert again.appended.count() == 0
    assert again.outcomes.where("outcome = 'inserted'").count() == 0
    assert store.scan(spark).count() == len(raw) + len(appended)


def _paging_case(spark, runs, pages, stored=()):
    folder = B.write_tables({"ingest_runs": runs, "landed_pages": pages, "raw_studies": list(stored)})
    result, _ = ingest.ingest_into_fresh_store(spark, folder)
    return {r.run_id: r for r in result.report.collect()}, result


def test_paging_stops_after_page_without_token(spark):
    docs = [B.study(f"NCT{i}") for i in range(5)]
    pages = [
        B.page_row(1, 1, 1, docs[0:2]),
        B.page_row(2, 1, 2, docs[2:4]),
        B.page_row(3, 1, 3, docs[4:5], token=None),
        B.page_row(4, 1, 4, [B.study("NCT99")]),  # never reached
    ]
    report, _ = _paging_case(spark, [B.run_row(1)], pages)
    assert (report[1].pages, report[1].inserted, report[1].skipped) == (3, 5, 0)


def test_page_cap(spark):
    pages = [B.page_row(i, 1, i, [B.study(f"NCT{i}")]) for i in range(1, 6)]
    report, _ = _paging_case(spark, [B.run_row(1, max_pages=2)], pages)
    assert (report[1].pages, report[1].total_processed) == (2, 2)


def test_study_cap_trims_the_last_page(spark):
    pages = [B.page_row(i, 1, i, [B.study(f"NCT{i}-{j}") for j in range(5)]) for i in range(1, 4)]
    report, _ = _paging_case(spark, [B.run_row(1, max_studies=5)], pages)
    assert (report[1].pages, report[1].total_processed) == (1, 5)
    report, _ = _paging_case(spark, [B.run_row(1, max_studies=7)], pages)
    assert (report[1].pages, report[1].total_processed) == (2, 7)


def test_first_page_unreadable_is_an_error(spark):
    pages = [B.page_row(1, 1, 1, None, body="<html>502 Bad Gateway</html>"),  # made-up gateway page
             B.page_row(2, 1, 2, [B.study("NCT1")])]
    report, _ = _paging_case(spark, [B.run_row(1)], pages)
    assert (report[1].pages, report[1].errors, report[1].total_processed) == (0, 1, 0)


def test_empty_page_stops_without_error(spark):
    pages = [B.page_row(1, 1, 1, []), B.page_row(2, 1, 2, [B.study("NCT1")])]
    report, _ = _paging_case(spark, [B.run_row(1), B.run_row(2)], pages)
    assert (report[1].pages, report[1].inserted, report[1].errors) == (0, 0, 0)
    assert (report[2].pages, report[2].total_processed) == (0, 0)


def test_skips_duplicates_and_missing_keys(spark):
    stored = [B.raw_row(1, B.study("NCT1")), B.raw_row(2, B.study("NCT2"))]
    docs = [B.study("NCT1"), B.study("NCT3"), B.study("NCT2"), B.study(None), B.study("NCT4")]
    report, result = _paging_case(spark, [B.run_row(1)], [B.page_row(1, 1, 1, docs, token=None)], stored)
    assert (report[1].inserted, report[1].skipped, report[1].total_processed) == (2, 3, 5)
    outcomes = {r.position: r.outcome for r in result.outcomes.collect()}
    assert outcomes == {0: "duplicate", 1: "inserted", 2: "duplicate", 3: "missing_key", 4: "inserted"}


def test_key_order_does_not_matter_but_array_order_does(spark):
    a = {"protocolSection": {"identificationModule": {"nctId": "NCT1"}, "x": {"b": 2, "a": 1}}}
    b = {"protocolSection": {"x": {"a": 1, "b": 2}, "identificationModule": {"nctId": "NCT1"}}}
    c = {"protocolSection": {"identificationModule": {"nctId": "NCT1"}, "x": [1, 2]}}
    d = {"protocolSection": {"identificationModule": {"nctId": "NCT1"}, "x": [2, 1]}}
    pages = [B.page_row(1, 1, 1, [a, b, c, d], token=None)]
    _, result = _paging_case(spark, [B.run_row(1)], pages)
    outcomes = [r.outcome for r in result.outcomes.orderBy("position").collect()]
    assert outcomes == ["inserted", "duplicate", "inserted", "inserted"]


def test_empty_string_key_is_a_key_and_top_level_key_is_not(spark):
    docs = [B.study(""), {"nctId": "NCT5"}, {"protocolSection": None}, {"protocolSection": "text"}]
    pages = [B.page_row(1, 1, 1, docs, token=None)]
    _, result = _paging_case(spark, [B.run_row(1)], pages)
    got = [(r.nct_id, r.outcome) for r in result.outcomes.orderBy("position").collect()]
    assert got == [("", "inserted"), (None, "missing_key"), (None, "missing_key"), (None, "missing_key")]


def test_each_run_stores_under_its_own_source(spark):
    first, second = {**B.study("NCT7"), "extra": [1.0, None, "é"]}, B.study("NCT8")
    runs = [B.run_row(1, source="feed_a"), B.run_row(2, source="feed_b")]
    pages = [B.page_row(1, 1, 1, [first], token=None), B.page_row(2, 2, 1, [second, first], token=None)]
    folder = B.write_tables({"ingest_runs": runs, "landed_pages": pages, "raw_studies": []})
    _, store = ingest.ingest_into_fresh_store(spark, folder)
    got = {r.nct_id: (r.source, json.loads(r.raw_json), r.content_hash) for r in store.scan(spark).collect()}
    assert got == {"NCT7": ("feed_a", first, B.fingerprint_of(first)), "NCT8": ("feed_b", second, B.fingerprint_of(second))}


def test_raw_scan_creates_an_empty_typed_store(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "store"))
    df = store.scan(spark)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields] == ["id", "nct_id", "source", "raw_json", "content_hash", "ingested_at"]
    assert RawStore(str(tmp_path / "store")).scan(spark).schema == df.schema


def test_partial_rerun_appends_only_missing_content(spark):
    docs = [B.study(f"NCT{i}") for i in range(4)]
    folder = B.write_tables({
        "ingest_runs": [B.run_row(1)],
        "landed_pages": [B.page_row(1, 1, 1, docs, token=None)],
        "raw_studies": [],
    })
    work = fresh_dir(spark, "partial")
    store = RawStore(f"{work}/store")
    # A first attempt that stored only part of the batch before stopping.
    store.append(spark.createDataFrame([B.raw_row(1, docs[1])]).selectExpr(
        "id", "nct_id", "source", "raw_json", "content_hash", "cast(ingested_at as timestamp_ntz) as ingested_at"))
    result = ingest.ingest_pages(
        spark, ingest._runs(spark, folder), ingest._pages(spark, folder), store, f"{work}/steps")
    assert result.appended.count() == 3
    hashes = [r.content_hash for r in store.scan(spark).collect()]
    assert sorted(hashes) == sorted(B.fingerprint_of(d) for d in docs)


def test_page_walk_has_one_row_per_run_and_page(spark, sf001):
    parsed = ops.parse_landed(ingest._pages(spark, sf001))
    summary = ops.page_summary(parsed)
    assert summary.count() == summary.select("run_id", "page_no").distinct().count()


def test_bodies_are_read_whole(spark):
    """Bodies made up for the test: text behind the first value, repeated keys, elements that are strings."""
    good = {
        1: ('{"studies":["bare","12",12,{"a":"x, \\"y\\""},null,"{\\"b\\":1}"]}', ["bare", "12", 12, {"a": 'x, "y"'}, None, '{"b":1}']),
        2: ('{"studies":5,"k":1,"k":2}', []),
        3: (' {"studies": [{"a": ["p", {"q": 1}, "r"]}, "s"]} \n', [{"a": ["p", {"q": 1}, "r"]}, "s"]),
        4: ("{}", []),
    }
    bad = ['{"studies":[{"a":1}]}{"studies":[{"b":1}]}', '{"a":1}}', '{"a":1}],[{"b":2}', '{"a":1},"w":{"b":2}', '{"a":1} x', "[1]", "", '{"a":', "null"]
    bodies = {**{i: b for i, (b, _) in good.items()}, **dict(enumerate(bad, 10))}
    rows = [(i, 1, i, "f", b) for i, b in bodies.items()]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, page_no int, file_name string, body string")
    assert sorted(r.page_id for r in landing.quarantine_pages(pages).collect()) == list(range(10, 10 + len(bad)))
    got = {i: [] for i in good}
    for r in landing.read_pages(pages).orderBy("page_id", "position").collect():
        got[r.page_id].append(json.loads(r.study_json))
    assert got == {i: elements for i, (_, elements) in good.items()}


def test_walk_starts_at_page_one(spark):
    pages = [B.page_row(i, 1, i, [B.study(f"NCT{i}")], token="t" if i < 2 else None) for i in range(3)]
    folder = B.write_tables({"ingest_runs": [B.run_row(1)], "landed_pages": pages, "raw_studies": []})
    assert sorted(r.page_no for r in ingest.bounded_ingest(spark, folder).collect()) == [1, 2]


def test_a_lasting_store_reads_finished_runs_once(spark, tmp_path):
    """Run 1 ends, run 2 reaches its cap, run 3 waits for its second page, which lands later."""
    docs = [B.study(f"NCT{i}") for i in range(6)]
    runs = [B.run_row(1), B.run_row(2, max_studies=1), B.run_row(3)]
    pages = [B.page_row(1, 1, 1, docs[:2], token=None), B.page_row(2, 2, 1, docs[2:4]), B.page_row(3, 3, 1, docs[4:5])]
    store = RawStore(str(tmp_path / "store")).create(spark)

    def ingested(pages):
        folder = B.write_tables({"ingest_runs": runs, "landed_pages": pages, "raw_studies": []})
        result, _ = ingest.ingest_into_fresh_store(spark, folder, store=store)
        return {r.run_id: (r.inserted, r.skipped) for r in result.report.collect()}

    assert ingested(pages) == {1: (2, 0), 2: (1, 0), 3: (1, 0)}
    assert ingested(pages) == {3: (0, 1)}
    assert ingested([*pages, B.page_row(4, 3, 2, docs[5:], token=None)]) == {3: (1, 1)}
    assert ingested(pages) == {}
    assert store.scan(spark).count() == 5


def test_documents_are_inserted_with_the_callers_key(spark, tmp_path):
    store = RawStore(str(tmp_path / "store")).create(spark)
    one, two = B.study("NCT1"), B.study("NCT2")
    rows = [("K1", "own", json.dumps(one)), ("K2", "own", json.dumps(one, indent=1)), (None, "own", json.dumps(two)), ("K3", "own", "{")]
    docs = spark.createDataFrame(rows, "nct_id string, source string, study_json string").coalesce(1)
    first = ingest.insert_documents(spark, docs, store, order_by=["nct_id"])
    assert [(r.nct_id, r.content_hash) for r in first.where("inserted").collect()] == [("K1", B.fingerprint_of(one))]
    assert [(r.id, r.nct_id, r.content_hash) for r in store.scan(spark).collect()] == [(1, "K1", B.fingerprint_of(one))]
    again = ingest.insert_documents(spark, docs, store, order_by=["nct_id"])
    assert again.count() == docs.count() and again.where("inserted").count() == 0
    (stored,) = store.scan(spark).collect()
    assert (stored.nct_id, stored.source, json.loads(stored.raw_json)) == ("K1", "own", one)


# Bodies made up for the test, each a page but for the fault it is named after; None marks good ones.
ODD_BODIES = {
    None: ['{"studies": [%s], "k": 1, "k": 2}', ' \n{"studies": [%s]}\t', '{"studies": [%s], "x": "\\u007b\\n"}', '{"mark": "m", "studies": [%s]}'],
    "single quotes": ["{'studies': [%s]}", "{\"studies\": [%s], 'k': 1}"],
    "raw control characters": ['{"studies": [%s], "x": "a\nb"}', '{"studies": [%s], "x": "a\tb"}'],
    "text behind the value": ['{"studies": [%s]} x', '{"studies": [%s]}]', '{"studies": [%s]}}', '{"studies": [%s]}, "x": 1', '{"studies": [%s]},{}'],
    "trailing commas": ['{"studies": [%s,]}', '{"studies": [%s],}'],
    "no JSON": ["{studies: [%s]}", '{"studies": [%s], "x": 01}', '{"studies": [%s], "x": NaN}', '{"studies": [%s]', '{"studies": [%s], "x": "\\q"}', "// %s"],
}


def test_only_strict_json_counts_as_a_page(spark):
    """Every job that judges pages agrees with Python's JSON reader."""
    cases = [(text % json.dumps(B.study(f"NCT{n}")), fault) for n, (fault, text) in enumerate((f, t) for f, ts in ODD_BODIES.items() for t in ts)]
    assert all((B.parse_page(body) is None) == (fault is not None) for body, fault in cases)
    pages = [B.page_row(n, n, 1, None, body=body) for n, (body, _) in enumerate(cases)]
    bad = {n for n, (_, fault) in enumerate(cases) if fault}
    folder = B.write_tables({
        "ingest_runs": [B.run_row(n) for n in range(len(cases))], "landed_pages": pages, "page_retries": [], "raw_studies": [],
    })
    assert {r.page_id for r in ingest.quarantine_bad_pages(spark, folder).collect()} == bad
    report = ingest.ingest_report(spark, folder).collect()
    assert {r.run_id for r in report if r.errors} == bad and all(r.inserted == 1 - r.errors for r in report)
    assert {r.run_id for r in ingest.ingest_errors_by_run(spark, folder).collect()} == bad
    assert {r.run_id for r in refresh.run_progress(spark, folder).collect() if r.stop_reason == "unreadable_page"} == bad
    assert {r.run_id for r in refresh.daily_ingest(spark, folder).collect()} == set(range(len(cases))) - bad
