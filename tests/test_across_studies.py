"""Jobs across studies and over time, each against a plain-Python statement of its rules."""

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from studyhub.plans import gold, insight, store, timeline
from tests import builders as B
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_contracts import field, table


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def iso(moment):
    return moment and moment.isoformat()


def deliveries(tables_dir):
    """(key, fingerprint, page, position) of every keyed landed document."""
    pages = {p["page_id"]: p for p in table(tables_dir, "landed_pages")}
    docs = [(B.doc_key(d), B.fingerprint_of(d), pages[page], n) for page, _, _, n, d in B.page_docs(pages.values()) if B.doc_key(d) is not None]
    return docs


def added(tables_dir, docs):
    """Deliveries that a direct ingest stores, in arrival order."""
    seen, rows = {r["content_hash"] for r in table(tables_dir, "raw_studies")}, []
    for doc in sorted(docs, key=lambda d: (d[2]["landed_at"], d[2]["page_id"], d[3])):
        if doc[1] not in seen:
            seen.add(doc[1])
            rows.append(doc)
    return rows


def newest(rows):
    return max(rows, key=lambda r: (r["ingested_at"] is not None, r["ingested_at"] or dt.datetime.min, r["id"]))


def latest_documents(tables_dir):
    keys = defaultdict(list)
    for r in table(tables_dir, "raw_studies"):
        keys[r["nct_id"]].append(r)
    return {key: json.loads(newest(rows)["raw_json"]) for key, rows in keys.items()}


def items(document, *path):
    found = field(document, *path)
    return found if isinstance(found, list) else []


def test_version_at_request(spark, tables_dir):
    versions = defaultdict(list)
    for r in table(tables_dir, "raw_studies"):
        versions[r["nct_id"]].append((r["ingested_at"] or dt.datetime.min, 0, r["id"], 0, r["content_hash"], r["ingested_at"]))
    for key, digest, page, n in added(tables_dir, deliveries(tables_dir)):
        versions[key].append((page["landed_at"], 1, page["page_id"], n, digest, page["landed_at"]))
    want = []
    for r in {r["request_id"]: r for r in table(tables_dir, "history_requests")}.values():
        known = [v for v in versions[r["nct_id"]] if v[0] <= r["requested_at"]]
        last = max(known)[4:] if known else (None, None)
        want.append((r["request_id"], r["nct_id"], iso(r["requested_at"]), last[0], iso(last[1])))
    assert_same_rows(rows_of_spark(timeline.version_at_request(spark, tables_dir)), want)


def test_version_at_request_at_equal_times(spark):
    """Made-up versions and requests of the same moment, and a version without a time."""
    a, b, c, d = (B.study("K", n=i) for i in range(4))
    at = lambda n: B.T0 + dt.timedelta(hours=n)
    stored = [B.raw_row(9, a, ingested_at=at(5)), B.raw_row(8, b, ingested_at=at(5)), {**B.raw_row(3, c), "ingested_at": None}]
    requests = [(1, "K", at(5)), (2, "K", at(6)), (3, "K", at(4)), (4, "k", at(9)), (1, "K", at(5))]
    folder = B.write_tables({
        "raw_studies": stored, "ingest_runs": [B.run_row(1)], "landed_pages": [B.page_row(1, 1, 1, [d], landed_at=at(6))],
        "history_requests": [dict(zip(("request_id", "nct_id", "requested_at"), r)) for r in requests],
    })
    got = {r.request_id: r.content_hash for r in timeline.version_at_request(spark, folder).collect()}
    assert got == {1: B.fingerprint_of(a), 2: B.fingerprint_of(d), 3: B.fingerprint_of(c), 4: None}


def test_reconcile_store(spark, tables_dir):
    docs, last, stored = deliveries(tables_dir), {}, defaultdict(list)
    for key, digest, page, n in docs:
        last[key] = max(last.get(key, ()), (page["fetched_at"], page["page_id"], n, digest))
    for r in table(tables_dir, "raw_studies"):
        stored[r["nct_id"]].append(r)
    held = {key: newest(rows)["content_hash"] for key, rows in stored.items()}
    held.update({key: digest for key, digest, *_ in added(tables_dir, docs)})
    want = [(k, digest, iso(at), held.get(k), digest == held.get(k)) for k, (at, _, _, digest) in last.items()]
    got = rows_of_spark(timeline.reconcile_store(spark, tables_dir))
    assert_same_rows(got, want)


def test_store_disagrees_after_a_return_or_a_late_page(spark):
    """Made-up deliveries: A returns to a stored state, B's older page lands last, C is new, D was stored as delivered."""
    old, new = (lambda key: B.study(key, v=1)), (lambda key: B.study(key, v=2))
    at = lambda n: B.T0 + dt.timedelta(hours=n)
    pages = [(1, [new("A"), new("B"), new("D")], 1, 1), (2, [old("A"), new("C")], 2, 2), (3, [old("B"), old("D")], 0, 3)]
    pages = [{**B.page_row(n, 1, n, docs, landed_at=at(landed)), "fetched_at": at(fetched)} for n, docs, fetched, landed in pages]
    stored = [B.raw_row(1, old("A")), B.raw_row(2, old("D")), B.raw_row(3, new("D"))]
    folder = B.write_tables({"raw_studies": stored, "ingest_runs": [B.run_row(1)], "landed_pages": pages})
    got = {r.nct_id: (r.delivered_hash, r.stored_hash, r.matches) for r in timeline.reconcile_store(spark, folder).collect()}
    name = B.fingerprint_of
    assert got == {
        "A": (name(old("A")), name(new("A")), False), "B": (name(new("B")), name(old("B")), False),
        "C": (name(new("C")), name(new("C")), True), "D": (name(new("D")), name(new("D")), True),
    }


def test_feed_health(spark, tables_dir):
    sources = {r["run_id"]: r["source"] for r in table(tables_dir, "ingest_runs")}
    groups = defaultdict(list)
    for p in [*table(tables_dir, "landed_pages"), *table(tables_dir, "page_retries")]:
        page = B.parse_page(p["body"])
        studies = page.get("studies") if page else None
        groups[p["landed_at"].date(), sources.get(p["run_id"])].append(
            ((p["landed_at"] - p["fetched_at"]).total_seconds(), page is None, len(studies) if isinstance(studies, list) else 0)
        )
    want = []
    for (day, source), files in groups.items():
        delays = sorted(f[0] for f in files)
        at = lambda share: delays[-(-len(delays) * share // 100) - 1]
        want.append((day.isoformat(), source, len(files), sum(f[1] for f in files), sum(f[2] for f in files), at(50), at(95)))
    assert_same_rows(rows_of_spark(timeline.feed_health(spark, tables_dir)), want)


def distance_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def plain_competition(documents, radius_km):
    sites, conditions = defaultdict(list), {}
    for key, document in documents.items():
        if field(document, "statusModule", "overallStatus") != "RECRUITING":
            continue
        conditions[key] = {c for c in items(document, "conditionsModule", "conditions") if c is not None}
        for n, site in enumerate(items(document, "contactsLocationsModule", "locations")):
            point = (site.get("geoPoint") if isinstance(site, dict) else None) or {}
            if point.get("lat") is not None and point.get("lon") is not None:
                place = (float(point["lat"]), float(point["lon"]))
                if abs(place[0]) <= 90 and abs(place[1]) <= 180:
                    sites[key].append((n, place))
    found = []
    for key, own in sites.items():
        for n, place in own:
            near = [k for k, others in sites.items() if k != key and any(distance_km(place, p) <= radius_km for _, p in others)]
            found.append((key, n, len(near), sum(bool(conditions[k] & conditions[key]) for k in near)))
    return found


@pytest.mark.parametrize("radius_km", [50, 900])
def test_competing_sites(spark, tables_dir, radius_km):
    want = plain_competition(latest_documents(tables_dir), radius_km)
    assert_same_rows(rows_of_spark(insight.competing_sites(spark, tables_dir, radius_km)), want)
    assert sum(r[3] for r in want)


def test_sites_across_the_date_line_and_the_poles(spark):
    """Made-up sites, some with impossible or missing coordinates."""
    places = [[(0, 179.9), (0, 10)], [(0, -179.9), (0.1, 180)], [(89.9, 10)], [(89.9, -170), ("-89.95", "0")], [(-90, 77), (91, 0), (None, 5)], [(0, 181)], []]
    documents = {
        f"N{i}": B.study(
            f"N{i}", statusModule={"overallStatus": "RECRUITING"}, conditionsModule={"conditions": ["a", None, "b"][i % 3:]},
            contactsLocationsModule={"locations": [{"geoPoint": {"lat": lat, "lon": lon}} for lat, lon in own]},
        )
        for i, own in enumerate(places)
    }
    folder = B.write_tables({"raw_studies": [B.raw_row(i, d) for i, d in enumerate(documents.values())]})
    for radius_km in (0, 30, 5_000, 30_000):
        assert_same_rows(rows_of_spark(insight.competing_sites(spark, folder, radius_km)), plain_competition(documents, radius_km))


def test_name_spellings(spark, tables_dir):
    used = Counter()
    for document in latest_documents(tables_dir).values():
        names = {("condition_name", c) for c in items(document, "conditionsModule", "conditions")}
        names |= {("intervention_name", i.get("name")) for i in items(document, "armsInterventionsModule", "interventions") if isinstance(i, dict)}
        names.add(("sponsor_name", field(document, "sponsorCollaboratorsModule", "leadSponsor", "name")))
        for site in items(document, "contactsLocationsModule", "locations"):
            names |= {("facility", site.get("facility")), ("country", site.get("country"))}
        used.update(n for n in names if n[1] is not None)

    def plain(name):
        letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
        return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in letters).split())

    groups = defaultdict(list)
    for (kind, name), studies in used.items():
        if plain(name):
            groups[kind, plain(name)].append((-studies, name))
    want = [(kind, name, min(group)[1], -n) for (kind, _), group in groups.items() for n, name in group]
    assert_same_rows(rows_of_spark(insight.name_spellings(spark, tables_dir)), want)
    assert any(r[1] != r[2] for r in want)


def test_treatment_landscape(spark, tables_dir):
    order = ["EARLY_PHASE1", "PHASE1", "PHASE2", "PHASE3", "PHASE4"]
    tests = defaultdict(list)
    for document in latest_documents(tables_dir).values():
        phase = (items(document, "designModule", "phases") or [None])[0]
        names = {i.get("name") for i in items(document, "armsInterventionsModule", "interventions") if isinstance(i, dict)} - {None}
        for condition in set(items(document, "conditionsModule", "conditions")) - {None}:
            for name in names:
                tests[condition, name].append((field(document, "statusModule", "overallStatus"), phase))
    want = [
        (*pair, len(rows), sum(s == "RECRUITING" for s, _ in rows), max((p for _, p in rows if p in order), key=order.index, default=None))
        for pair, rows in tests.items()
    ]
    assert_same_rows(rows_of_spark(insight.treatment_landscape(spark, tables_dir)), want)


def plain_search(documents, searches, k):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text)]
    texts = {}
    for key, d in documents.items():
        parts = [field(d, "identificationModule", "briefTitle"), field(d, "identificationModule", "officialTitle"), field(d, "descriptionModule", "briefSummary")]
        texts[key] = Counter(split(" ".join(p for p in [*parts, *items(d, "conditionsModule", "conditions")] if p is not None)))
    mean = sum(map(Counter.total, texts.values())) / len(texts)
    holders = Counter(w for words in texts.values() for w in words)
    found = []
    for text in set(searches):
        scored = []
        for key, words in texts.items():
            hits = [w for w in set(split(text)) if w in words]
            if hits:
                part = lambda w: math.log(1 + (len(texts) - holders[w] + 0.5) / (holders[w] + 0.5)) * words[w] / (words[w] + 0.3 + 0.9 * words.total() / mean)
                scored.append((-round(sum(map(part, hits)), 6), key))
        found += [(text, n, key, -score) for n, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return found


def test_study_search(spark, tables_dir, tmp_path):
    documents = latest_documents(tables_dir)
    default = [r.condition_name for r in gold.top_conditions(spark, tables_dir).collect() if r.condition_name is not None]
    root = str(tmp_path / "index")
    assert_same_rows(rows_of_spark(insight.study_search(spark, tables_dir, index_root=root)), plain_search(documents, default, 10))
    asked = ["study STUDY of the heart", "the heart of study", "", "?!", "no-such-word-here zzz", "Typ 2", "Typ 2"]
    # The index answers on its own, wherever the documents are.
    assert_same_rows(rows_of_spark(insight.study_search(spark, "/nowhere", asked, 4, root)), plain_search(documents, asked, 4))


def test_latest_documents_agree(spark, sf001):
    assert {r.nct_id for r in store.latest_study(spark, sf001).collect()} == set(latest_documents(sf001))
