"""Build small table folders from Python values, and plain-Python versions of the ingest rules.

The documents built here are made up for the tests; they only mimic the shape
of study-registry records.
"""

import datetime as dt
import hashlib
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)

_ARROW = {
    "raw_studies": pa.schema(
        [("id", pa.int64()), ("nct_id", pa.string()), ("source", pa.string()), ("raw_json", pa.string()),
         ("content_hash", pa.string()), ("ingested_at", pa.timestamp("us"))]
    ),
    "ingest_runs": pa.schema(
        [("run_id", pa.int64()), ("source", pa.string()), ("started_at", pa.timestamp("us")),
         ("page_size", pa.int32()), ("max_studies", pa.int32()), ("max_pages", pa.int32()),
         ("triggered_by", pa.string())]
    ),
    "landed_pages": pa.schema(
        [("page_id", pa.int64()), ("run_id", pa.int64()), ("page_no", pa.int32()), ("page_token", pa.string()),
         ("file_name", pa.string()), ("fetched_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
         ("body", pa.string())]
    ),
    "code_lists": pa.schema([("list_name", pa.string()), ("code", pa.string()), ("label", pa.string())]),
    "history_requests": pa.schema(
        [("request_id", pa.int64()), ("nct_id", pa.string()), ("requested_at", pa.timestamp("us"))]
    ),
}


_ARROW["page_retries"] = _ARROW["landed_pages"]


def canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True)


def fingerprint_of(value):
    return hashlib.sha256(canonical(value).encode("utf-8")).hexdigest()


def study(nct_id=None, **modules):
    """A minimal study document; `nct_id=None` leaves the key out."""
    ident = {} if nct_id is None else {"nctId": nct_id}
    return {"protocolSection": {"identificationModule": ident, **modules}}


def write_tables(tables, folder=None):
    """Write {table name: list of row dicts} as `<name>.parquet` files; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="studyhub-case-")
    for name, rows in tables.items():
        schema = _ARROW[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def page_row(page_id, run_id, page_no, studies, token="next", landed_at=None, body=None):
    """A landed page row; `body` overrides the JSON envelope (for broken pages)."""
    if body is None:
        env = {"studies": studies}
        if token is not None:
            env["nextPageToken"] = token
        body = json.dumps(env)
    landed = landed_at or T0 + dt.timedelta(minutes=page_id)
    return {
        "page_id": page_id, "run_id": run_id, "page_no": page_no, "page_token": None,
        "file_name": f"landing/run-{run_id}/page-{page_no:06d}-{page_id}.json",
        "fetched_at": landed, "landed_at": landed, "body": body,
    }


def run_row(run_id, source="registry_api_v2", max_studies=None, max_pages=None, started_at=None):
    return {
        "run_id": run_id, "source": source, "started_at": started_at or T0 + dt.timedelta(hours=run_id),
        "page_size": 100, "max_studies": max_studies, "max_pages": max_pages, "triggered_by": "manual",
    }


def raw_row(id_, doc, source="registry_api_v2", ingested_at=None, nct_id=None):
    key = nct_id if nct_id is not None else doc["protocolSection"]["identificationModule"].get("nctId", "")
    return {
        "id": id_, "nct_id": key, "source": source, "raw_json": json.dumps(doc),
        "content_hash": fingerprint_of(doc), "ingested_at": ingested_at or T0 + dt.timedelta(days=id_),
    }


# ---- plain-Python statements of the ingest rules, used as brute-force checks ----

def parse_page(body):
    """The page object, or None when the body is not a JSON object."""
    try:
        value = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def page_docs(pages):
    """(page_id, run_id, page_no, position, document) for every document of every parseable page."""
    out = []
    for p in pages:
        env = parse_page(p["body"])
        studies = env.get("studies") if env else None
        if isinstance(studies, list):
            for i, d in enumerate(studies):
                out.append((p["page_id"], p["run_id"], p["page_no"], i, d))
    return out


def doc_key(doc):
    ps = doc.get("protocolSection") if isinstance(doc, dict) else None
    ident = ps.get("identificationModule") if isinstance(ps, dict) else None
    key = ident.get("nctId") if isinstance(ident, dict) else None
    if key is None:
        return None
    return key if isinstance(key, str) else json.dumps(key)


def walk_run(run, pages):
    """The page walk of one run, step by step: (taken [(page_no, page_id, studies_taken)], error)."""
    by_no = {}
    for p in sorted(pages, key=lambda p: p["page_id"]):
        by_no.setdefault(p["page_no"], p)
    taken, p_count, d_count, n = [], 0, 0, 1
    while True:
        if run["max_pages"] is not None and p_count >= run["max_pages"]:
            return taken, 0
        if run["max_studies"] is not None and d_count >= run["max_studies"]:
            return taken, 0
        page = by_no.get(n)
        if page is None:
            return taken, 0
        env = parse_page(page["body"])
        if env is None:
            return taken, 1
        studies = env.get("studies")
        if not isinstance(studies, list) or not studies:
            return taken, 0
        k = len(studies)
        if run["max_studies"] is not None:
            k = min(k, run["max_studies"] - d_count)
        taken.append((n, page["page_id"], k))
        p_count += 1
        d_count += k
        token = env.get("nextPageToken")
        if token is None or token == "":
            return taken, 0
        n += 1


def ingest_outcomes(runs, pages, stored_hashes):
    """Per taken document in arrival order: (run_id, page_no, position, nct_id, hash, outcome)."""
    seen = set(stored_hashes)
    out, report = [], {}
    by_id = {p["page_id"]: p for p in pages}
    for run in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        taken, error = walk_run(run, [p for p in pages if p["run_id"] == run["run_id"]])
        ins = skip = 0
        for page_no, page_id, k in taken:
            studies = parse_page(by_id[page_id]["body"])["studies"]
            for pos in range(k):
                doc = studies[pos]
                key = doc_key(doc)
                if key is None:
                    out.append((run["run_id"], page_no, pos, None, None, "missing_key"))
                    skip += 1
                    continue
                h = fingerprint_of(doc)
                if h in seen:
                    out.append((run["run_id"], page_no, pos, key, h, "duplicate"))
                    skip += 1
                else:
                    seen.add(h)
                    out.append((run["run_id"], page_no, pos, key, h, "inserted"))
                    ins += 1
        report[run["run_id"]] = (run["run_id"], ins, skip, len(taken), error, ins + skip)
    return out, list(report.values())
