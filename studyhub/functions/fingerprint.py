"""Content fingerprint of a study document.

The fingerprint is the lower-case hex SHA-256 of the document's canonical
text: keys sorted by code point at every depth, no whitespace, ',' and ':'
separators, non-ASCII escaped as \\uXXXX, integers written plainly and other
numbers as the shortest round-tripping double (so 1.0 stays 1.0 and differs
from 1). Key order and spacing therefore never change the fingerprint; array
order does.

Spark has no built-in that writes this exact text (Variant serialisation
neither escapes non-ASCII nor keeps 1.0 apart from 1), so the canonical form
is computed by a small vectorised pandas UDF: one Arrow batch per call, no
per-row JVM round trip. Everything around it stays in Spark.
"""

import hashlib
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_INVALID = object()


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=True)


def _digest(canonical_text):
    return hashlib.sha256(canonical_text.encode("utf-8")).hexdigest()


def _read(text):
    """The value of a JSON text; _INVALID when the text is missing or not valid JSON."""
    try:
        return _INVALID if text is None else json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return _INVALID


def canonical_json(text):
    """Canonical text of a JSON document, or None when the text is not valid JSON."""
    value = _read(text)
    return None if value is _INVALID else _canonical(value)


def fingerprint(text):
    """SHA-256 hex digest of the canonical text, or None for invalid JSON."""
    canon = canonical_json(text)
    if canon is None:
        return None
    return _digest(canon)


def section_fingerprints(text):
    """Digest of each section of a document, or None when the text is not a JSON object.

    Sections are the top-level keys; the keys of a `protocolSection` object,
    written `protocolSection.key`, stand in its place.
    """
    document = _read(text)
    if not isinstance(document, dict):
        return None
    if isinstance(document.get("protocolSection"), dict):
        inner = document.pop("protocolSection")
        document.update({f"protocolSection.{key}": value for key, value in inner.items()})
    return {key.encode("utf-8", "replace").decode(): _digest(_canonical(value)) for key, value in document.items()}


@F.pandas_udf(T.StringType())
def content_hash(texts: pd.Series) -> pd.Series:
    """Vectorised fingerprint of a column of JSON texts (null for invalid JSON)."""
    return pd.Series([fingerprint(t) for t in texts], index=texts.index, dtype=object)


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def section_hashes(texts: pd.Series) -> pd.Series:
    """Vectorised section digests of a column of documents (null for anything but a JSON object)."""
    return pd.Series([section_fingerprints(t) for t in texts], index=texts.index, dtype=object)
