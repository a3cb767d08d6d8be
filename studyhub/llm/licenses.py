"""Recognise licences by the digest of their canonical text.

Copies of one licence differ in case, punctuation, line breaks, copyright lines
and a few spellings. With those brought to one form, equal licences have equal
digests, and a hash join against the digests of known texts names them. Whole
documents are looked up as licences and single lines as licence notices; a text
that merely resembles a licence stays unnamed.
"""

from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.license_texts import LICENSE_NOTICES, notice_names, whole_texts

_COPYRIGHT_LINE = r"(?im)^[^A-Za-z0-9\n]*(?:copyright(?:\s*(?:\(c\)|©|[0-9]{4})|\s+(?:by|holder:))|\(c\)\s*[0-9]{4}|©).*$|^[^A-Za-z0-9\n]*all rights reserved[^A-Za-z0-9\n]*$"
# Spellings that count as the same word: the first becomes the second.
SPELLINGS = [
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("acknowledgement", "acknowledgment"),
    ("noncommercial", "non commercial"),
    ("v", "version"),
]

# What notices say before and after the name of the licence, in canonical form.
_THINGS = (
    "article|book|code|content|contents|data|database|dataset|document|documentation|file|files|font|image|images|library|material|model|module|"
    "package|page|photo|post|product|program|project|repository|script|site|software|text|tool|website|work"
)
_LEAD = (
    rf"^(?:(?:(?:this|these|the|our|all) )?(?:[\p{{L}}]+ )?(?:{_THINGS}) (?:is|are) )?(?:free software )?(?:made )?"
    r"(?:licensed|released|distributed|published|available|provided|offered|shared|covered)(?: under| by| according to)(?: the)?(?: terms(?: and conditions)? of)?(?: an?)? "
    r"|^spdx license identifier |^license "
)
# Only lines that can be a notice are looked up.
_NOTICE_LINE = r"(?i)licen[cs]e|(?:released|distributed|published|available|provided|offered|shared|covered)[^\p{L}\p{N}]+(?:under|according)[^\p{L}\p{N}]"
_TAIL = r" (?:the license|(?:please )?see (?:the )?(?:license|copying)(?: file)?(?: txt| md)?(?: for (?:more )?(?:details|information))?)$"


def canonical_text(text):
    """Lower-case words with single spaces, without copyright lines and in one spelling."""
    has_notice = F.lower(text).rlike(r"copyright|\(c\)|©|all rights reserved")
    text = F.when(has_notice, F.regexp_replace(text, _COPYRIGHT_LINE, "")).otherwise(text)
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def _digest(text):
    return F.sha2(canonical_text(text), 256)


def _notice_digest(line):
    """Digest of a notice line that is the same for every usual wording around the licence's name.

    "This work is released under the terms of the MIT License" and "Licensed
    under MIT" both come down to "under mit". A "+" behind a version means
    "or later".
    """
    key = canonical_text(F.regexp_replace(line, r"(?<=[0-9])\+", " or later"))
    key = F.regexp_replace(key, _LEAD, "under ")
    named = F.regexp_replace(key, _TAIL, "")
    named = F.regexp_replace(named, r" (?:the|license|version)(?= |$)", "")
    named = F.regexp_replace(named, r" v(?=[0-9])", " ")
    named = F.regexp_replace(named, r"(?<= [0-9]) 0(?= |$)", "")
    return F.sha2(F.when(key.startswith("under "), named).otherwise(key), 256)


def find_licenses(docs, licenses=None, notices=None, id_col="doc_id", text_col="text"):
    """Name the licence that a text is and the licences that its lines refer to.

    `licenses` and `notices` are lists of (name, text) and default to the known
    ones. Returns one row per row of `docs`: `doc_id`, `digest` of the whole
    canonical text, `license` (null if the digest is unknown) and `notices`,
    the sorted names of its notice lines. Null texts are read as empty, which
    is no licence; repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    notices = notices or LICENSE_NOTICES + [(n, f"Licensed under {name}") for n, name in notice_names()]
    known = [(n, t, True) for n, t in licenses or whole_texts()] + [(n, t, False) for n, t in notices]
    known = spark.createDataFrame(known, "name string, text string, whole boolean")
    digest = F.when(F.col("whole"), _digest(F.col("text"))).otherwise(_notice_digest(F.col("text")))
    known = stored(known.select(digest.alias("digest"), "name", "whole").distinct(), "known-licenses")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"))
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(_NOTICE_LINE))
    digests = stored(
        texts.select("doc_id", _digest(F.col("text")).alias("digest"), F.array_distinct(F.transform(lines, _notice_digest)).alias("lines")),
        "license-digests",
    )
    whole = known.where("whole").groupBy("digest").agg(F.min("name").alias("license"))
    told = digests.where(F.size("lines") > 0).select("lines", F.explode("lines").alias("digest")).distinct()
    told = told.join(known.where("not whole"), "digest").groupBy("lines").agg(F.array_sort(F.collect_set("name")).alias("notices"))
    named = digests.join(whole, "digest", "left").join(told, "lines", "left")
    return named.select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark, tables_dir):
    """Licences and licence notices of all documents."""
    return find_licenses(read_corpus_table(spark, tables_dir, "documents"))
