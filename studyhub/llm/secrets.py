"""Find credentials in every version of a corpus, scanning each content only once.

A ledger remembers which contents have been scanned by which version of which
rule, and what was found. Texts are addressed by their SHA-256, so copies and
unchanged versions are one blob; only pairs of blob and rule version that the
ledger lacks are scanned. Findings are then joined back to every document that
holds the blob. Changing a rule's version scans everything for that rule alone.
"""

from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table, stored
from studyhub.llm.spans import joined_spans, match_spans
from studyhub.session import fresh_dir
from studyhub.sources.filesystem import exists

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
# kind: (version, pattern, group whose length counts, fewest characters in it)
RULES = {
    "assign": (1, _ASSIGN, 1, 6),
    "access": (1, r"AKIA[A-Z0-9]++", 0, 20),
    "hex": (1, r"[0-9a-f]{24,}+", 0, 24),
    "private_key": (1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    "service_token": (1, r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}+", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
_LEDGER = "blob binary, rules array<string>, findings array<struct<start:int,end:int,rule:string>>"


def _rule_names(rules):
    return [f"{kind}@{version}" for kind, (version, *_) in rules.items()]


def _findings(text, unseen, rules):
    """What the rules named in `unseen` find in a text."""
    found = [F.array().cast("array<struct<start:int,end:int,rule:string>>")]
    for name, (_, pattern, group, fewest) in zip(_rule_names(rules), rules.values()):
        spans = F.when(F.array_contains(unseen, name), match_spans(text, pattern))
        size = lambda s: F.length(F.regexp_extract(s["hit"], f"^(?:{pattern})$", group))
        kept = F.filter(spans, lambda s: size(s) >= fewest)
        row = lambda s: F.struct(s["start"], s["end"], F.lit(name).alias("rule"))
        found.append(F.coalesce(F.transform(kept, row), found[0]))
    return F.concat(*found)


def scan_versions(versions, ledger, id_col="doc_id", text_col="text", rules=RULES):
    """Bring the ledger up to date with `versions` and return each version's findings.

    `ledger` is a folder of this job's own; it is created on first use and only
    ever appended to. Returns one row per row of `versions`: `doc_id` and
    `findings`, an array of `start`, `place` (of the rule), `kind`, `end`, in
    that order. Null texts are read as empty, repeated rows stay, other columns
    are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    ).withColumn("blob", F.unhex(F.sha2("text", 256)))
    held = stored(texts.select("doc_id", "blob"), "blobs")

    def recorded():
        if exists(spark, ledger):
            return spark.read.schema(_LEDGER).parquet(ledger)
        return spark.createDataFrame([], _LEDGER)

    names = F.array(*map(F.lit, _rule_names(rules)))
    seen = recorded().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    # One document carries each blob to the scan.
    carriers = held.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left")
    carriers = carriers.select(
        F.col("doc_id").alias("carrier"), F.col("blob").alias("unseen_blob"), F.array_except(names, F.coalesce("seen", F.array())).alias("rules")
    ).where(F.size("rules") > 0)
    same = texts["doc_id"].eqNullSafe(carriers["carrier"]) & (texts["blob"] == carriers["unseen_blob"])
    unseen = texts.join(carriers.hint("shuffle_hash"), same)
    found = unseen.select("blob", "rules", _findings(F.col("text"), F.col("rules"), rules).alias("findings"))
    found.write.mode("append").parquet(ledger)

    # Only findings of the rules' present versions count.
    place = lambda f: F.array_position(names, f["rule"]).cast("int")
    known = recorded().where(F.size("findings") > 0).groupBy("blob").agg(F.flatten(F.collect_set("findings")).alias("all"))
    current = F.filter(F.array_distinct("all"), lambda f: place(f) > 0)
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    rows = F.transform(current, lambda f: F.struct(f["start"], place(f).alias("place"), kind(f).alias("kind"), f["end"]))
    by_blob = known.select("blob", F.array_sort(rows).alias("findings"))
    nothing = F.array().cast(by_blob.schema["findings"].dataType)
    return held.join(by_blob, "blob", "left").select("doc_id", F.coalesce("findings", nothing).alias("findings"))


def document_secrets(spark, tables_dir):
    """Secrets in all documents, scanned with a new ledger."""
    found = scan_versions(read_corpus_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("findings")).alias("spans")
    )
