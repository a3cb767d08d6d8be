"""Landed page files: parse page envelopes into study documents.

A page body is parsed once with a fixed envelope schema. The study documents
stay JSON text (`array<string>` keeps each element's full structure, unknown
fields included), so nothing about a document is lost before it is stored.
Bodies that are not one JSON object, whole and alone, are flagged, not dropped,
so that they can be quarantined and counted as run errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub import schemas

def _with_string_quotes(studies, body):
    """Array elements as JSON texts; elements that are strings get back the quotes that the parse took off."""
    kinds = F.transform(F.expr("try_variant_get(try_parse_json(body), '$.studies', 'array<variant>')"), F.schema_of_variant)
    as_list = lambda text: F.to_json(F.array(text))
    quoted = F.zip_with(
        studies, kinds, lambda text, kind: F.when(kind == "STRING", as_list(text).substr(F.lit(2), F.length(as_list(text)) - 2)).otherwise(text)
    )
    # Objects are told from strings by their first character, unless the page has a string that starts with a brace.
    unclear = F.exists(studies, lambda text: ~text.startswith("{")) | body.contains('"{') | body.contains('"\\u007')
    return F.when(unclear, F.coalesce(quoted, studies)).otherwise(studies)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds `parseable`, `studies` (array of JSON texts or null), `next_page_token` and `has_token` to landed pages.

    A body is parseable when it is one JSON object by the strict rules, with
    nothing behind it. The JSON reader stops after the first value, so the body
    is read as the first of two array elements: the second, which holds the
    body's hash, is only found in its place when the body is exactly one value.
    """
    mark = F.xxhash64("body").cast("string")
    listed = F.concat(F.lit("["), F.col("body"), F.lit(',{"mark":"'), mark, F.lit('"}]'))
    read = F.from_json(listed, schemas.PAGE_ENVELOPES, schemas.PAGE_PARSE_OPTIONS)
    parsed = pages.withColumn("_read", read).withColumn("_page", F.get("_read", F.lit(0)))
    whole = (F.size("_read") == 2) & F.col("_page").isNotNull() & (F.get("_read", F.lit(1))["mark"] == mark)
    parsed = parsed.withColumn("parseable", F.coalesce(whole, F.lit(False)))
    token = F.when(F.col("parseable"), F.col("_page.nextPageToken"))
    return (
        parsed.withColumn("studies", F.when(F.col("parseable"), _with_string_quotes(F.col("_page.studies"), F.col("body"))))
        .withColumn("next_page_token", token)
        .withColumn("has_token", F.coalesce(token.isNotNull() & (token != ""), F.lit(False)))
        .withColumn("n_studies", F.size("studies"))
        .withColumn("n_studies", F.when(F.col("n_studies") >= 0, F.col("n_studies")))
        .drop("_read", "_page")
    )


def page_documents(parsed_pages: DataFrame, keep_pages=False) -> DataFrame:
    """One row per study document of each parseable page: `position` (0-based) and `study_json`.

    With `keep_pages`, pages without documents keep one row with null position,
    so page-level facts survive the explode. (An outer explode filtered on the
    position is used either way: an inner explode makes the optimizer push a
    `size(studies) > 0` filter below the page parse, parsing every page twice.)
    """
    cols = [c for c in parsed_pages.columns if c not in ("studies", "body", "next_page_token")]
    out = parsed_pages.select(*cols, F.posexplode_outer("studies").alias("position", "study_json"))
    if not keep_pages:
        out = out.where(F.col("position").isNotNull())
    # A JSON null element is still a document position; keep its text form.
    return out.withColumn(
        "study_json",
        F.when(F.col("position").isNotNull(), F.coalesce("study_json", F.lit("null"))),
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """page_id, run_id, page_no, position, study_json for every document of every parseable page."""
    docs = page_documents(parse_pages(pages))
    return docs.select(
        "page_id", "run_id", "page_no", F.col("position").cast("int").alias("position"), "study_json"
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Landed files whose body is not a JSON object, with their size in characters."""
    return (
        parse_pages(pages.select("page_id", "run_id", "page_no", "file_name", "body"))
        .where(~F.col("parseable"))
        .select(
            "page_id",
            "run_id",
            "page_no",
            "file_name",
            F.char_length("body").cast("bigint").alias("body_chars"),
        )
    )
