"""Staging sets: flatten stored study documents into typed rows.

Each set parses `raw_json` once with a schema narrowed to the fields it needs,
so a two-column analytic never materialises multi-kilobyte summaries. The
study key comes from the document (`protocolSection.identificationModule.nctId`),
not from the store column, so it can be null. Every stored version is staged.

List elements of objects are read as JSON text and parsed one by one: a stray
scalar element (for example a bare string among interventions) then yields a
row of nulls without blanking the other elements of the same list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub import schemas
from studyhub.functions import first_element, text_to_double, text_to_rounded_int

_STUDY_LEAVES = {
    "nct_id",
    "brief_title",
    "official_title",
    "study_type",
    "overall_status",
    "start_date",
    "completion_date",
    "sponsor_name",
    "sponsor_class",
    "brief_summary",
}


def parse_fields(raw: DataFrame, fields, keep=()) -> DataFrame:
    """Columns named by `fields` (keys of schemas.STUDY_FIELDS) read from `raw_json`, plus `keep`.

    The parsed document is produced by a generator (`inline_outer` of a
    one-element array), which the optimizer cannot push filters through.
    A later filter on a parsed field (a null check, a status test, a join's
    inferred not-null) therefore runs on the parsed value instead of being
    rewritten into a second parse of the whole document below the scan.
    """
    doc = F.from_json("raw_json", schemas.document_schema(fields))
    parsed = raw.select(*keep, F.inline_outer(F.array(doc)))
    cols = []
    for name in fields:
        path = schemas.STUDY_FIELDS[name]
        node = F.col("protocolSection")
        for part in path:
            node = node.getField(part)
        cols.append(node.alias(name))
    return parsed.select(*keep, *cols)


def _elements(parsed, keep, list_col, alias, element_schema=None):
    """One row per element of `list_col` (absent, null or empty lists give none).

    With `element_schema`, elements are JSON texts and parsed before the
    explode, so that a later filter on their fields can't parse them again.

    `posexplode_outer` plus a filter on the position is used instead of
    `explode`: for an inner explode the optimizer adds a `size(list) > 0`
    filter that it pushes below the JSON parse, which would parse every
    document twice.
    """
    items = F.col(list_col)
    if element_schema is not None:
        items = F.transform(items, lambda item: F.from_json(item, element_schema))
    exploded = parsed.select(*keep, "nct_id", F.posexplode_outer(items).alias("_pos", alias))
    return exploded.where(F.col("_pos").isNotNull()).drop("_pos")


def _study_column(name):
    if name == "phase":
        return first_element(F.col("phases")).alias("phase")
    if name == "enrollment_count":
        return text_to_rounded_int(F.col("enrollment_count")).alias("enrollment_count")
    return F.col(name)


def stg_studies(raw: DataFrame, columns=None, keep=()) -> DataFrame:
    """One typed row of core fields per stored version.

    `columns` narrows the output (and the parse) to a subset of the staging
    columns; `keep` carries extra store columns such as `id` through.
    """
    columns = list(columns or schemas.STG_STUDIES_COLUMNS)
    fields = []
    for c in columns:
        if c in _STUDY_LEAVES or c == "enrollment_count":
            fields.append(c)
        elif c == "phase":
            fields.append("phases")
    store_cols = [c for c in ("source", "ingested_at") if c in columns]
    carried = list(dict.fromkeys([*keep, *store_cols]))
    return study_rows(parse_fields(raw, fields, keep=carried), columns, keep)


def study_rows(parsed: DataFrame, columns=None, keep=()) -> DataFrame:
    """stg_studies rows from already parsed fields (and carried `source`, `ingested_at`)."""
    columns = list(columns or schemas.STG_STUDIES_COLUMNS)
    out = [F.col(k) for k in keep if k not in columns]
    for c in columns:
        out.append(F.col(c) if c in ("source", "ingested_at") else _study_column(c))
    return parsed.select(*out)


ALL_STAGING_FIELDS = [
    "nct_id", "brief_title", "official_title", "study_type", "overall_status", "phases", "enrollment_count",
    "start_date", "completion_date", "sponsor_name", "sponsor_class", "brief_summary",
    "conditions", "interventions", "locations",
]


def staging_sets_from_parsed(parsed: DataFrame) -> dict:
    """The four staging sets from one parse holding `ALL_STAGING_FIELDS`, `source` and `ingested_at`."""
    return {
        "stg_studies": study_rows(parsed),
        "stg_conditions": condition_rows(parsed),
        "stg_interventions": intervention_rows(parsed),
        "stg_locations": location_rows(parsed),
    }


def stg_conditions(raw: DataFrame, keep=()) -> DataFrame:
    """One row per listed condition, text exactly as written; repeats kept."""
    return condition_rows(parse_fields(raw, ["nct_id", "conditions"], keep=keep), keep)


def condition_rows(parsed: DataFrame, keep=()) -> DataFrame:
    """stg_conditions rows from already parsed `nct_id` and `conditions` columns."""
    return _elements(parsed, keep, "conditions", "condition_name")


def stg_interventions(raw: DataFrame, keep=()) -> DataFrame:
    """One row per listed intervention with its type and name."""
    return intervention_rows(parse_fields(raw, ["nct_id", "interventions"], keep=keep), keep)


def intervention_rows(parsed: DataFrame, keep=()) -> DataFrame:
    """stg_interventions rows from already parsed `nct_id` and `interventions` columns."""
    items = _elements(parsed, keep, "interventions", "_item", schemas.INTERVENTION_ELEMENT)
    return items.select(
        *keep,
        "nct_id",
        F.col("_item.type").alias("intervention_type"),
        F.col("_item.name").alias("intervention_name"),
    )


def stg_locations(raw: DataFrame, keep=()) -> DataFrame:
    """One row per study site, with coordinates as doubles (numbers or numeric text)."""
    return location_rows(parse_fields(raw, ["nct_id", "locations"], keep=keep), keep)


def location_rows(parsed: DataFrame, keep=()) -> DataFrame:
    """stg_locations rows from already parsed `nct_id` and `locations` columns."""
    items = _elements(parsed, keep, "locations", "_loc", schemas.LOCATION_ELEMENT)
    return items.select(
        *keep,
        "nct_id",
        F.col("_loc.facility").alias("facility"),
        F.col("_loc.city").alias("city"),
        F.col("_loc.state").alias("state"),
        F.col("_loc.country").alias("country"),
        text_to_double(F.col("_loc.geoPoint.lat")).alias("latitude"),
        text_to_double(F.col("_loc.geoPoint.lon")).alias("longitude"),
    )


STAGING_BUILDERS = {
    "stg_studies": stg_studies,
    "stg_conditions": stg_conditions,
    "stg_interventions": stg_interventions,
    "stg_locations": stg_locations,
}


def staging_sets(raw: DataFrame) -> dict:
    """The four staging DataFrames over one store scan."""
    return {name: build(raw) for name, build in STAGING_BUILDERS.items()}


def register_views(spark, raw: DataFrame) -> dict:
    """(Re)defines the raw store and the four staging sets as temp views; re-running replaces them."""
    raw.createOrReplaceTempView("raw_studies")
    sets = staging_sets(raw)
    for name, df in sets.items():
        df.createOrReplaceTempView(name)
    return sets
