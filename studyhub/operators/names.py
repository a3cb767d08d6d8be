"""Names as written in study documents: their spellings and which one to prefer."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub.operators.staging import parse_fields
from studyhub.schemas import INTERVENTION_ELEMENT, LOCATION_ELEMENT


def plain_form(name):
    """Lower-cased letters and digits without accents, everything between them as one space."""

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFD", name.lower()), na_action="ignore")

    bare = F.regexp_replace(decompose(name), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))


def names_used(latest: DataFrame) -> DataFrame:
    """`field`, `name` and `studies`: how many documents of `latest` use exactly this name in this field."""
    parsed = parse_fields(latest, ["conditions", "interventions", "sponsor_name", "locations"])
    part = lambda items, schema, field: F.transform(items, lambda item: F.from_json(item, schema)[field])
    lists = {
        "condition_name": F.col("conditions"),
        "intervention_name": part("interventions", INTERVENTION_ELEMENT, "name"),
        "sponsor_name": F.array("sponsor_name"),
        "facility": part("locations", LOCATION_ELEMENT, "facility"),
        "country": part("locations", LOCATION_ELEMENT, "country"),
    }
    fields = [F.struct(F.lit(field).alias("field"), F.array_distinct(names).alias("names")) for field, names in lists.items()]
    named = parsed.select(F.inline(F.array(*fields))).select("field", F.explode_outer("names").alias("name"))
    return named.where("name is not null").groupBy("field", "name").agg(F.count("*").alias("studies"))


def name_spellings(used: DataFrame) -> DataFrame:
    """Each name with the preferred spelling: of all names of its field with one plain form, that of the most studies.

    Ties go to the first in code-point order; names without a letter or digit are left out.
    """
    plain = used.withColumn("_plain", plain_form(F.col("name"))).where("_plain <> ''")
    best = plain.groupBy("field", "_plain").agg(F.min_by("name", F.struct(-F.col("studies"), "name")).alias("preferred"))
    return plain.join(best, ["field", "_plain"]).select("field", "name", "preferred", "studies")
