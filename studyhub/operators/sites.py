"""Study sites that lie near each other.

Positions are points on a unit sphere, cut into cubes as wide as the search
radius. Points within the radius then lie in the same or a touching cube, at
the poles and across the 180th meridian too, so an equi-join on cubes finds all
candidates and the exact distance decides. Sites at one position are searched
once, whatever number of studies share it.
"""

from math import pi, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhub.operators.staging import location_rows, parse_fields

EARTH_RADIUS_KM = 6371.0


def _on_sphere(latitude, longitude):
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _distance_km(a, b):
    """Great-circle distance by the haversine formula."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), F.lit(2.0)) * F.cos(lat_a) * F.cos(lat_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.pow(F.sin((lat_b - lat_a) / 2), F.lit(2.0)) + across)))


def near_positions(positions: DataFrame, radius_km: float) -> DataFrame:
    """Pairs `here`, `there` of distinct (latitude, longitude) rows at most `radius_km` apart, each with itself too."""
    chord = 2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2)
    width = max(chord * (1 + 1e-9), 1e-3)
    place = F.struct("latitude", "longitude")
    point = _on_sphere(F.col("latitude"), F.col("longitude"))
    cube = [F.floor(point[axis] / width).cast("int").alias(axis) for axis in "xyz"]
    there = positions.select(place.alias("there"), *cube)
    around = lambda axis: F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis)
    here = positions.select(place.alias("here"), *cube)
    here = here.select("here", around("x"), "y", "z").select("here", "x", around("y"), "z").select("here", "x", "y", around("z"))
    pairs = here.join(there, ["x", "y", "z"])
    return pairs.where(_distance_km(F.col("here"), F.col("there")) <= radius_km).select("here", "there")


def recruiting_sites(latest: DataFrame) -> DataFrame:
    """Sites of recruiting studies with `site_no`, their 0-based place in the document, and the study's `conditions`.

    `nct_id` is the store's key. Sites without both coordinates, or with
    impossible ones, are left out.
    """
    parsed = parse_fields(latest, ["overall_status", "conditions", "locations"], keep=("nct_id",)).where("overall_status = 'RECRUITING'")
    conditions = F.sort_array(F.array_distinct(F.array_compact(F.coalesce("conditions", F.array()))))
    listed = parsed.select("nct_id", conditions.alias("conditions"), F.posexplode_outer("locations").alias("site_no", "site"))
    sites = location_rows(listed.withColumn("locations", F.array("site")), keep=("site_no", "conditions"))
    real = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return sites.where(real).select("nct_id", "site_no", F.struct("latitude", "longitude").alias("place"), "conditions")


def competing_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Per site, how many other studies have a site within `radius_km`, and how many of those share a condition.

    Takes stored `recruiting_sites` rows. Counts are made once per position,
    and per position and set of conditions, and joined back to the sites.
    """
    near = near_positions(sites.select("place.*").distinct(), radius_km)
    studies = sites.select(F.col("place").alias("there"), F.col("nct_id").alias("rival"), F.col("conditions").alias("sought")).distinct()
    around = near.join(studies, "there").select(F.col("here").alias("place"), "rival", "sought").distinct()
    nearby = around.groupBy("place").agg(F.count_distinct("rival").alias("_nearby"))
    asked = sites.select("place", "conditions").distinct().select("*", F.explode("conditions").alias("condition"))
    offers = around.select("place", "rival", F.explode("sought").alias("condition"))
    sharing = asked.join(offers, ["place", "condition"]).groupBy("place", "conditions").agg(F.count_distinct("rival").alias("_sharing"))
    # Every study is near its own site and shares its own conditions.
    return sites.join(nearby, "place").join(sharing, ["place", "conditions"], "left").select(
        "nct_id", "site_no", (F.col("_nearby") - 1).alias("nearby_studies"), F.coalesce(F.col("_sharing") - 1, F.lit(0)).alias("competing_studies")
    )
