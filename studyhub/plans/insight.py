"""Jobs that answer questions across studies: search, nearby competition, treatments, and spellings of names."""

from studyhub.operators import analytics, names, search, sites
from studyhub.operators.versions import latest_study
from studyhub.plans import gold
from studyhub.plans.common import raw
from studyhub.session import fresh_dir
from studyhub.sources import filesystem


def competing_sites(spark, tables_dir, radius_km=50):
    """Per site of a recruiting study: other recruiting studies within `radius_km`, and those with the same condition."""
    found = filesystem.materialize(sites.recruiting_sites(latest_study(raw(spark, tables_dir))), fresh_dir(spark, "sites"))
    return sites.competing_sites(found, radius_km)


def name_spellings(spark, tables_dir):
    """Every spelling of a condition, intervention, sponsor, facility or country, with the preferred one."""
    used = filesystem.materialize(names.names_used(latest_study(raw(spark, tables_dir))), fresh_dir(spark, "names"))
    return names.name_spellings(used)


def treatment_landscape(spark, tables_dir):
    """Per condition and intervention: studies that test it, those recruiting, and the highest phase reached."""
    return analytics.treatment_landscape(latest_study(raw(spark, tables_dir)))


def build_word_index(spark, tables_dir, index_root):
    """Publishes the word index of the newest version of every study under `index_root`."""
    texts = search.study_texts(latest_study(raw(spark, tables_dir)))
    counts = filesystem.materialize(search.word_counts(texts), fresh_dir(spark, "word-counts"))
    filesystem.publish(search.word_index(counts), index_root)


def study_search(spark, tables_dir, searches=None, k=10, index_root=None):
    """The `k` best studies for each search, from the index at `index_root`, which is built first if there is none.

    Without `searches`, the most studied conditions are looked up.
    """
    root = index_root or fresh_dir(spark, "word-index")
    if not filesystem.committed_versions(spark, root):
        build_word_index(spark, tables_dir, root)
    if searches is None:
        searches = [row["condition_name"] for row in gold.top_conditions(spark, tables_dir).collect() if row["condition_name"] is not None]
    texts = spark.createDataFrame([(text,) for text in searches], "search string")
    return search.search(filesystem.read_published(spark, root), texts, k)
