"""Word search over study documents: a stored inverted index and ranked answers (BM25).

The index has one row per word and document, with the part of the score that
doesn't depend on the search. It is sorted by word, so a search reads only the
row groups that can hold its words. Answers are the best rows of each search,
picked by tasks on their own first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhub.operators.staging import parse_fields

_WORD = r"[\p{L}\p{Nd}]+"


def words(text):
    """Longest runs of letters and digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)


def study_texts(latest: DataFrame) -> DataFrame:
    """The searchable text of each study: titles, summary and conditions; `nct_id` is the store's key."""
    parsed = parse_fields(latest, ["brief_title", "official_title", "brief_summary", "conditions"], keep=("nct_id",))
    return parsed.select("nct_id", F.concat_ws(" ", "brief_title", "official_title", "brief_summary", "conditions").alias("text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """`word`, `nct_id`, how often the document holds the word, and `length`, its number of words.

    A document without words keeps one row with a null word, so that it counts.
    """
    split = texts.select("nct_id", words(F.col("text")).alias("words"))
    every = split.select("nct_id", F.size("words").alias("length"), F.explode_outer("words").alias("word"))
    return every.groupBy("word", "nct_id", "length").agg(F.count("*").alias("found"))


def word_index(counts: DataFrame) -> DataFrame:
    """Index rows `word`, `nct_id`, `score` from stored `word_counts`; a search adds up the scores of its words."""
    size = counts.groupBy("nct_id").agg(F.first("length").alias("length")).agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    held = counts.groupBy("word").agg(F.count("*").alias("holders")).where("word is not null")
    rarity = F.log(1 + (size["n"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = F.col("found") / (F.col("found") + 0.3 + 0.9 * F.col("length") / (size["mean"] or 1.0))
    rows = counts.join(held, "word").select("word", "nct_id", (rarity * weight).alias("score"))
    return rows.repartitionByRange("word", "nct_id").sortWithinPartitions("word", "nct_id")


def search(index: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """The `k` best documents for each text of `searches`, a one-column table of a caller's list.

    Repeated texts count once, and so do a text's repeated words.
    """
    asked = searches.toDF("search").distinct().select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    terms = [row["word"] for row in asked.select("word").distinct().collect()]
    hits = index.where(F.col("word").isin(terms)).join(F.broadcast(asked), "word")
    scored = hits.groupBy("search", "nct_id").agg(F.round(F.sum("score"), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "nct_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("search", "rank", "nct_id", "score")
