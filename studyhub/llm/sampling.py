"""Bounded training samples and fixed held-out splits."""

from pyspark.sql import functions as F

from studyhub.llm.common import stored

BROADCAST_CLASSES = 100_000


def in_split(id_col, parts, part):
    """True for ids whose CRC-32 (of the id written as text) leaves remainder `part`; null ids give false."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))


def sampled_texts(docs, labels, total, characters, per_class=None, id_col="doc_id", text_col="text"):
    """Whole texts of about `total` labelled ids at most, with about `characters` characters at most.

    `labels` holds an id and a class, in this order. With `per_class`, each
    class gives about that many at most, and the same share of the characters;
    else all classes are sampled alike. An id is chosen when its hash lies
    below a threshold that follows from the number of ids, so no class is ever
    gathered in one task and a retried task sees the same texts.

    Returns `class`, `text` and `weight`, the number of labelled ids that a
    chosen one stands for. Ids that several rows share count once, with their
    smallest text; null ids, classes and texts are left out.
    """
    id_name, class_name = (F.col(f"`{c}`") for c in labels.columns)
    known = labels.select(id_name.alias("id"), class_name.alias("class")).dropna()
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sizes = stored(known.groupBy("class").agg(F.approx_count_distinct("id").alias("n")), "class-sizes")
    classes, ids = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = min(per_class, total / max(1, classes)) / F.col("n") if per_class else F.lit(total / max(1, ids))
    shares = sizes.select("class", F.least(F.lit(1.0), wanted).alias("share"))
    if classes <= BROADCAST_CLASSES:
        shares = F.broadcast(shares)
    # Few by the two limits, so they go to every task.
    chosen = known.join(shares, "class").where(place < F.col("share")).distinct()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna()
    picked = texts.join(F.broadcast(chosen), "id").groupBy("id", "class", "share").agg(F.min("text").alias("text"))
    sample = stored(picked, "sampled-texts")

    group = ["class"] if per_class else []
    limit = characters / max(1, classes) if per_class else characters
    lengths = sample.groupBy(*group).agg(F.least(F.lit(1.0), limit / F.greatest(F.sum(F.length("text")), F.lit(1))).alias("fits"))
    # The sample is small, and so is the number of its classes.
    fitting = sample.join(F.broadcast(lengths), group) if group else sample.withColumn("fits", F.lit(lengths.first()[0]))
    share = F.col("share") * F.coalesce("fits", F.lit(1.0))
    return fitting.where(place < share).select("class", "text", (1 / share).alias("weight"))
