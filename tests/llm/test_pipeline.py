"""The whole corpus pipeline on a small corpus: each stage's decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus_dir).checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) >= 0.8 * len(ids) and docs.count() == len(left)
        ids = left
    packed = corpus_pipeline.run(spark, corpus_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_documents_come_through_without_languages_and_with_odd_rows(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd_dir}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    written = docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").distinct().count()
    for folder in (odd_dir, str(tmp_path)):
        assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() >= 0.7 * written
