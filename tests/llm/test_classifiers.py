"""Language and quality classifiers: held-out accuracy, odd rows, and independence from the labels of scored rows."""

import numpy as np
from pyspark.sql import functions as F

from studyhub.llm.language import codewords, document_languages, keep_identified, language_column, learn_languages
from studyhub.llm.quality import document_quality, learn_quality, quality_column
from tests.conftest import data_root


def test_codewords_tell_all_classes_apart():
    for n in (1, 2, 3, 4, 6, 9, 40):
        code = codewords(n)
        assert len({tuple(row) for row in code.tolist()}) == n
        assert n == 1 or all(abs(column.sum()) < n for column in code.T)
    assert ((codewords(4)[:, None] != codewords(4)[None]).sum(axis=2) + 9 * np.eye(4)).min() >= 4


def test_languages_on_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 150 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_language_of_odd_rows(spark):
    rows = [(i, "the cat and the dog were there", "en") for i in range(6)] + [(i, "der Hund und die Katze waren da", "de") for i in range(6, 12)]
    rows += [(20, None, "en"), (21, "", "de"), (22, "123 !?", "en"), (23, "the dog and the cat", None), (23, "the dog and the cat", None), (None, "die Katze", "de")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, language_found string")
    model = learn_languages(docs)
    got = {r.doc_id: r.f.lang for r in docs.select("doc_id", language_column(model, F.col("text")).alias("f")).collect()}
    assert (got[0], got[6], got[20], got[21], got[22], got[23], got[None]) == ("en", "de", "und", "und", "und", "en", "de")
    kept = keep_identified(docs.withColumns({"row": F.lit("r"), "found": F.lit("f")}))
    assert kept.columns == [*docs.columns, "row", "found"] and {(r.row, r.found, r.language_found) for r in kept.collect()} == {("r", "f", "x")}
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, *range(12), 23, 23]
    unlabelled = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.f.lang for r in docs.select(language_column(unlabelled, F.col("text")).alias("f")).collect()} == {"und"}


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "die Katze", None), (3, None, None), (4, "12", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(docs).collect()} == {1, 2}
    assert {r.doc_id for r in keep_identified(docs.drop("lang")).collect()} == {1, 2}


def test_quality_on_held_out_documents(spark):
    folder = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found)
    assert sum(r.predicted == r.quality for r in found) >= 0.97 * len(found)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "good words here"), (3, "good words here"), (4, "bad!! bad!!")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (9, 1), (1, None)], "doc_id long, quality int")
    score = lambda weights: {r.doc_id: r.s for r in docs.select("doc_id", quality_column(weights, F.col("text")).alias("s")).collect()}
    learned = score(learn_quality(docs, labels, passes=20))
    assert learned[3] > learned[1] == learned[2] > learned[4]
    assert set(score(learn_quality(docs, labels.limit(0))).values()) == {0.5}
