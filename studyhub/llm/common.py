"""Shared pieces of the corpus operators: table reading and durable intermediate results."""

from studyhub.session import fresh_dir
from studyhub.sources.filesystem import materialize
from studyhub.sources.tables import table_path


def read_corpus_table(spark, tables_dir, name):
    """`<tables_dir>/<name>.parquet` with the columns it was written with."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df, label):
    """`df` written to the shared work folder and read back, so later steps never recompute it."""
    return materialize(df, fresh_dir(df.sparkSession, label))
