"""Read the registry tables with their fixed schemas."""

import os

from studyhub import schemas


def table_path(tables_dir, name):
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark, tables_dir, name):
    """`<tables_dir>/<name>.parquet` read with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
