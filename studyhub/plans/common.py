"""Shared loaders for the jobs: the store of a table folder, to scan or to append to elsewhere."""

from studyhub.sources.raw_store import RawStore
from studyhub.sources.tables import read_table, table_path


def raw(spark, tables_dir):
    """The raw study store of a table folder, read with its fixed schema."""
    return read_table(spark, tables_dir, "raw_studies")


def readonly_store(tables_dir, append_path):
    """A store over the folder's raw_studies whose appends go to `append_path`."""
    return RawStore(append_path, [table_path(tables_dir, "raw_studies")])
