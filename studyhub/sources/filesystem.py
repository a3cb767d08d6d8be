"""Small file-system helpers over the Hadoop FileSystem the session is configured with.

Used for existence checks and for publishing whole tables atomically: each
publish writes a new version folder, and readers take the newest version whose
Spark job committed (`_SUCCESS` present). A reader therefore sees either the
previous complete table or the new complete table, never a partial one, on
any storage that Spark writes to (HDFS, object stores, local disks).
"""

import time
import uuid


def _fs_and_path(spark, path):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark, path):
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark, path):
    """Child folder names of `path`; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_version_name():
    """Version folder name that sorts by creation time."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark, table_root):
    """Version folders of a published table whose write committed, oldest first."""
    out = []
    for name in list_dirs(spark, table_root):
        if name.startswith("v") and exists(spark, f"{table_root}/{name}/_SUCCESS"):
            out.append(name)
    return out


def publish(df, table_root, partition_by=()):
    """Write `df` as a new version of the table at `table_root`; returns the version path."""
    path = f"{table_root}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_published(spark, table_root, schema=None):
    """The newest committed version of a published table."""
    names = (name for name in reversed(list_dirs(spark, table_root)) if name.startswith("v"))
    newest = next((name for name in names if exists(spark, f"{table_root}/{name}/_SUCCESS")), None)
    if newest is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{table_root}/{newest}")


def materialize(df, path):
    """Write `df` to `path` (a folder this run owns) and return it read back.

    Cuts the lineage at a durable point: later steps, retries and lost
    executors re-read the written files instead of recomputing upstream work.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
