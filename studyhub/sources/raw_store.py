"""The raw study store: append-only Parquet, one row per distinct document content.

A store is a list of Parquet locations read with the fixed six-column schema:
optionally a base table (for example an imported snapshot) and the folder that
this engine appends to. Appends are partitioned by ingest date so that scans
by day prune folders; the duplicate check must still read every partition's
`content_hash`, which is a narrow column scan.

Uniqueness of content is kept by the writer (anti-join then append), which is
safe for one writer at a time. A retry after a failed append adds only the
hashes that are still missing, because every append re-reads the store first.
"""

import os

from pyspark.sql import functions as F

from studyhub import schemas
from studyhub.sources import filesystem


class RawStore:
    """Locations of a raw study store.

    `base_paths` are read but never written; `append_path` is the Parquet folder
    that new versions are appended to (created on first use).
    """

    def __init__(self, append_path, base_paths=()):
        self.append_path = append_path
        self.base_paths = list(base_paths)

    def create(self, spark):
        """Create the append folder as an empty typed table when it does not exist."""
        if not filesystem.exists(spark, self.append_path):
            (
                spark.createDataFrame([], schemas.RAW_STUDIES)
                .withColumn("ingest_date", F.to_date("ingested_at"))
                .write.partitionBy("ingest_date")
                .parquet(self.append_path)
            )
        return self

    def scan(self, spark):
        """All stored rows with exactly the six store columns and types (empty when nothing is stored yet)."""
        paths = [p for p in self.base_paths if filesystem.exists(spark, p)]
        if filesystem.exists(spark, self.append_path):
            paths.append(self.append_path)
        frames = [
            spark.read.schema(schemas.RAW_STUDIES).parquet(p).select(*schemas.RAW_COLUMNS) for p in paths
        ]
        if not frames:
            return spark.createDataFrame([], schemas.RAW_STUDIES)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, rows):
        """Append rows carrying the six store columns; one Spark job, committed atomically per file set."""
        (
            rows.select(*schemas.RAW_COLUMNS)
            .withColumn("ingest_date", F.to_date("ingested_at"))
            .write.mode("append")
            .partitionBy("ingest_date")
            .parquet(self.append_path)
        )

    @property
    def runs_path(self):
        """Folder beside the store that lists the fetch runs read to their end."""
        return f"{self.append_path.rstrip('/')}-finished-runs"

    def finished_runs(self, spark):
        """Ids of the fetch runs that were read to their end; None before the first one."""
        if filesystem.exists(spark, self.runs_path):
            return spark.read.schema("run_id long").parquet(self.runs_path)
        return None

    def record_finished(self, runs):
        """Remember the `run_id`s of `runs`; later ingests leave these runs out."""
        runs.select(F.col("run_id").cast("long")).write.mode("append").parquet(self.runs_path)


def open_store(spark, path):
    """A store living entirely in `path` (created empty when absent)."""
    return RawStore(os.fspath(path)).create(spark)
