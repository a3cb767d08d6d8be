"""Jobs over a folder of registry tables.

Every function here takes `(spark, tables_dir)` plus optional settings, reads
the tables it needs from `<tables_dir>/<name>.parquet` with their fixed
schemas, and returns a DataFrame. Jobs that write (ingest, publish, export)
write under the session's shared work folder (`spark.checkpoint.dir`), never
into `tables_dir`, and each run takes a fresh sub-folder of its own.
"""
