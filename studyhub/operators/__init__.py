"""DataFrame -> DataFrame operators: staging, analytics, reports, versions, ingest, quality."""
