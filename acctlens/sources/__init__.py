"""Table schemas, typed reads and ingestion jobs."""
