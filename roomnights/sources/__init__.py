"""Data sources and sinks: schemas, Parquet directories, JSONL exports and catalog tables."""
