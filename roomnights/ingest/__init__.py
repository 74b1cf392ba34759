"""JSONL export ingestion: schema validation, strict and lenient loads, archiving and drift reports."""
