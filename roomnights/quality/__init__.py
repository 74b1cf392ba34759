"""Data quality: tests, audits, profiling, feed monitoring and reconciliation."""
