"""Structured Streaming jobs that process incoming export lines and change feeds."""
