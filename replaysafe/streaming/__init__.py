"""Structured Streaming jobs: checkpointed runs, archive ingest, table copy
and change feeds."""
