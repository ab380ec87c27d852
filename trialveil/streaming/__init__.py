"""Structured Streaming jobs that ingest Parquet files from landing directories."""
