"""Incremental processing with Structured Streaming: file ingestion with
checkpoints, running aggregates and change-table streams."""
