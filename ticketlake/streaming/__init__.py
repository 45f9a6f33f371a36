"""Streaming ingestion and incremental merge of ticket export lines."""
