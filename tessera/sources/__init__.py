"""Readers, payload flattening, report sinks and ingestion."""
