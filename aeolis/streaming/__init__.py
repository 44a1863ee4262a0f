"""Incremental ingestion of landed files and continuously maintained results."""
