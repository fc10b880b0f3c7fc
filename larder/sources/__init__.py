"""Declared schemas, checked reads, committed snapshots, raw ingest and JDBC reads."""
