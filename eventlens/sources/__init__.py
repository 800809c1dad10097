"""Readers and writers: parquet tables, text lines, bus topics and sinks."""
