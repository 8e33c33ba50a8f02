"""Readers and writers for Parquet tables, Avro captures, JSON payloads and stored results."""
