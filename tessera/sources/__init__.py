"""Readers and writers: Parquet tables, delimited flight text, CSV and report sinks."""
