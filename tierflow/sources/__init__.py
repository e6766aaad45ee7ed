"""Readers and writers: declared schemas, Parquet tables, CSV and sheet exports, JDBC, sinks."""
