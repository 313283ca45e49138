"""Readers and writers: the table lake, files (Avro, CSV, Parquet, text), topics and search indexes."""
