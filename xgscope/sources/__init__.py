"""Readers and writers: raw feeds, landed payloads, stage CSV and the Parquet warehouse."""
