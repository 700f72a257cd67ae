"""Readers and writers: Parquet tables, headed text files, the landing feed."""
