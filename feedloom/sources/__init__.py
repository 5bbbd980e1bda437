"""Readers and writers for Parquet tables, JSON landing directories and stored tables with atomic commits."""
