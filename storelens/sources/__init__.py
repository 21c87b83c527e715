"""Readers: parquet tables, raw log text files, count files, document collections, text objects."""
