"""Readers and writers: CSV, Parquet, workbooks, catalog tables and relational databases."""
