"""Readers for the workload's inputs: Parquet tables, raw text files and streams."""
