"""Corpus preparation for language-model training, one operator per module.

Operators take a DataFrame with at least ``doc_id`` and ``text`` (or the
columns that they name) and ignore every other column.  Each module ends with
a job that runs its operator over a folder of Parquet tables.
"""
