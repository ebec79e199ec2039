"""Runnable jobs over a folder of Parquet tables.

Each public function takes ``(spark, root)``, where ``root`` holds the input
tables as ``<name>.parquet``, and returns the job's result as a DataFrame.
Jobs whose purpose is to produce files (exports, cleaned tables, ingests)
write them to a new folder in the session's shared folder and return what
they wrote, read back.  Where a result can be stated in SQL, a DuckDB
statement over the same tables sits beside the job as ``<NAME>_SQL``; the
tests compare the two.
"""
