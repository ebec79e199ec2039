"""qsoline: Spark batch and streaming jobs for a radio-contact and log-ingest workload.

The library is plain DataFrame-to-DataFrame functions built from Spark's own
expressions.  ``functions`` holds column expressions, ``operators`` the table
transformations, ``sources`` the readers, ``plans`` the runnable jobs over a
folder of tables, and ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
