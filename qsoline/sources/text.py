"""Raw text input: one row per physical line.

Spark's text reader splits on LF, CRLF and CR and keeps blank lines, which is
the line reader the log and CSV jobs assume.  Files are split across tasks, so
large files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as ``(file_name, line)``."""
    return (spark.read.text(path)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("line")))
