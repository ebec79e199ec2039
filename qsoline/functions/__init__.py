"""Column expressions.

Each function takes and returns :class:`pyspark.sql.Column` values built from
Spark's built-in expressions, so they run inside the JVM and compose with any
other column, including user-defined ones.
"""
