"""Structured Streaming jobs: ingests, running aggregates and upserts.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
Progress and aggregation state live in the checkpoint, so a stopped job
resumes where its last committed micro-batch ended.
"""
