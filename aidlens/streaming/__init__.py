"""Structured Streaming jobs.

Rows and their duplicates may arrive days late and must still be counted exactly once, so no watermark can bound the
state. The jobs therefore keep their state in their output tables, partitioned by day or year, and each micro-batch
reads only the partitions it affects. A job processes the available data and returns its result; rerun it with
the same output directory to ingest new files, or pass `follow=True` to keep it running.
"""
