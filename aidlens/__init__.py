"""Student-aid analytics on Spark: from raw file ingestion to a monitored, explainable benefit model."""

__version__ = "0.1.0"
