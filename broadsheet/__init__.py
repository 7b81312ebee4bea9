"""Article-feed analytics on Spark: ingest search responses, store them safely, and build reports."""

__version__ = "0.1.0"
