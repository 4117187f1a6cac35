"""Last-mile delivery analytics on Apache Spark: lake, warehouse, streams, reports and models."""

__version__ = "0.1.0"
