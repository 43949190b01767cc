"""Movie rating analytics on Apache Spark: reports, stored tables, streams and models."""

__version__ = "0.1.0"
