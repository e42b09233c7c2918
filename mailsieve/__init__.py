"""Incremental spam classification and clustering of e-mail on Spark tables and streams."""

__version__ = "0.2.0"
