"""Ingest, store and analyse annual employment and wage statistics by occupation with Spark."""

__version__ = "0.1.0"
