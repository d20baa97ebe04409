"""Spark jobs for a library network: ingestion, maintenance, desk operations, reports and models."""

__version__ = "0.1.0"
