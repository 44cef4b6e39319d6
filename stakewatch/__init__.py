"""Fraud detection for a betting exchange, written as Spark jobs."""

__version__ = "0.1.0"
