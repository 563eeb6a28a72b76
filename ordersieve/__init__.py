"""Batch and streaming order data quality and reporting on Spark."""

__version__ = "0.1.0"
