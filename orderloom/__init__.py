"""Retail order loading and reporting on Apache Spark."""

__version__ = "0.2.0"
