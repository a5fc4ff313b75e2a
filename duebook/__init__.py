"""Cleaning, warehousing and risk analytics for installment lending, on Apache Spark."""

__version__ = "0.1.0"
