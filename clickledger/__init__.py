"""Batch and streaming analytics for the event log of an online shop, built on PySpark."""

__version__ = "0.1.0"
