"""Unified advertising report tables from raw, nested, re-delivered report feeds, on Spark."""

__version__ = "0.1.0"
