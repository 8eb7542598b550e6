"""Lap timing warehouse and race analytics on Apache Spark."""

__version__ = "0.1.0"
