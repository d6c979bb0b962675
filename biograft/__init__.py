"""Enrich a curated table of people from an encyclopedia dump, index it and search it, on Spark."""

__version__ = "0.1.0"
