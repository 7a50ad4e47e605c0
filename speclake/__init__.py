"""Ingest, standardize, validate and analyse a device catalogue, and run tournaments, on Apache Spark."""

__version__ = "0.1.0"
