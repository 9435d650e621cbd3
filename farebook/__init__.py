"""Farebook: ingestion, validation and reporting for taxi trip records with Apache Spark."""

__version__ = "0.1.0"
