"""Spark pipeline for telecom churn prediction, from customer event ingestion to the dashboard table."""

__version__ = "0.1.0"
