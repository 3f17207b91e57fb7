"""Conformance, enrichment and reporting of instalment-loan extracts on Apache Spark."""

__version__ = "0.1.0"
