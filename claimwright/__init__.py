"""Ingestion, validation, curation and monitoring of medical claim files on Apache Spark."""

from claimwright.context import RunContext

__all__ = ["RunContext"]
__version__ = "0.1.0"
