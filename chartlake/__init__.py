"""Spark jobs that ingest FHIR bundles into clinical tables with run tracking, and analyse them."""

__version__ = "0.1.0"
