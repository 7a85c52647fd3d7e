"""A PySpark taxi-trip data lake: ingestion, cleansing, gold tables, warehouse loads, analytics."""

__version__ = "0.1.0"
