"""A Spark travel-booking data mart: validated loads, reports, data quality, streams and models."""

__version__ = "0.1.0"
