"""Tillvoice: an Apache Spark pipeline that turns raw order lines and customer complaints into reports."""

__version__ = "0.1.0"
