"""Lotwatch: track a vehicle marketplace with Spark, from crawled pages to market reports."""

__version__ = "0.1.0"
