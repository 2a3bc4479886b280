"""Workforce analytics on Spark: headcount, market pay, review trends and attrition risk."""

__version__ = "0.1.0"
