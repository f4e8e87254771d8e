"""Offer attribution, customer features, completion models and recommendations on Spark."""

__version__ = "0.1.0"
