"""Linkloom: link-graph extraction, ranking and analysis for web crawls, on Spark."""

__version__ = "0.1.0"
