"""Readers for crawl archives, manifests, graph text files and Parquet tables."""
