"""Readers and writers for scrape files, map layers, published tables and databases."""
