"""Readers and writers: the catalogue, crawl drops and request log, and CSV files."""
