"""Readers: lake tables, Bronze folders (Parquet or gzip CSV), raw CSV lines, crawling."""
