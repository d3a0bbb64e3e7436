"""Readers: parquet tables, raw rectangle and point text lines, WKT/WKB layers."""
