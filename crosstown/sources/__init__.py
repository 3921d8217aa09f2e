"""Readers and writers for XML, CSV, GeoJSON, Parquet, append-only tables and models."""
