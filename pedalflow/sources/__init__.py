"""Readers and writers at the edges of the jobs: Parquet tables, CSV and JSON
feeds, saved API pages, GeoJSON documents, JDBC tables and landing folders."""
