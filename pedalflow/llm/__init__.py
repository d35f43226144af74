"""Operators for preparing text corpora: filters, fingerprints, scoring, mixing and encoding."""
