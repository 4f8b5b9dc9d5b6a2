"""Profiling, data quality checks and audits for raw data before cleaning."""
