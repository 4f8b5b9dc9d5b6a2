"""Readers and writers for raw source files, CSV exports, the warehouse and relational databases."""
