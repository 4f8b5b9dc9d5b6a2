"""Incremental table updates from the order change feed, without full reloads."""
