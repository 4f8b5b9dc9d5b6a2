"""Materialized views maintained by streaming queries.

No view sets a watermark, because rows can arrive weeks late and must not be dropped. Each view's
final result is therefore independent of arrival order, batch size and restarts.
"""
