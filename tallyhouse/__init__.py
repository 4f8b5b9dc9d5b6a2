"""Tallyhouse: marketplace analytics on Spark, from raw order files to dashboard-ready tables."""

from tallyhouse.model import TableSet
from tallyhouse.scope import ALL_HISTORY, REPORTING_PERIOD, Scope
from tallyhouse.session import build_session
from tallyhouse.tables import open_tables

__all__ = [
    "ALL_HISTORY",
    "REPORTING_PERIOD",
    "Scope",
    "TableSet",
    "build_session",
    "open_tables",
]
