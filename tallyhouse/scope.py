"""Order status and date range filters that define the scope of an analysis."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import time_literal
from tallyhouse.model import ORDERS, PURCHASED_AT, TableSet


@dataclass(frozen=True)
class Scope:
    """A filter on order status and purchase time in [start, end). None disables a condition."""

    status: str | None = "delivered"
    start: date | None = date(2017, 1, 1)
    end: date | None = date(2018, 9, 1)

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(
                f"the period must start before it ends: {self.start} to {self.end}"
            )

    def covers(self) -> Column:
        """Return a predicate that is true for cleaned orders in scope."""
        condition = F.lit(True)
        if self.status is not None:
            condition &= F.col("order_status") == self.status
        if self.start:
            condition &= F.col(PURCHASED_AT) >= time_literal(self.start)
        if self.end:
            condition &= F.col(PURCHASED_AT) < time_literal(self.end)
        return condition

    def orders(self, tables: TableSet) -> DataFrame:
        """Return the orders in scope."""
        return tables[ORDERS].filter(self.covers())

    def calendar(self) -> tuple[date, date]:
        """Return the period's first and last day (inclusive), for building a date spine."""
        if not (self.start and self.end):
            raise ValueError("this analysis needs a period with a start and an end")
        return self.start, self.end - timedelta(days=1)

    def month_count(self) -> int:
        """Return the number of calendar months that overlap the period."""
        first_day, last_day = self.calendar()
        return (
            12 * (last_day.year - first_day.year) + last_day.month - first_day.month + 1
        )


REPORTING_PERIOD = Scope()
ALL_HISTORY = Scope(start=None, end=None)
