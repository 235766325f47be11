"""Helpers for report dates, date ranges and date-stamped labels."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def before(cls, day: date, num_days: int) -> DayRange:
        """Return the range of ``num_days`` days immediately before ``day``."""
        return cls(day - timedelta(days=num_days), day - timedelta(days=1))

    @classmethod
    def after(cls, day: date, num_days: int) -> DayRange:
        """Return the range of ``num_days`` days immediately after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(days=num_days))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def contains(self, date_col: str) -> Column:
        """Check whether ``date_col`` is within the range."""
        return F.col(date_col).between(self.first, self.last)

    def explode(self) -> Column:
        """Return an expression that explodes each input row into one row per day in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def calendar(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Build a DataFrame with one row per day in a column named ``date_col``."""
        return spark.range(1, numPartitions=1).select(self.explode().alias(date_col))


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def get_report_day(spark: SparkSession, as_of: date | None = None) -> date:
    """Return the report date, which is the day before ``as_of`` (default: today).

    A job calls this once, so its rows and its file name agree even if it runs past midnight.
    """
    return (as_of or today(spark)) - timedelta(days=1)


def day_count(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def format_day_label(prefix: str, date_col: Column | str, suffix: str = "") -> Column:
    """Text such as ``coverage_gaps_2024-02-29.csv``; null for a null day."""
    return F.concat(
        F.lit(f"{prefix}_"), F.date_format(date_col, DAY_FORMAT), F.lit(suffix)
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect the distinct values of ``date_col``, including null. Dates have low cardinality."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def is_in_days(date_col: str, days: Collection[date | None]) -> Column:
    """Check whether ``date_col`` is in ``days``, which may include null.

    The dates are literals in the query plan, so the filter prunes partitions and row groups.
    """
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in days if day is not None
    )
    predicate = (
        F.expr(f"`{date_col}` IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.col(date_col).isNull() if None in days else predicate
