"""Helpers for building and combining column predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND, using three-valued logic."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR, using three-valued logic."""
    return reduce(or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def is_in_date_range(start_col: str, end_col: str, date_col: str) -> Column:
    """Check whether ``date_col`` is within the inclusive bounds. A null bound is not open-ended."""
    return F.col(date_col).between(F.col(start_col), F.col(end_col))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))
