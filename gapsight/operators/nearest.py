"""A bidirectional as-of join that finds the nearest intervals before and after a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_not_null
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import salted_join


def with_nearest_intervals(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add the last interval to end before ``date_col`` and the first to start after it.

    They are added as the nullable structs ``previous`` and ``next``, with the fields ``day`` (the
    end or start date) and ``value``. ``value_col`` must not be null; ties go to the lowest value.
    ``facts`` is read several times.

    Facts and interval bounds are unioned into one timeline per key with a single row per day, so
    facts are never joined directly to intervals and hot keys stay small.
    """
    bounds = F.array(
        F.struct(F.col(FIRST_DAY).alias(date_col), F.lit(True).alias("_starts")),
        F.struct(F.col(LAST_DAY).alias(date_col), F.lit(False).alias("_starts")),
    )
    is_start = F.col("_starts")
    timeline = (
        intervals.select(*keys, value_col, F.inline(bounds))
        .unionByName(facts.select(*keys, date_col), allowMissingColumns=True)
        .filter(all_not_null(*keys, date_col))
        .groupBy(*keys, date_col)
        .agg(
            F.min(F.when(is_start, F.col(value_col))).alias("_starting"),
            F.min(F.when(~is_start, F.col(value_col))).alias("_ending"),
            F.bool_or(is_start.isNull()).alias("_has_facts"),
        )
    )

    def find_nearest_bound(bound_col: str, order_by: Column) -> Column:
        bound = F.struct(F.col(date_col).alias("day"), F.col(bound_col).alias("value"))
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(
            F.when(F.col(bound_col).isNotNull(), bound), ignorenulls=True
        ).over(window)

    nearest = (
        timeline.withColumn("previous", find_nearest_bound("_ending", F.asc(date_col)))
        .withColumn("next", find_nearest_bound("_starting", F.desc(date_col)))
        .filter("_has_facts")
        .select(*keys, date_col, "previous", "next")
    )
    return salted_join(facts, nearest, [*keys, date_col], "left")
