"""Lag, lead and running aggregates within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapsight.storage.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions grouped by ``keys`` and sorted by ``order``, where a group can span tasks.

    :meth:`sliced` splits the table into evenly sized range partitions. A function then runs within
    each partition of a group and carries over one value from the neighboring partitions. Only
    groups that cross a partition boundary have such a value, so there are fewer of these values
    than partitions and they can be broadcast.

    Keys must not be null, and ``order`` must have no ties within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` and add the partition ID. Other methods take this or a subset.

        It is materialized because the boundaries are sampled and must not change between reads.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the non-null ``value`` of the group's previous row; null in its first row."""
        last_in_partition = F.max_by(value, F.struct(*self.order))
        with_carry = self._carry(
            df, last_in_partition, lambda agg, window: F.lag(agg).over(window)
        )
        previous_value = F.coalesce(F.lag(value).over(self._within_slice()), "_carried")
        return with_carry.withColumn(output_col, previous_value).drop("_carried")

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the non-null ``value`` of the group's next row; null in its last row."""
        first_in_partition = F.min_by(value, F.struct(*self.order))
        with_carry = self._carry(
            df, first_in_partition, lambda agg, window: F.lead(agg).over(window)
        )
        next_value = F.coalesce(F.lead(value).over(self._within_slice()), "_carried")
        return with_carry.withColumn(output_col, next_value).drop("_carried")

    def with_running_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add the group's running count of rows meeting ``condition``, through the current row."""
        count = F.count_if(condition)
        with_carry = self._carry(
            df,
            count,
            lambda agg, window: F.sum(agg).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_count = count.over(running_window) + F.coalesce("_carried", F.lit(0))
        return with_carry.withColumn(output_col, running_count).drop("_carried")

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the group's running sum of the non-null ``value``, through the current row."""
        total = F.sum(value)
        with_carry = self._carry(
            df,
            total,
            lambda agg, window: F.sum(agg).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sum = total.over(running_window) + F.coalesce("_carried", F.lit(0))
        return with_carry.withColumn(output_col, running_sum).drop("_carried")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)

    def _carry(
        self,
        df: DataFrame,
        partition_agg: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_carried`` by applying ``window_fn`` to ``partition_agg`` across partitions."""
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_values = (
            df.groupBy(*self.keys, _SLICE)
            .agg(partition_agg.alias("_own"))
            .select(
                *self.keys, _SLICE, window_fn(F.col("_own"), window).alias("_carried")
            )
            .filter(F.col("_carried").isNotNull())
        )
        return df.join(F.broadcast(carry_values), [*self.keys, _SLICE], "left")
