"""Track the orders and contracts received so far, for tables that depend on both."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.operators.interval_joins import with_match_flags
from gapsight.operators.pruning import prune_by_keys
from gapsight.plans.contracts import keyed_as_contracts, get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    ORDER_KEY,
    ORDER_KEY_FIELDS,
    get_first_arrivals,
    compute_item_stats,
)
from gapsight.schemas import PRODUCT_CONTRACTS, TIMESTAMP, schema_of
from gapsight.storage.scratch import staged
from gapsight.storage.versioned import VersionedTable

ORDER_ARRIVALS = schema_of(*ORDER_KEY_FIELDS, loaded_at=TIMESTAMP)


class ArrivalStore:
    """Stores all order keys and product contract rows received by the job in ``job_dir``.

    Either side of a match can arrive arbitrarily late, so both are retained. Both tables are
    clustered by customer, so a batch reads only the parts containing its customers. Duplicates do
    not affect match results, so it is safe to replay a batch after an interruption.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.orders = VersionedTable(
            spark,
            f"{job_dir}/orders",
            ORDER_ARRIVALS,
            clustered_by=["customer_id", "created_date"],
        )
        self.contracts = VersionedTable(
            spark,
            f"{job_dir}/contracts",
            PRODUCT_CONTRACTS,
            clustered_by=["customer_key"],
        )

    @contextmanager
    def receive(
        self, order_rows: DataFrame, contract_rows: DataFrame
    ) -> Iterator[DataFrame]:
        """Store a batch and yield the orders that need to be re-evaluated.

        These are the orders in the batch, plus any existing orders that match its contracts.
        Each has its earliest ``loaded_at`` and a ``seen_before`` flag.
        """
        affected = order_rows.select(
            *ORDER_ARRIVALS.names, F.lit(False).alias("seen_before")
        )
        with ExitStack() as stack:
            if self.orders.last_version() >= 0:
                existing = self.orders.read_matching(order_rows, ORDER_KEY)
                intervals = get_product_intervals(contract_rows)
                if contract_count := intervals.count():
                    history = self.orders.read_near(intervals)
                    pruned = prune_by_keys(history, intervals, ITEM_KEY, contract_count)
                    existing = existing.union(
                        _filter_matched_orders(
                            stack.enter_context(staged(pruned)), intervals
                        )
                    )
                affected = affected.unionByName(
                    existing.withColumn("seen_before", F.lit(True))
                )
            self.orders.commit(get_first_arrivals(order_rows))
            self.contracts.commit(contract_rows)

            orders = affected.groupBy(*ORDER_KEY).agg(
                F.min("loaded_at").alias("loaded_at"),
                F.max("seen_before").alias("seen_before"),
            )
            yield stack.enter_context(staged(orders))

    def contracts_for(self, orders: DataFrame) -> DataFrame:
        """Return the stored contracts for the customers in ``orders``; may include others."""
        return self.contracts.read_near(keyed_as_contracts(orders))


def _filter_matched_orders(orders: DataFrame, intervals: DataFrame) -> DataFrame:
    flagged = with_match_flags(
        orders,
        intervals,
        ITEM_KEY,
        compute_item_stats(orders),
        {"matched": F.lit(True)},
    )
    return flagged.filter("matched").select(*orders.columns)
