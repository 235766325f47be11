"""Read the input tables from Parquet or the catalog and validate their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gapsight.schemas import conform_to_schema, require_same_key_type
from gapsight.storage.scratch import materialize

REPORT_TABLES = ("service_orders", "product_contracts", "customer_contracts")


def _is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet path (contains a slash or ends in ``.parquet``) or a catalog table."""
    return spark.read.parquet(source) if _is_path(source) else spark.table(source)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path for ``table_name`` under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir`` and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )


def load_orders_and_contracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the service orders and product contracts from ``data_dir``."""
    return (
        load_table(spark, data_dir, "service_orders"),
        load_table(spark, data_dir, "product_contracts"),
    )


@dataclass
class ReportInputs:
    """The gap report's three input tables, with schemas and join key types validated on creation.

    ``loaded_at`` is optional because the report does not use it.
    """

    service_orders: DataFrame
    product_contracts: DataFrame
    customer_contracts: DataFrame

    def __post_init__(self) -> None:
        for name in REPORT_TABLES:
            setattr(
                self,
                name,
                conform_to_schema(getattr(self, name), name, optional=["loaded_at"]),
            )
        orders = self.service_orders
        require_same_key_type(
            orders, "customer_id", self.product_contracts, "customer_key"
        )
        require_same_key_type(
            orders, "order_item_suffix", self.product_contracts, "item_suffix"
        )
        require_same_key_type(
            orders, "customer_id", self.customer_contracts, "customer_key"
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.service_orders.sparkSession

    def repeatable(self, orders: DataFrame) -> DataFrame:
        """Return a version of ``orders`` that yields the same rows on every read.

        File sources are returned unchanged, because Spark lists their files only once.
        """
        return orders

    @staticmethod
    def read(
        spark: SparkSession,
        orders: str,
        product_contracts: str,
        customer_contracts: str,
    ) -> ReportInputs:
        """Read each table from a Parquet path or by its qualified name."""
        sources = (orders, product_contracts, customer_contracts)
        tables = [read_source(spark, source) for source in sources]
        return ReportInputs(*tables) if _is_path(orders) else LiveInputs(*tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> ReportInputs:
        """Read the input tables from ``data_dir``."""
        return cls.read(spark, *(table_path(data_dir, name) for name in REPORT_TABLES))


class LiveInputs(ReportInputs):
    """Inputs that may receive concurrent writes, such as database or catalog tables."""

    def repeatable(self, orders: DataFrame) -> DataFrame:
        """Materialize ``orders`` for repeatable reads. This also avoids refetching the rows."""
        return materialize(orders)
