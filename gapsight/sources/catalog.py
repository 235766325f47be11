"""Register the tables in a data directory with the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gapsight.schemas import conform_to_schema
from gapsight.sources.tables import REPORT_TABLES, read_source, table_path
from gapsight.storage import files
from gapsight.storage.scratch import new_scratch_path


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared scratch space and return its qualified name."""
    database = f"{spark.catalog.currentCatalog()}.gapsight_{uuid.uuid4().hex}"
    location = (
        new_scratch_path(spark, "database").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return database


def register_tables(
    spark: SparkSession,
    data_dir: str,
    database: str,
    table_names: Iterable[str] = REPORT_TABLES,
) -> list[str]:
    """Register external tables in ``database`` and return their qualified names."""
    qualified_names = []
    for table_name in table_names:
        path = files.qualify_path(spark, table_path(data_dir, table_name))
        spark.catalog.createTable(
            f"{database}.{table_name}", path=path, source="parquet"
        )
        qualified_names.append(f"{database}.{table_name}")
    return qualified_names


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the service orders in a scratch database and read them by qualified name."""
    (qualified_name,) = register_tables(
        spark, data_dir, create_scratch_database(spark), ["service_orders"]
    )
    return conform_to_schema(read_source(spark, qualified_name), "service_orders")


ALL_SERVICE_ORDERS_SQL = "SELECT * FROM service_orders"
