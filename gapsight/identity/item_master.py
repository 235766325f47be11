"""Build one master record per customer item by resolving conflicting values across its orders.

The record identifies the appliance when a missing contract needs to be set up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.functions.predicates import all_not_null
from gapsight.functions.text import clean_code, clean_serial
from gapsight.plans.orders import ITEM_KEY
from gapsight.schemas import schema_of
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import VersionedTable

# A synthetic field that is constant across rows, so its vote count is the item's order count.
_ORDER_COUNT_FIELD = "order"


def compute_item_masters(service_orders: DataFrame) -> DataFrame:
    """Compute each item's ``order_count`` and the most frequent value of each field.

    A value gets one vote per distinct order number. Ties are broken by the latest first-seen time,
    then by the lowest value. ``disputed_fields`` counts the fields whose selected value has at most
    half of the votes.
    """
    fields = {
        "model_no": clean_code("item_model_no"),
        "serial_no": clean_serial("item_serial_no"),
        "brand_name": clean_code("brand_name"),
        "merchandise_code": clean_code("merchandise_code"),
    }
    field_structs = (
        F.struct(F.lit(name).alias("field"), value.alias("value"))
        for name, value in (fields | {_ORDER_COUNT_FIELD: F.lit("")}).items()
    )
    first_loaded_at = F.min("loaded_at").alias("loaded_at")
    recency_key = F.lit("1970-01-01").cast(
        service_orders.schema["loaded_at"].dataType
    ) - F.col("loaded_at")
    top_values = (
        service_orders.filter(all_not_null(*ITEM_KEY))
        .select(*ITEM_KEY, "order_no", "loaded_at", F.inline(F.array(*field_structs)))
        .dropna(subset="value")
        .groupBy(*ITEM_KEY, "field", "value", "order_no")
        .agg(first_loaded_at)
        .groupBy(*ITEM_KEY, "field", "value")
        .agg(F.count("*").alias("votes"), first_loaded_at)
        .groupBy(*ITEM_KEY, "field")
        .agg(
            F.min(F.struct(-F.col("votes"), recency_key, "value"))["value"].alias(
                "value"
            ),
            F.max("votes").alias("votes"),
            (2 * F.max("votes") <= F.sum("votes")).alias("is_disputed"),
        )
    )

    def pivot_field(field_name: str, value_col: str) -> Column:
        return F.max(F.when(F.col("field") == field_name, F.col(value_col)))

    return top_values.groupBy(*ITEM_KEY).agg(
        pivot_field(_ORDER_COUNT_FIELD, "votes").alias("order_count"),
        *(pivot_field(name, "value").alias(name) for name in fields),
        F.count_if("is_disputed").cast("int").alias("disputed_fields"),
    )


def build_item_master(service_orders: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the item master table in ``table_dir`` and return its contents."""
    master_records = compute_item_masters(service_orders)
    table = VersionedTable(
        master_records.sparkSession, table_dir, schema_of(*master_records.schema)
    )
    table.replace(master_records)
    return table.read()


def item_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each item's most frequent model, serial, brand and merchandise code."""
    orders = load_table(spark, data_dir, "service_orders")
    return build_item_master(orders, new_scratch_path(spark, "item-master"))


ITEM_MASTERS_SQL = """
WITH cleaned AS (
    SELECT customer_id, order_item_suffix, order_no, loaded_at,
           upper(trim(item_model_no, ' ')) AS model_no,
           if(item_serial_no ~ '(?s).*[1-9].*', upper(trim(item_serial_no, ' ')), '') AS serial_no,
           upper(trim(brand_name, ' ')) AS brand_name,
           upper(trim(merchandise_code, ' ')) AS merchandise_code
    FROM service_orders WHERE customer_id IS NOT NULL AND order_item_suffix IS NOT NULL
),
votes AS (
    SELECT customer_id, order_item_suffix, field, value,
           count(DISTINCT [order_no]) AS votes, min(loaded_at) AS appeared
    FROM (UNPIVOT cleaned ON model_no, serial_no, brand_name, merchandise_code
          INTO NAME field VALUE value)
    WHERE value <> '' GROUP BY ALL
),
winners AS (
    SELECT customer_id, order_item_suffix, field, 2 * max(votes) <= sum(votes) AS is_disputed,
           first(value ORDER BY votes DESC, appeared DESC, value) AS value
    FROM votes GROUP BY customer_id, order_item_suffix, field
)
SELECT customer_id, order_item_suffix, order_count,
       max(value) FILTER (field = 'model_no') AS model_no,
       max(value) FILTER (field = 'serial_no') AS serial_no,
       max(value) FILTER (field = 'brand_name') AS brand_name,
       max(value) FILTER (field = 'merchandise_code') AS merchandise_code,
       (count(*) FILTER (is_disputed))::INT AS disputed_fields
FROM (SELECT customer_id, order_item_suffix, count(DISTINCT [order_no]) AS order_count
      FROM cleaned GROUP BY ALL)
LEFT JOIN winners USING (customer_id, order_item_suffix)
GROUP BY customer_id, order_item_suffix, order_count
"""
