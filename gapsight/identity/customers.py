"""Identify accounts that are split across multiple customer ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import PERIOD
from gapsight.operators.graph import connected_components
from gapsight.operators.skew import salted_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import APPLIANCE_KEY, with_appliance
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize


def group_customers(
    service_orders: DataFrame, customer_contracts: DataFrame, day: date
) -> DataFrame:
    """Return one row per customer linked to others through shared appliances.

    Each group is a connected component identified by its minimum customer id. ``active_members``
    counts the members with an agreement active on ``day``.
    """
    owners = with_appliance(service_orders).dropna(subset="customer_id")
    owners = materialize(owners.select(*APPLIANCE_KEY, "customer_id").distinct())

    # Link an appliance's owners to their minimum id to connect them without generating all pairs.
    shared_appliances = (
        owners.groupBy(*APPLIANCE_KEY)
        .agg(F.min("customer_id").alias("lowest_owner"), F.count("*").alias("owners"))
        .filter(F.col("owners") > 1)
    )
    edges = salted_join(owners, shared_appliances, APPLIANCE_KEY)
    components = connected_components(edges, "customer_id", "lowest_owner")
    members = components.toDF("customer_id", "group_id")

    active_customers = (
        customer_contracts.filter(
            F.lit(day).between(F.col("start_date"), F.col("expire_date"))
        )
        .select(F.col("customer_key").alias("customer_id"), F.lit(True).alias("active"))
        .distinct()
    )
    group_stats = (
        members.join(active_customers, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"), F.count("active").alias("active_members")
        )
    )
    return salted_join(members, group_stats, ["group_id"])


def linked_customer_groups(
    spark: SparkSession, data_dir: str, day: date = PERIOD.last
) -> DataFrame:
    """Return the groups of customer ids connected through shared appliances."""
    orders = load_table(spark, data_dir, "service_orders")
    return group_customers(
        orders, load_table(spark, data_dir, "customer_contracts"), day
    )


CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE owners AS (
    SELECT DISTINCT model_no, serial_no, customer_id FROM {terms.appliance_rows_sql()}
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM owners a JOIN owners b USING (model_no, serial_no) WHERE a.customer_id <> b.customer_id
),
reached AS (
    FROM links
    UNION
    SELECT reached.customer_id, links.other
    FROM reached JOIN links ON links.customer_id = reached.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (other IN (
           SELECT customer_key FROM customer_contracts
           WHERE DATE '2024-02-29' BETWEEN start_date AND expire_date
       )) AS active_members
FROM reached GROUP BY customer_id
"""
