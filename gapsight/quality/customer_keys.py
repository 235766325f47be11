"""Reconcile customer keys across the order system and both contract tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.sources.tables import ReportInputs


def reconcile_customers(inputs: ReportInputs) -> DataFrame:
    """Count customers and their rows, grouped by the set of tables each customer appears in."""
    sources = {
        "order": inputs.service_orders.select("customer_id"),
        "product_contract": inputs.product_contracts.select("customer_key"),
        "customer_contract": inputs.customer_contracts.select("customer_key"),
    }
    tagged_dfs = [
        df.toDF("customer").withColumn("kind", F.lit(source))
        for source, df in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .dropna(subset="customer")
        .groupBy("customer")
        .agg(
            *(
                F.count_if(F.col("kind") == source).alias(f"{source}_rows")
                for source in sources
            )
        )
        .groupBy(
            *(
                (F.col(f"{source}_rows") > 0).alias(f"has_{source}s")
                for source in sources
            )
        )
        .agg(
            F.count("*").alias("customer_count"),
            *(F.sum(f"{source}_rows").alias(f"{source}_rows") for source in sources),
        )
    )


def customer_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and their rows by which of the three input tables they appear in."""
    return reconcile_customers(ReportInputs.from_folder(spark, data_dir))


CUSTOMER_KEYS_SQL = """
WITH o AS (SELECT customer_id AS id, count(*) AS n FROM service_orders GROUP BY id),
p AS (SELECT customer_key AS id, count(*) AS n FROM product_contracts GROUP BY id),
c AS (SELECT customer_key AS id, count(*) AS n FROM customer_contracts GROUP BY id)
SELECT o.n IS NOT NULL AS has_orders, p.n IS NOT NULL AS has_product_contracts,
       c.n IS NOT NULL AS has_customer_contracts, count(*) AS customer_count,
       coalesce(sum(o.n), 0)::BIGINT AS order_rows,
       coalesce(sum(p.n), 0)::BIGINT AS product_contract_rows,
       coalesce(sum(c.n), 0)::BIGINT AS customer_contract_rows
FROM o FULL JOIN p USING (id) FULL JOIN c USING (id)
WHERE id IS NOT NULL
GROUP BY ALL
"""
