"""Deterministic stratified sampling of gaps that auditors can reproduce by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.equality import null_safe_join
from gapsight.operators.ranking import top_per_group
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import ORDER_KEY, compute_item_stats, filter_partner_rows
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts

SAMPLES_PER_PROVIDER = 20

_STRATUM_KEYS = ("provider_code",)


def draw_audit_sample(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    sample_size: int = SAMPLES_PER_PROVIDER,
) -> DataFrame:
    """Select each provider's ``sample_size`` gap order numbers with the lowest SHA-256 digests.

    ``sample_weight`` is the number of the provider's gap order numbers each sampled row represents.
    """
    partner_rows = filter_partner_rows(service_orders, keyword).filter(
        F.col("order_no").isNotNull()
    )
    partner_rows = partner_rows.select(*ORDER_KEY, *_STRATUM_KEYS)
    classified = with_verdict(
        partner_rows, product_contracts, compute_item_stats(partner_rows)
    )
    population = (
        classified.filter("is_gap").select(*_STRATUM_KEYS, "order_no").distinct()
    )

    digest = F.sha2(F.col("order_no").cast("string"), 256)
    sample = top_per_group(population, _STRATUM_KEYS, [digest], sample_size, "draw_no")
    stratum_sizes = population.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return null_safe_join(sample, stratum_sizes, _STRATUM_KEYS).withColumn(
        "sample_weight", weight
    )


def gap_audit_sample(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return a reproducible, weighted sample of uncovered orders, stratified by provider."""
    return draw_audit_sample(*load_orders_and_contracts(spark, data_dir), keyword)


AUDIT_SAMPLE_SQL = f"""
SELECT provider_code, order_no,
       row_number() OVER (stratum ORDER BY sha256(order_no::VARCHAR))::INT AS draw_no,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS sample_weight
FROM (
    SELECT DISTINCT provider_code, order_no FROM {terms.JUDGED_RECORDS}
    WHERE is_gap AND order_no IS NOT NULL
)
WINDOW stratum AS (PARTITION BY provider_code)
QUALIFY draw_no <= 20
"""
