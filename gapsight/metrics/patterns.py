"""Frequent pattern mining over the order attributes of gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import all_of
from gapsight.plans import sql_terms as terms
from gapsight.plans.verdicts import gap_count_aggregates, classify_records
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize

ATTRIBUTES = (
    "origin_code",
    "plan_code",
    "merchandise_code",
    "provider_code",
    "created_unit_no",
)


def find_frequent_patterns(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    attributes: Sequence[str] = ATTRIBUTES,
    min_support_pct: int = 1,
) -> DataFrame:
    """Return one row per pattern that matches at least ``min_support_pct`` percent of all gaps.

    A pattern specifies non-null values for a subset of ``attributes`` and leaves the others null.
    Its ``lift`` is its gap rate divided by the overall gap rate.
    """
    records = classify_records(service_orders, product_contracts, keyword, *attributes)
    group_counts = materialize(
        records.groupBy(*attributes).agg(*gap_count_aggregates("record_count"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("gap_count", "record_count")]
    total_gaps, total_records = (
        total or 0 for total in group_counts.agg(*sum_exprs).first()
    )

    group_keys_not_null = all_of(
        (F.grouping(a) == 1) | F.col(a).isNotNull() for a in attributes
    )
    gap_count = F.col("gap_count")
    lift = (gap_count / F.col("record_count")) / F.try_divide(
        F.lit(total_gaps), F.lit(total_records)
    )
    return (
        group_counts.cube(*attributes)
        .agg(*sum_exprs, group_keys_not_null.alias("sets_no_null"))
        .filter(
            F.col("sets_no_null")
            & (gap_count > 0)
            & (gap_count * 100 >= total_gaps * min_support_pct)
        )
        .dropna("all", subset=list(attributes))
        .select(*attributes, "gap_count", "record_count", lift.alias("lift"))
    )


def gap_attribute_patterns(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return the frequent attribute combinations among gaps, with the gap rate lift of each."""
    return find_frequent_patterns(*load_orders_and_contracts(spark, data_dir), keyword)


PATTERNS_SQL = f"""
WITH records AS {terms.JUDGED_RECORDS}
SELECT {", ".join(ATTRIBUTES)}, count(*) FILTER (is_gap) AS gap_count, count(*) AS record_count,
       avg(is_gap::INT) / (SELECT avg(is_gap::INT) FROM records) AS lift
FROM records
GROUP BY CUBE ({", ".join(ATTRIBUTES)})
HAVING coalesce({", ".join(ATTRIBUTES)}) IS NOT NULL
   AND {" AND ".join(f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)}
   AND gap_count > 0 AND gap_count * 100 >= (SELECT count(*) FROM records WHERE is_gap)
"""
