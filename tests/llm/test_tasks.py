"""Test that map_buckets passes one complete bucket per call, even when buckets share a task."""

import pytest
from pyspark.sql import functions as F

from gapsight.llm import queries, shared_keys, tasks
from gapsight.session import session_settings
from tests.support import collect_sorted


@pytest.mark.parametrize(("max_tasks", "expected_tasks"), [(100, 20), (9, 9), (1, 8)])
def test_each_bucket_is_processed_in_a_single_call(
    spark, monkeypatch, max_tasks, expected_tasks
):
    monkeypatch.setattr(tasks, "MAX_TASKS", max_tasks)

    def collect_ids(bucket):
        assert bucket.column_names == ["id"]
        yield [[sorted(bucket["id"].to_pylist())]]

    result_df = tasks.map_buckets(
        spark.range(-100, 100), F.col("id"), 20, collect_ids, "ids array<long>"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        buckets, partition_ids = zip(
            *result_df.select("ids", F.spark_partition_id()).collect()
        )
    assert sorted(buckets) == [
        list(range(start, 100, 20)) for start in range(-100, -80)
    ]
    assert len(set(partition_ids)) == expected_tasks


def test_result_is_unchanged_when_many_buckets_share_a_task(
    spark, monkeypatch, small_dir
):
    expected = collect_sorted(queries.suffix_array_dedup(spark, small_dir))
    monkeypatch.setattr(tasks, "MAX_TASKS", 1)
    monkeypatch.setattr(shared_keys, "_KEYS_PER_BUCKET", 100)
    assert collect_sorted(queries.suffix_array_dedup(spark, small_dir)) == expected
