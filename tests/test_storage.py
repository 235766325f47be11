"""Test versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gapsight.schemas import BIGINT, INT, TEXT, SchemaError, schema_of
from gapsight.storage.files import OwnedFolder
from gapsight.storage.scratch import materialize, new_scratch_path, staged
from gapsight.storage.versioned import MergePolicy, VersionedTable
from tests.support import make_df, get_query_plan, collect_sorted

SCHEMA = schema_of(k=INT, v=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k int, v string", values)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/a table", SCHEMA, ["k"])


def test_commit_upserts_deletes_and_reinserts_rows(table, rows):
    assert collect_sorted(table.read()) == []
    table.commit(rows((1, "a"), (2, "b"), (None, "c")))
    table.commit(rows((1, None), (None, "d")), deleted=rows((2, "ignored")))
    assert collect_sorted(table.read()) == [(1, None), (None, "d")]

    table.commit(rows((2, "back")))
    assert collect_sorted(table.read_matching(rows((2, ""), (None, "")))) == [
        (2, "back"),
        (None, "d"),
    ]


def test_replace_matching_deletes_matched_rows_without_replacement(table, rows):
    table.commit(rows((1, "a"), (2, "b"), (3, "c")))
    table.replace_matching(rows((1, ""), (2, "")), rows((2, "new")))
    assert collect_sorted(table.read()) == [(2, "new"), (3, "c")]


def test_commit_is_idempotent_per_version(table, rows):
    table.commit(rows((1, "first")), version=0)
    table.commit(rows((1, "replayed")), version=0)
    assert collect_sorted(table.read()) == [(1, "first")]


@pytest.mark.parametrize("write", [VersionedTable.commit, VersionedTable.replace])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.commit(rows((1, "a")))
    failing_expr = F.when(F.col("k") == 3, F.raise_error("stopped")).otherwise(
        F.col("v")
    )
    with pytest.raises(Exception, match="stopped"):
        write(
            table,
            materialize(rows((1, "b"), (2, "b"), (3, "b"))).withColumn(
                "v", failing_expr
            ),
        )
    assert collect_sorted(table.read()) == [(1, "a")]

    write(table, rows((1, "c")))
    assert collect_sorted(table.read()) == [(1, "c")]


def test_files_without_commit_marker_are_ignored(table, rows, monkeypatch):
    table.commit(rows((1, "a")))
    with monkeypatch.context() as patch:
        patch.setattr("gapsight.storage.files.touch", lambda *args: None)
        table.commit(rows((1, "b"), (2, "b")))
    assert collect_sorted(table.read()) == [(1, "a")]

    table.commit(rows((3, "c")))
    assert collect_sorted(table.read()) == [(1, "a"), (3, "c")]


def test_compaction_preserves_rows_and_version(table, rows):
    table.commit(rows((1, "a"), (2, "b")))
    table.commit(rows((1, "c")), deleted=rows((2, "")))
    obsolete_paths = table.compact()
    assert len(obsolete_paths) == 2 and not any(
        "snapshot" in path for path in obsolete_paths
    )
    assert table.compact() == obsolete_paths
    assert (collect_sorted(table.read()), table.last_version()) == ([(1, "c")], 1)

    table.commit(rows((3, "d")), version=2)
    assert collect_sorted(table.read()) == [(1, "c"), (3, "d")]


def test_auto_compaction_limits_live_commit_count(table, rows, monkeypatch):
    monkeypatch.setattr("gapsight.storage.versioned.MERGED_AT_ONCE", 3)
    table.replace(rows((0, "old"), (99, "kept")))
    commit_counts = []
    for n in range(1, 11):
        table.commit(rows((n, "new"), (-1, str(n))), deleted=rows((n - 1, "")))
        commit_counts.append(len(list(Path(table.path, "_live").glob("[0-9]*"))))
    assert commit_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert collect_sorted(table.read()) == [(-1, "10"), (10, "new"), (99, "kept")]


def test_unarchived_compacted_commits_do_not_duplicate_rows(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("gapsight.storage.versioned.MERGED_AT_ONCE", 2)
    monkeypatch.setattr("gapsight.storage.files.rename", lambda *args: None)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, clustered_by=["k"])
    for n in range(3):
        table.commit(rows((n, "a")))
    assert collect_sorted(table.read(), "k") == [(0,), (1,), (2,)]


def test_merge_policy_combines_rows_with_same_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gapsight.storage.versioned.MERGED_AT_ONCE", 2)
    schema = schema_of(k=INT, rank=INT, v=TEXT, since=INT, total=BIGINT)
    merge_policy = MergePolicy(greatest=["rank"], least=["since"], summed=["total"])
    table = VersionedTable(spark, str(tmp_path), schema, ["k"], settlement=merge_policy)
    for row in [
        (1, None, "unranked", 5, 1),
        (1, 7, "best", 9, 10),
        (1, 3, "newest", 2, 100),
    ]:
        table.commit(
            make_df(spark, "k int, rank int, v string, since int, total long", [row])
        )
    assert collect_sorted(VersionedTable.open(spark, table.path).read()) == [
        (1, 7, "best", 2, 111)
    ]


def test_read_matching_pushes_down_key_filter(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["k"], clustered_by=["k"])
    table.commit(rows((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    matched_df = table.read_matching(rows((1, ""), (3, ""), (None, "")))
    assert "Or(In(k, [1,3]),IsNull(k))" in get_query_plan(matched_df, "formatted")
    assert collect_sorted(matched_df) == [(1, "a"), (3, "c"), (None, "d")]


def test_table_can_be_opened_by_path(spark, table, rows):
    table.commit(rows((1, "a")))
    table.commit(rows((1, "b")))
    assert collect_sorted(VersionedTable.open(spark, table.path).read()) == [(1, "b")]


def test_write_rejects_mismatched_schema_or_keys(spark, table, rows):
    table.commit(rows((1, "a")))
    for schema in (SCHEMA, schema_of(k=INT)):
        with pytest.raises(SchemaError, match="other columns or keys"):
            VersionedTable(spark, table.path, schema).replace(rows((2, "b")))
    assert collect_sorted(table.read()) == [(1, "a")]


def test_add_missing_deduplicates_rows(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.add_missing(rows((1, None), (1, None), (1, "")))
    table.add_missing(rows((1, None), (None, None)))
    assert collect_sorted(table.read()) == [(1, ""), (1, None), (None, None)]


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with staged(rows((1, "a"))) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert collect_sorted(staged_df) == [(1, "a")]
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    assert not any(file.exists() for file in files)


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_local_session_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    paths = {
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
        for _ in range(2)
    }
    (checkpoint_dir,) = checkpoint_dirs
    assert len(paths) == 2 and all(path.startswith(checkpoint_dir) for path in paths)
