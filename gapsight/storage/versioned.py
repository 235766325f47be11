"""A merge-on-read Parquet table with versioned, atomic commits.

Each commit is a new directory that becomes visible only once its marker is written, so an
interrupted job leaves the previous version readable. A commit contains only the changed rows, and
rows with the same key are merged on read, so commit cost scales with batch size, not table size.
Whenever eight commits accumulate at one level, they are compacted into one commit at the next
level. Read and write amplification therefore grow only logarithmically with the number of batches.

A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from gapsight.functions.literals import empty_table
from gapsight.operators.equality import null_safe_join
from gapsight.operators.pruning import build_pushdown_filter, prune_by_keys
from gapsight.schemas import BIGINT, SchemaError, schema_of
from gapsight.storage import files
from gapsight.storage.commits import CHANGES, SNAPSHOT, Commit, CommitLog
from gapsight.storage.scratch import staged

MERGED_AT_ONCE = 8

_TABLE_METADATA_FILE = "_table.json"
_DELETED, _VERSION = "_deleted", "_version"


class MergePolicy(NamedTuple):
    """Rules for merging rows with the same key, for tables without deletes.

    The row with the highest values in the ``greatest`` columns is kept, with ties broken by the
    latest version. The ``least`` and ``summed`` columns are instead aggregated with min and sum
    over all rows for the key.
    """

    greatest: Sequence[str] = ()
    least: Sequence[str] = ()
    summed: Sequence[str] = ()


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored at ``path``. With ``keys``, commits upsert rows by key.

    Key comparison is null-safe, and ``settlement`` can override the merge policy. Without ``keys``,
    commits are append-only. Files are sorted by the ``clustered_by`` columns to enable data
    skipping for lookups on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    clustered_by: Sequence[str] = ()
    settlement: MergePolicy = MergePolicy()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open the existing table at ``path`` using its stored metadata."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_TABLE_METADATA_FILE}"))
        schema = StructType.fromJson(metadata["schema"])
        merge_policy = MergePolicy(**metadata["settlement"])
        return cls(
            spark,
            path,
            schema,
            metadata["keys"],
            metadata["clustered_by"],
            merge_policy,
        )

    @property
    def log(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, self.path)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self.log.live()), default=-1)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        commits = self.log.live()
        if not self.keys or len(commits) < 2 or any(self.settlement):
            return self._visible(self._settled(self._scan(commits), commits))

        # The first commit is usually the largest. An anti-join on a few keys avoids shuffling it.
        changes = self._scan(commits[1:])
        unchanged = null_safe_join(
            self._scan(commits[:1]), changes, self.keys, "left_anti"
        )
        return self._visible(unchanged.unionByName(self._settled(changes, commits[1:])))

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows matching ``lookup_df`` on shared clustering columns."""
        return self.read().filter(build_pushdown_filter(lookup_df, self.clustered_by))

    def read_matching(
        self, lookup_df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows matching ``lookup_df`` on ``join_keys`` (default: all table keys)."""
        lookup_df = lookup_df.select(*(join_keys or self.keys))
        commits = self.log.live()
        if not commits:
            return empty_table(self.spark, self.schema)
        candidates = self._narrowed(self._scan(commits), lookup_df)
        matched_df = null_safe_join(
            candidates, lookup_df.distinct(), lookup_df.columns, "left_semi"
        )
        return self._visible(self._settled(matched_df, commits))

    def commit(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Write ``df`` and delete the keys in ``deleted``. Keys must be unique across both inputs.

        An already committed ``version`` is skipped, which makes batch replays idempotent.
        """
        latest_version = self.last_version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes = df.to(self.schema)
        if deleted is not None:
            key_schema = schema_of(*(self.schema[key] for key in self.keys))
            tombstones = deleted.to(key_schema).withColumn(_DELETED, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_VERSION, F.lit(version).cast(BIGINT))
        self._merge_piles(
            self._write(changes, Commit.new(version, CHANGES, first=version))
        )

    def add_missing(self, df: DataFrame, version: int | None = None) -> None:
        """Deduplicate ``df`` and commit the rows that are not already in the table."""
        df = df.to(self.schema)
        new_rows = df.distinct()
        if self.last_version() >= 0:
            existing_rows = self._narrowed(self.read(), df)
            new_rows = null_safe_join(
                new_rows, existing_rows, self.schema.names, "left_anti"
            )
        self.commit(new_rows, version=version)

    def replace_matching(
        self, keys_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys found only in ``keys_df``, without reading the table."""
        with staged(df) as upserts:
            deleted_keys = null_safe_join(
                keys_df.select(*self.keys), upserts, self.keys, "left_anti"
            )
            self.commit(upserts, deleted_keys, version)

    def replace(self, df: DataFrame) -> str:
        """Overwrite the table with ``df`` and return the snapshot's plain Parquet directory."""
        snapshot = Commit.new(self.last_version() + 1, SNAPSHOT, first=0)
        self._write(df.to(self.schema), snapshot)
        return self.log.folder(snapshot)

    def compact(self) -> list[str]:
        """Compact the commits into one snapshot and return the unreferenced directories.

        These include directories orphaned by interrupted jobs. None are deleted, because a running
        query may still be reading them.
        """
        commits = self.log.live()
        if len(commits) > 1:
            snapshot_df = self._visible(self._merged(commits))
            self._write(snapshot_df, Commit.new(commits[-1].version, SNAPSHOT, first=0))
        return self.log.unused_folders()

    def _merge_piles(self, commits: Sequence[Commit]) -> None:
        latest = commits[-1]
        candidates = takewhile(
            lambda c: c.kind == CHANGES and c.level <= latest.level, reversed(commits)
        )
        candidates = list(candidates)
        if len(candidates) >= MERGED_AT_ONCE:
            compacted = Commit.new(
                latest.version, CHANGES, candidates[-1].first, latest.level + 1
            )
            self._merge_piles(self._write(self._merged(candidates), compacted))

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        merged_df = self._settled(self._scan(commits), commits)
        if not self.clustered_by:
            return merged_df
        # The row hash lets a skewed clustering value be split across several files.
        return merged_df.repartitionByRange(
            *self.clustered_by, F.hash(*self.schema.names)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read all rows in ``commits``, including tombstones. Snapshot rows have a null version."""
        schema = schema_of(*self.schema, **{_DELETED: BooleanType(), _VERSION: BIGINT})
        if not commits:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.log.folder, commits))

    def _narrowed(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Prune rows with no match in ``lookup_df``, as far as possible at scan time."""
        key_hash = F.xxhash64(*lookup_df.columns).alias("_digest")
        candidates = df.filter(
            build_pushdown_filter(lookup_df, self.clustered_by)
        ).select("*", key_hash)
        pruned_df = prune_by_keys(
            candidates, lookup_df.select(key_hash), ["_digest"], lookup_df.count()
        )
        return pruned_df.drop("_digest")

    def _settled(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Merge the rows scanned from ``commits`` into one row per key using the merge policy."""
        if not self.keys or len(commits) < 2:
            return df
        ordering_cols, min_cols, sum_cols = self.settlement
        values = F.struct(*df.drop(*self.keys, *min_cols, *sum_cols).columns)
        precedence = F.struct(*ordering_cols, _VERSION)
        return (
            df.groupBy(*self.keys)
            .agg(
                F.max_by(values, precedence).alias("_winner"),
                *(F.min(name).alias(name) for name in min_cols),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            .select(*self.keys, "_winner.*", *min_cols, *sum_cols)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnull(_DELETED)).select(*self.schema.names)

    def _write(self, df: DataFrame, commit: Commit) -> list[Commit]:
        self._claim_path()
        output_df = (
            df.sortWithinPartitions(*self.clustered_by) if self.clustered_by else df
        )
        output_df.write.parquet(self.log.folder(commit))
        return self.log.publish(commit)

    def _claim_path(self) -> None:
        """Write metadata for a new table, or validate the existing table's schema and keys."""
        if self.last_version() < 0:
            metadata = {
                "schema": self.schema.jsonValue(),
                "keys": self.keys,
                "clustered_by": self.clustered_by,
                "settlement": self.settlement._asdict(),
            }
            files.write_text(
                self.spark, f"{self.path}/{_TABLE_METADATA_FILE}", json.dumps(metadata)
            )
            return
        existing_table = self.open(self.spark, self.path)
        schemas_match = (
            existing_table.schema.simpleString() == self.schema.simpleString()
        )
        if not schemas_match or list(existing_table.keys) != list(self.keys):
            raise SchemaError(f"{self.path} holds a table with other columns or keys")
