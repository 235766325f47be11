"""Commit log for versioned tables. Each commit is a directory published by a marker in ``_live``.

When a commit is superseded, its marker is moved into the commit's own directory. Finding the active
commits therefore takes one small directory listing, regardless of the length of the history.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from gapsight.storage import files

CHANGES, SNAPSHOT = "changes", "snapshot"


class Commit(NamedTuple):
    """A commit covering versions ``first`` through ``version``, at compaction level ``level``."""

    version: int
    kind: str
    first: int
    level: int
    attempt: str

    @classmethod
    def new(cls, version: int, kind: str, first: int, level: int = 0) -> Commit:
        """Create a commit with a unique attempt ID."""
        return cls(version, kind, first, level, uuid.uuid4().hex[:8])

    @classmethod
    def at(cls, path: str) -> Commit:
        """Parse a commit from its directory or marker path."""
        version, kind, first, level, attempt = path.rpartition("/")[2].split("-")
        return cls(int(version), kind, int(first), int(level), attempt)

    @property
    def name(self) -> str:
        """The name of the commit's directory and marker file."""
        return (
            f"{self.version:012d}-{self.kind}-{self.first}-{self.level}-{self.attempt}"
        )


@dataclass(frozen=True)
class CommitLog:
    """The commit log of the table at ``path``."""

    spark: SparkSession
    path: str

    def folder(self, commit: Commit) -> str:
        """Return the data directory for ``commit``."""
        return f"{self.path}/{commit.name}"

    def live(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return _get_active_commits(self._marked())

    def publish(self, commit: Commit) -> list[Commit]:
        """Atomically publish a written commit and return the active commits."""
        files.touch(self.spark, self._marker(commit))
        marked_commits = self._marked()
        active_commits = _get_active_commits(marked_commits)
        for superseded in set(marked_commits) - set(active_commits):
            files.rename(
                self.spark,
                self._marker(superseded),
                f"{self.folder(superseded)}/_REPLACED",
            )
        return active_commits

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded commits and those orphaned by interrupted jobs."""
        active_commits = self.live()
        latest_version = max((commit.version for commit in active_commits), default=-1)
        paths = {
            Commit.at(path): path
            for path in files.glob_file_sizes(self.spark, self.path, "[0-9]*")
        }
        return sorted(
            paths[commit]
            for commit in paths.keys() - active_commits
            if commit.version <= latest_version
        )

    def _marker(self, commit: Commit) -> str:
        return f"{self.path}/_live/{commit.name}"

    def _marked(self) -> list[Commit]:
        return [
            Commit.at(marker)
            for marker in files.glob_file_sizes(self.spark, self.path, "_live/*")
        ]


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    active_commits, min_covered_version = [], math.inf
    for commit in sorted(
        commits, key=lambda c: (-c.version, c.first, c.kind != SNAPSHOT)
    ):
        if commit.version < min_covered_version:
            active_commits.insert(0, commit)
            min_covered_version = commit.first
    return active_commits
