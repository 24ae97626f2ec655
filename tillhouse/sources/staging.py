"""Staged writes: write to a staging directory, then commit by renaming the files into place.

Spark's overwrite mode deletes the old files before writing the new ones. Here all new files are
fully written under `<root>/_staging` first, so a failed write changes nothing and a job can read
the tables it overwrites. If the process crashes mid-commit, the next writer completes the renames.

Superseded files are deleted only if this application wrote them. All others are moved to
`<root>/_retired` for a retention policy to clean up.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.files import Files, join_path

_STAGING = "_staging"
_RETIRED = "_retired"
_RENAMES = "renames.json"

# Names of the table files written by this application. Spark gives each file a unique name.
_owned_staging_names: set[str] = set()
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write to one table.

    `stage` writes the new files under the given directory. It returns a mapping from each changed
    path, relative to the root, to True if the path has new content or False if it is only removed.
    """

    stage: Callable[[str], Mapping[str, bool]]
    notes: Mapping[str, Any] = field(default_factory=dict)


class StagingArea:
    """The staging area for tables under `root`. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.files = Files(spark, root)

    def apply(self, writes: Sequence[PendingWrite]) -> None:
        """Stage and commit all writes. If any write fails to stage, none is committed."""
        staging_dir = join_path(self._root, _STAGING, uuid.uuid4().hex)
        try:
            manifests = run_concurrently(
                self._spark, lambda write: write.stage(staging_dir), writes
            )
        except Exception:
            self.files.delete(staging_dir)
            raise
        renames = {
            path: is_staged
            for manifest in manifests
            for path, is_staged in manifest.items()
        }
        for path in renames:
            _owned_staging_names.update(
                self.files.names_within(join_path(staging_dir, path))
            )
        self.files.create_json(staging_dir, _RENAMES, renames)
        self._move_in(staging_dir, renames)
        self.files.delete(staging_dir)

    def unfinished(self, table: str) -> list[str]:
        """List the staging directories with an incomplete commit for this table."""
        staging_root = join_path(self._root, _STAGING)
        staging_dirs = (
            join_path(staging_root, name)
            for name in self.files.folders_in(staging_root)
        )
        return [
            d
            for d in staging_dirs
            if all(self.files.exists(f"{d}/{n}") for n in (table, _RENAMES))
        ]

    def finish(self, table: str) -> None:
        """Complete any interrupted commit to this table, including the other tables it wrote."""
        with _commit_lock:
            for staging_dir in self.unfinished(table):
                self._move_in(
                    staging_dir, self.files.read_json(join_path(staging_dir, _RENAMES))
                )
                self.files.move(
                    staging_dir, join_path(self._root, _RETIRED, uuid.uuid4().hex)
                )

    def leftovers(self) -> list[str]:
        """List the retired and staging directories, which hold no live table data."""
        parents = [join_path(self._root, name) for name in (_RETIRED, _STAGING)]
        return [
            join_path(parent, name)
            for parent in parents
            for name in self.files.folders_in(parent)
        ]

    def _move_in(self, staging_dir: str, renames: Mapping[str, bool]) -> None:
        retired_dir = join_path(self._root, _RETIRED, uuid.uuid4().hex)
        for path, is_staged in renames.items():
            source = join_path(staging_dir, path)
            target = join_path(self._root, path)
            if is_staged and not self.files.exists(source):
                continue
            if self.files.exists(target):
                file_names = self.files.names_within(target)
                if file_names and file_names <= _owned_staging_names:
                    self.files.delete(target)
                    _owned_staging_names.difference_update(file_names)
                else:
                    self.files.move(target, join_path(retired_dir, path))
            if is_staged:
                self.files.move(source, target)
