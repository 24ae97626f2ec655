"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def require_non_blank(**arguments: object) -> None:
    """Raise a ValueError naming the first argument that is None or blank."""
    for name, value in arguments.items():
        if value is None or not str(value).strip():
            raise ValueError(f"missing argument: {name}")


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class Files:
    """Wrapper around the Hadoop FileSystem for `base_path`."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(str(base_path)).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which does not depend on the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def folders_in(self, directory: str) -> list[str]:
        """List the names of the non-hidden subdirectories of a directory."""
        return self._list(directory, want_folders=True)

    def files_in(self, directory: str) -> list[str]:
        """List the names of the non-hidden files in a directory."""
        return self._list(directory, want_folders=False)

    def names_within(self, path: str) -> set[str]:
        """Return all file names under a directory, recursively, or the name of a single file."""
        names = set()
        stack = [self._path(path)] if self.exists(path) else []
        while stack:
            for entry in self._fs.listStatus(stack.pop()):
                if entry.isDirectory():
                    stack.append(entry.getPath())
                else:
                    names.add(entry.getPath().getName())
        return names

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        target_path = self._path(target)
        if not self._fs.exists(target_path.getParent()):
            self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def delete(self, path: str) -> None:
        """Delete a file or directory recursively. Use only on paths this application wrote."""
        self._fs.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, directory: str, name: str, value: Any) -> None:
        self.create_file(directory, name, json.dumps(value).encode())

    def create_file(self, directory: str, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        target_path = self._path(join_path(directory, name))
        temp_path = self._path(join_path(directory, f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has created {target_path.toString()}"
            )

    def create_transient_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self._create_unique_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the `with` block exits."""
        directory = self._create_unique_folder(parent, prefix)
        try:
            yield directory
        finally:
            self.delete(directory)

    def _create_unique_folder(self, parent: str, prefix: str) -> str:
        directory = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(directory))
        return directory

    def _list(self, directory: str, want_folders: bool) -> list[str]:
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        names = [
            e.getPath().getName() for e in entries if e.isDirectory() == want_folders
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))
