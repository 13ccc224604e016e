"""Helpers for folders and small JSON files on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_VERSION_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def version_path(root: str, prefix: str, version: str) -> str:
    """Return ``<root>/<prefix>_<version>``, rejecting globs and path traversal in ``version``."""
    if not _VERSION_NAME_PATTERN.fullmatch(version):
        raise ValueError(
            f"a version is named with letters, digits, '.', '_' and '-': {version!r}"
        )
    return f"{root.rstrip('/')}/{prefix}_{version}"


class Folder:
    """A local, HDFS or object store folder accessed through Hadoop's ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, so every node interprets it alike."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_json(self, name: str, value: Any) -> None:
        """Write a new JSON file atomically, so readers never see a partial file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. The library only deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)
