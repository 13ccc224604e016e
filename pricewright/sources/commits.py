"""Atomic commits for stored data.

Each commit is written to a new numbered subfolder and becomes visible only once its manifest
exists. Readers use the latest manifest, so an interrupted run leaves the previous commit active.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pricewright.sources.folders import Folder, ManagedFolder

MANIFEST = "manifest.json"
_COMMIT_NAME_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]+")


@dataclass(frozen=True)
class Commit:
    folder: Folder
    manifest: dict[str, Any]

    @property
    def path(self) -> str:
        return self.folder.path


def _list_commit_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if _COMMIT_NAME_PATTERN.fullmatch(name)]


def get_latest_commit(folder: Folder) -> Commit | None:
    """Return the latest completed commit, or ``None`` if there is none."""
    for name in reversed(_list_commit_names(folder)):
        candidate = folder / name
        if (candidate / MANIFEST).exists():
            return Commit(candidate, candidate.read_json(MANIFEST))
    return None


@contextmanager
def new_commit(folder: Folder) -> Iterator[Commit]:
    """Yield a new commit and publish it if the block exits without an error.

    Callers write data under ``commit.path`` and populate ``commit.manifest``.
    """
    commit_number = (
        max((int(name.split("-")[0]) for name in _list_commit_names(folder)), default=0)
        + 1
    )
    commit = Commit(
        ManagedFolder(folder.spark, folder.path, f"{commit_number:010d}"), {}
    )
    yield commit
    commit.folder.write_json(MANIFEST, commit.manifest)
