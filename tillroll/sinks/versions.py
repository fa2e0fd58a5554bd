"""Numbered version directories, used by every output to supersede its previous version.

Each write goes to a new directory such as ``v000003.full.batch-7`` and becomes visible only once
its ``_COMMITTED`` marker exists. Interrupted writes are ignored, readers of older versions are
unaffected, and nothing is ever deleted. Each output must have one writer at a time.

Each write first records its directory name in ``_log`` under its version number, so the latest
version can be found without a directory listing. The log is retained when old versions expire.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.sinks.filesystem import Location

# Base version kinds. All other kinds are incremental and depend on earlier versions.
FULL, COMPACTED = "full", "compacted"

_MARKER = "_COMMITTED"
_NEEDS = "_NEEDS"
_LOG = "_log"
_FOLDER_NAME = re.compile(r"v(\d+)\.([a-z]+)(?:\.([\w-]+))?")


@dataclass(frozen=True)
class Version:
    """A single write. ``label`` identifies its batch or run so that replays can be skipped."""

    number: int
    kind: str
    label: str | None
    folder: Location

    @property
    def committed(self) -> bool:
        return (self.folder / _MARKER).exists()

    @property
    def is_base(self) -> bool:
        return self.kind in (FULL, COMPACTED)


def committed_versions(
    spark: SparkSession, path: str, max_version: int | None = None
) -> Iterator[Version]:
    """Yield committed versions under ``path``, newest first, starting at ``max_version`` if set."""
    root = Location(spark, path)
    for number in range(
        _count_log_entries(root) if max_version is None else max_version, 0, -1
    ):
        version = _version(root, (root / f"{_LOG}/{number}").read_text())
        if version and version.committed:
            yield version


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(committed_versions(spark, path), None)


def was_written_by(spark: SparkSession, path: str, label: str | None) -> bool:
    """Return whether the latest committed version came from the batch or run named ``label``."""
    version = latest_version(spark, path) if label else None
    return version is not None and version.label == label


def current_folder(spark: SparkSession, path: str) -> Location:
    """Return the directory of the latest committed version."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return version.folder


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List directories the current version no longer needs, for a retention policy to expire."""
    root = Location(spark, path)
    base = next(
        (version for version in committed_versions(spark, path) if version.is_base),
        None,
    )
    if base is None:
        return []
    deps_file = base.folder / _NEEDS
    unused_dirs = set(root.names()).difference(
        deps_file.read_text().split() if deps_file.exists() else ()
    )
    candidates = filter(
        None, (_version(root, name) for name in sorted(unused_dirs, reverse=True))
    )
    return [
        version.folder.path for version in candidates if version.number < base.number
    ]


@contextmanager
def new_version(
    spark: SparkSession,
    path: str,
    kind: str = FULL,
    label: str | None = None,
    builds_on: Iterable[str] = (),
) -> Iterator[Version]:
    """Yield the next version to write to, and commit it if the block exits without an error.

    ``builds_on`` lists older directories that a new base depends on and that must not be expired.
    """
    root = Location(spark, path)
    dir_name = f"v{_count_log_entries(root) + 1:06d}.{kind}" + (
        f".{label}" if label else ""
    )
    version = _version(root, dir_name)
    if version is None:
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )
    (root / f"{_LOG}/{version.number}").write_text(dir_name)
    yield version
    if dependencies := "\n".join(builds_on):
        (version.folder / _NEEDS).write_text(dependencies)
    (version.folder / _MARKER).write_text("")


def _version(root: Location, dir_name: str) -> Version | None:
    match = _FOLDER_NAME.fullmatch(dir_name)
    return match and Version(int(match[1]), match[2], match[3], root / dir_name)


def _count_log_entries(root: Location) -> int:
    """Count log entries with exponential and binary search to avoid a directory listing."""

    def is_missing(number: int) -> bool:
        return not (root / f"{_LOG}/{number}").exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
