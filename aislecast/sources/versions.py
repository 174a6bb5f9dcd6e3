"""Atomic, versioned outputs on any Hadoop-compatible file system.

An output is a directory of numbered versions. A writer writes a new version and commits it by adding a metadata
file; readers use the latest committed version. A rerun therefore replaces the previous output for every reader, an
interrupted job leaves the previous output intact, and readers never see partial writes. This module never deletes
data: retention of superseded versions is up to the owner. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from aislecast.sources.filesystem import FileSystem

METADATA_FILE = "_published.json"
VERSION_NAME = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A committed version: its directory (``path``) and the metadata recorded by its writer (``note``)."""

    path: str
    note: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class VersionStore:
    """Manages the versions of the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)

    def publish(self, write: Callable[[str], dict[str, Any]]) -> Version:
        """Call ``write`` with a new version directory, then commit the version with the metadata it returns."""
        version_number = max((int(name[1:]) for name in self._names()), default=0) + 1
        version_dir = f"{self.path}/v{version_number:08d}"
        metadata = write(version_dir)
        self._files.create_text(f"{version_dir}/{METADATA_FILE}", json.dumps(metadata))
        return Version(version_dir, metadata)

    def record(self, metadata: dict[str, Any]) -> Version:
        """Publish a metadata-only version."""
        return self.publish(lambda version_dir: metadata)

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from newest to oldest, skipping incomplete writes."""
        for name in sorted(self._names(), reverse=True):
            version_dir = f"{self.path}/{name}"
            if self._files.exists(f"{version_dir}/{METADATA_FILE}"):
                yield Version(
                    version_dir,
                    json.loads(self._files.read_text(f"{version_dir}/{METADATA_FILE}")),
                )

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the current version, or raise FileNotFoundError if nothing has been published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def named(self, name: str) -> Version:
        """Return the committed version with the given name, or raise FileNotFoundError."""
        for version in self.newest_first():
            if version.name == name:
                return version
        raise FileNotFoundError(f"{self.path} has no version {name}")

    def exists(self) -> bool:
        return self.latest() is not None

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [self.current().path]

    def superseded(self) -> list[str]:
        """Return the directories that the current version no longer references."""
        return [version.path for version in self.newest_first()][1:]

    def _names(self) -> list[str]:
        return [
            name
            for name in self._files.names_in(self.path)
            if VERSION_NAME.fullmatch(name)
        ]
