"""Atomic publishing via marker files: write to a new directory, then commit it as current.

An interrupted write never exposes partial results, and readers keep a consistent snapshot.
Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lastro.folders import Location


class VersionLog:
    """A single-writer commit log of small JSON entries in ``_versions``, numbered from 1."""

    def __init__(self, folder: Location):
        self._folder = folder / "_versions"
        self._entries: dict[int, dict] = {0: {}}
        self._latest: int | None = None

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"

    def latest(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        number = self._latest
        if number is None:
            file_names = [
                name for name in self._folder.names() if name.endswith(".json")
            ]
            number = int(file_names[-1].removesuffix(".json")) if file_names else 0
        while self._file(number + 1).exists():
            number += 1
        self._latest = number
        return number

    def __getitem__(self, number: int) -> dict:
        if number not in self._entries:
            self._entries[number] = json.loads(self._file(number).read_text())
        return self._entries[number]

    def add(self, number: int, entry: dict) -> None:
        """Commit an entry. Fails if a concurrent writer has already committed that version."""
        self._file(number).create_text(json.dumps(entry))


class VersionedFolder:
    """A directory whose contents, such as a saved model, are replaced atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self._log = VersionLog(self._folder)

    @contextmanager
    def replacement(self) -> Iterator[Location]:
        """Yield an empty directory and commit it as the current version if the block succeeds."""
        number = self._log.latest() + 1
        dir_name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        yield self._folder / dir_name
        self._log.add(number, {"folder": dir_name})

    def current(self) -> Location:
        number = self._log.latest()
        if not number:
            raise FileNotFoundError(f"nothing has been published in {self._folder.uri}")
        return self._folder / self._log[number]["folder"]
