"""Numbered states of a stored table: small JSON files, of which the one with the highest number counts.

A state appears in one step, by renaming a finished file, and only if its
number is free.  So a reader sees the table before or after a change, and of
two changes made at once one fails without effect.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentLoadError(RuntimeError):
    """Another load has published a state since this one began."""


class States:
    """The states in ``<folder>/states``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def newest(self) -> int:
        """The highest number, or 0 before the first state."""
        numbers = (n[:-5] for n in self.names("states") if n.endswith(".json"))
        return max((int(n) for n in numbers if n.isdigit()), default=0)

    def names(self, path: str) -> list[str]:
        """What lies directly in ``path`` of the table's folder."""
        found = self._path(f"{self.folder}/{path}")
        return [s.getPath().getName() for s in self._fs.listStatus(found)] if self._fs.exists(found) else []

    def bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(f"{self.folder}/{path}")).getLength()

    def read(self, number: int) -> dict:
        source = self._fs.open(self._path(f"{self.folder}/states/{number:012d}.json"))
        try:
            return json.loads(bytes(source.readAllBytes()))
        finally:
            source.close()

    def publish(self, number: int, content: dict) -> None:
        """Make ``content`` the newest state, unless its number is taken."""
        target = self._path(f"{self.folder}/states/{number:012d}.json")
        draft = self._path(f"{self.folder}/states/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        out.write(json.dumps(content).encode())
        out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise ConcurrentLoadError(f"state {number} of {self.folder} exists already")
