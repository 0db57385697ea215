"""The expense history as a table of versions, which readers only ever see complete.

A version is a small file that names the folders holding its rows. Writers put their rows into a new
folder first and then the file in its place, in one step; a job that stops in between leaves the
current version as it is. Merging adds a folder with the changes, so its cost follows the changes and
not the table. From time to time the folders are merged into one.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recurra.operators import merging
from recurra.sources import sinks

#: Folders with changes that a version may have beside its first folder.
MOST_CHANGES = 8
#: Replaced folders stay for readers of this many later versions.
KEPT_VERSIONS = 20


class VersionConflict(RuntimeError):
    """Another writer has put a version in place meanwhile."""


@dataclass(frozen=True)
class Version:
    """``parts``: (folder, rows), the first one holding all rows and the others changes.

    ``batches`` has the last batch merged from each stream, ``seen`` the latest arrival that streams reported.
    """
    number: int = 0
    parts: tuple[tuple[str, int], ...] = ()
    batches: dict[str, int] = field(default_factory=dict)
    seen: str | None = None


class HistoryTable:
    """The versions of the history kept in one folder. One job at a time may write to it.

    With ``every_answer``, merging keeps what each answer said of an id, not only what counts now, so
    that the history of any earlier time can be told (``merging.timeline``).
    """

    def __init__(self, spark: SparkSession, folder: str, every_answer: bool = False):
        self.spark, self.root = spark, f"{folder.rstrip('/')}/expense_history.{'timeline' if every_answer else 'versions'}"
        self.every_answer = every_answer
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []
        self._timeline: tuple[int, DataFrame] | None = None

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def current(self) -> Version | None:
        """The newest version, or None if the folder holds none."""
        path, fs = self._path("versions")
        if not fs.exists(path):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json")]
        if not names:
            return None
        path, fs = self._path(f"versions/{max(names)}")
        stream = fs.open(path)
        try:
            saved = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(int(max(names).removesuffix(".json")), tuple(map(tuple, saved["parts"])), saved["batches"], saved["seen"])

    def records(self, version: Version | None = None) -> DataFrame:
        """The rows of a version (the current one by default) with their origins."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no version of the history in {self.root}")
        return self._merged(version.parts)

    def timeline(self, version: Version) -> DataFrame:
        """The versions of each expense up to ``version`` (``merging.timeline``), worked out and written once for all who ask."""
        if self._timeline is None or self._timeline[0] != version.number:
            self._timeline = version.number, sinks.materialise(merging.timeline(self.records(version)), "expense_versions")
        return self._timeline[1]

    def _merged(self, parts: tuple[tuple[str, int], ...]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.root}/{name}") for name, _ in parts])
        if self.every_answer:
            # All that was said of an id comes together here, so neither merging nor ``merging.timeline`` shuffles it again.
            rows = rows.repartition("id")
        return rows if len(parts) == 1 else merging.latest(rows, self.every_answer)

    def replace(self, rows: DataFrame) -> Version:
        """Make ``rows`` the next version; repeated rows stay as they are."""
        before = self.current() or Version()
        return self._put(before, (self._written(rows.select(*merging.RECORD_COLUMNS)),), before.batches, before.seen)

    def merge(self, rows: DataFrame, stream: str | None = None, batch: int = 0, seen: str | None = None) -> Version:
        """Add records: of each id, the one that counts is in the next version.

        A batch that was merged before, as its stream's number for it tells, changes nothing. ``seen``
        says that all answers up to that time (ISO text) are merged.
        """
        before = self.current()
        if before is None:
            raise FileNotFoundError(f"no version of the history in {self.root}")
        if stream is not None and before.batches.get(stream, -1) >= batch:
            return before
        change = self._written(merging.latest(rows.select(*merging.RECORD_COLUMNS), self.every_answer))
        batches = before.batches if stream is None else before.batches | {stream: batch}
        return self._put(before, self._tidied((*before.parts, change)), batches, max(filter(None, (before.seen, seen)), default=None))

    def _written(self, rows: DataFrame) -> tuple[str, int]:
        name = f"rows/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{name}")
        self._made.add(name)
        return name, self.spark.read.parquet(f"{self.root}/{name}").count()

    def _tidied(self, parts: tuple[tuple[str, int], ...]) -> tuple[tuple[str, int], ...]:
        """Merge the folders with changes once there are many, and all folders once the changes are large."""
        first, *changes = parts
        if len(changes) <= MOST_CHANGES:
            return parts
        if 2 * sum(n for _, n in changes) >= first[1]:
            return (self._written(self._merged(parts)),)
        return first, self._written(self._merged(tuple(changes)))

    def _put(self, before: Version, parts: tuple[tuple[str, int], ...], batches: dict[str, int],
             seen: str | None = None) -> Version:
        version = Version(before.number + 1, parts, batches, seen)
        path, fs = self._path(f"versions/{version.number:012}.json")
        draft, _ = self._path(f"versions/.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"parts": parts, "batches": batches, "seen": seen}).encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise VersionConflict(f"version {version.number} of {self.root} exists")
        self._replaced += [(version.number, name) for name, _ in before.parts if name not in dict(parts)]
        self._forget(version.number - KEPT_VERSIONS)
        return version

    def _forget(self, number: int) -> None:
        """Delete folders that this object wrote and that a version up to ``number`` replaced."""
        for at, name in [x for x in self._replaced if x[0] <= number]:
            if name in self._made:
                path, fs = self._path(name)
                fs.delete(path, True)
        self._replaced = [x for x in self._replaced if x[0] > number]
