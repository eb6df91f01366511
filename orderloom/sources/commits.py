"""Atomic commits for persisted tables.

A writer writes to a new numbered directory and then creates an empty marker file for it. Readers see only
directories with a marker, so a job that fails midway does not affect them, and a retry overwrites the
same directory. Published directories are never modified or deleted. Assumes a single writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import files

_SNAPSHOT = "snapshot"
# A merged commit's name encodes its compaction level and the number of the first commit it covers.
_MERGED_NAME_PATTERN = re.compile(r"merged\.(?P<level>\d+)\.(?P<first>\d+)")
_MARKERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Commit:
    """A numbered directory in a ``CommitLog``."""

    number: int
    name: str
    folder: str

    def part(self, name: str) -> str:
        """Return the path of the named table in this commit."""
        return f"{self.folder}/part={name}"

    def write(self, part: str, frame: DataFrame) -> None:
        """Write one table, overwriting any partial output from a failed attempt."""
        frame.write.mode("overwrite").parquet(self.part(part))

    def write_split(self, frame: DataFrame) -> None:
        """Write several tables in one pass, partitioned by the ``part`` column."""
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(self.folder)


class CommitLog:
    """A log of the commits published under one path, numbered from 1.

    Markers are sharded into directories of 1,000, so finding the latest does not slow down as the log grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._listed: dict[int, list[Commit]] = {}
        self._newest_folder = 0

    def count(self) -> int:
        """Return the number of published commits."""
        while files.exists(self.spark, self._markers(self._newest_folder + 1)):
            self._newest_folder += 1
        last_shard_count = files.count_entries(
            self.spark, self._markers(self._newest_folder)
        )
        return self._newest_folder * _MARKERS_PER_FOLDER + last_shard_count

    def get(self, number: int) -> Commit:
        """Return the published commit with the given number."""
        shard, offset = divmod(number - 1, _MARKERS_PER_FOLDER)
        if offset >= len(self._listed.get(shard, ())):
            parsed_markers = (
                name.split("-", 1)
                for name in files.list_names(self.spark, self._markers(shard))
            )
            self._listed[shard] = [
                self._commit(int(number_str), name)
                for number_str, name in parsed_markers
            ]
        return self._listed[shard][offset]

    def commits(self) -> list[Commit]:
        """Return all published commits, oldest first."""
        return [self.get(number) for number in range(1, self.count() + 1)]

    def latest(self) -> Commit:
        """Return the latest published commit."""
        if not (latest_number := self.count()):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.get(latest_number)

    def has(self, name: str) -> bool:
        """Return whether a commit with this name has been published, searching oldest first."""
        return any(
            self.get(number).name == name for number in range(1, self.count() + 1)
        )

    def draft(self, name: str) -> Commit:
        """Return the next commit to write. Its number stays the same until a commit is published."""
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(
                f"a name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        return self._commit(self.count() + 1, name)

    def publish(self, draft: Commit) -> None:
        """Make a fully written draft visible to readers."""
        marker_name = draft.folder.rpartition("/")[2]
        shard, offset = divmod(draft.number - 1, _MARKERS_PER_FOLDER)
        files.create_marker(self.spark, f"{self._markers(shard)}/{marker_name}")
        if offset == len(self._listed.setdefault(shard, [])):
            self._listed[shard].append(draft)

    def read(
        self,
        part: str,
        schema: StructType | str,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Read one table from the given commits, or from all published commits by default."""
        paths = [
            commit.part(part)
            for commit in (self.commits() if commits is None else commits)
        ]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*existing_paths)

    def read_parts(
        self,
        predicate: Callable[[str], bool],
        schema: str,
        commits: Sequence[Commit] | None = None,
    ) -> DataFrame:
        """Like ``read``, but for all parts whose name matches ``predicate``. Other parts' files are not accessed."""
        paths = [
            commit.part(name.removeprefix("part="))
            for commit in (self.commits() if commits is None else commits)
            for name in files.list_names(self.spark, commit.folder)
            if name.startswith("part=") and predicate(name.removeprefix("part="))
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _markers(self, folder: int) -> str:
        return (
            f"{self.path}/_published-{folder}" if folder else f"{self.path}/_published"
        )

    def _commit(self, number: int, name: str) -> Commit:
        return Commit(number, name, f"{self.path}/{number:010d}-{name}")


class BatchTable:
    """A table that supports atomic batch appends, at a cost proportional to the batch size.

    If given, ``fold`` combines the batches, for example by summing per key or keeping the latest record
    per key. It must accept its own output as input. It is applied on read, and the result is saved as a
    snapshot whenever ``max_batches`` have accumulated.

    Otherwise, compaction is tiered: every ``max_batches`` commits at one level are merged into one at the next.
    Write amplification and the number of directories read then grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        max_batches: int = 16,
    ):
        self.log = CommitLog(spark, path)
        self.schema = schema
        self.fold = fold
        self.max_batches = max_batches

    def add(self, name: str, rows: DataFrame) -> None:
        """Append a batch of rows under a name that can later be checked with ``log.has``."""
        if not _is_batch(name):
            raise ValueError(f"the batch name {name!r} is reserved")
        self._commit(name, rows)
        if self.fold is None:
            self._merge_equals()
        elif len(self._live()) >= self.max_batches:
            self.compact()

    def last_batch(self) -> str | None:
        """Return the name of the most recently added batch, or None if there is none."""
        names = (self.log.get(number).name for number in range(self.log.count(), 0, -1))
        return next(filter(_is_batch, names), None)

    def read(self) -> DataFrame:
        """Read the table as of the latest published commit."""
        live_commits = self._live()
        rows = self.log.read("rows", self.schema, live_commits)
        if self.fold is None or all(
            commit.name == _SNAPSHOT for commit in live_commits
        ):
            return rows
        return self.fold(rows).select(rows.columns)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot that supersedes all earlier commits."""
        self._commit(_SNAPSHOT, self.read())

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to delete."""
        live_commits = set(self._live())
        return [
            commit.folder for commit in self.log.commits() if commit not in live_commits
        ]

    def _commit(self, name: str, rows: DataFrame) -> None:
        draft = self.log.draft(name)
        draft.write("rows", rows.to(StructType.fromDDL(self.schema)))
        self.log.publish(draft)

    def _merge_equals(self) -> None:
        recent = self._live()[-self.max_batches :]
        levels = {
            (
                int(match["level"])
                if (match := _MERGED_NAME_PATTERN.fullmatch(commit.name))
                else 0
            )
            for commit in recent
        }
        if len(recent) == self.max_batches > len(levels) == 1:
            name = f"merged.{levels.pop() + 1}.{_first_covered_commit(recent[0])}"
            self._commit(name, self.log.read("rows", self.schema, recent))
            self._merge_equals()

    def _live(self) -> list[Commit]:
        """Return the commits that make up the current table, found by walking back from the latest."""
        live_commits, number = [], self.log.count()
        while number:
            live_commits.append(self.log.get(number))
            number = _first_covered_commit(live_commits[-1]) - 1
        return live_commits[::-1]


def _is_batch(name: str) -> bool:
    return name != _SNAPSHOT and not _MERGED_NAME_PATTERN.fullmatch(name)


def _first_covered_commit(commit: Commit) -> int:
    """Return the number of the oldest commit whose rows are included in ``commit``."""
    if match := _MERGED_NAME_PATTERN.fullmatch(commit.name):
        return int(match["first"])
    return 1 if commit.name == _SNAPSHOT else commit.number
