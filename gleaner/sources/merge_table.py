"""Atomic, idempotent upserts on plain Parquet."""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.storage import resolve_hadoop_path

FOLD_WIDTH = 8
_PART_NAME = re.compile(r"merges-(\d+)-(\d+)-level(\d+)-\w+")


class _Part(NamedTuple):
    """A directory holding merged batches ``first`` to ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int
    path: str


class MergeTable:
    """A keyed table that a single writer upserts numbered batches into.

    ``combine`` defines how a new row updates an existing one. It reduces rows of the table's schema
    to one per key and must be associative. Without it, the table is append-only.

    Each merge writes a new directory, committed by Spark's ``_SUCCESS`` marker, so an interrupted
    merge has no effect and a replayed batch is skipped. Directories are merged on read. Every
    ``FOLD_WIDTH`` directories at one level are compacted into one at the next, so the cost of a
    merge scales roughly with batch size rather than table size, and reads scan few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._written_here: set[str] = set()
        self._expiring: set[str] = set()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Key filters are pushed down to the Parquet scans."""
        parts = self._parts()
        df = self._scan(parts)
        return self._combine(df) if self._combine and len(parts) > 1 else df

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Merge ``rows`` as ``batch_id`` (default: next ID). Return False if already applied."""
        parts = self._parts()
        next_batch_id = parts[-1].last + 1 if parts else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return False

        level = 0
        while sum(part.level == level for part in parts) >= FOLD_WIDTH - 1:
            level += 1
        parts_to_compact = [part for part in parts if part.level < level]
        if parts_to_compact:
            rows = self._scan(parts_to_compact).unionByName(rows)
        first_batch_id = parts_to_compact[0].first if parts_to_compact else batch_id
        path = f"{self._path}/merges-{first_batch_id}-{batch_id}-level{level}-{uuid.uuid4().hex}"
        # Always end with a shuffle so that AQE picks the number of output files.
        writer = (
            self._combine(rows) if self._combine else rows.hint("rebalance")
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        self._written_here.add(path)
        if parts_to_compact:
            self._retire(parts_to_compact)
        return True

    def obsolete_folders(self) -> list[str]:
        """List directories that are no longer read, for the table's owner to delete between runs.

        A run deletes only directories it wrote itself, so each restart can leave a few behind.
        """
        filesystem, part_glob = resolve_hadoop_path(
            self._spark, f"{self._path}/merges-*"
        )
        names = (
            status.getPath().getName()
            for status in filesystem.globStatus(part_glob) or ()
        )
        all_paths = {
            f"{self._path}/{name}" for name in names if _PART_NAME.fullmatch(name)
        }
        return sorted(all_paths - {part.path for part in self._parts()})

    def _parts(self) -> list[_Part]:
        """List the committed parts not superseded by a later compaction, oldest first."""
        filesystem, marker_glob = resolve_hadoop_path(
            self._spark, f"{self._path}/merges-*/_SUCCESS"
        )
        committed_parts = []
        for marker in filesystem.globStatus(marker_glob) or ():
            name = marker.getPath().getParent().getName()
            if match := _PART_NAME.fullmatch(name):
                committed_parts.append(
                    _Part(*map(int, match.groups()), f"{self._path}/{name}")
                )
        active_parts: list[_Part] = []
        for part in sorted(
            committed_parts, key=lambda part: (part.first, -part.last, part.path)
        ):
            if not active_parts or part.first > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        paths = [part.path for part in parts]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _retire(self, compacted_parts: list[_Part]) -> None:
        """Delete superseded directories one compaction later, so in-flight reads can finish.

        Only directories this instance wrote are deleted. Those from earlier runs are ignored.
        """
        for expired_path in self._expiring:
            filesystem, path = resolve_hadoop_path(self._spark, expired_path)
            filesystem.delete(path, True)
        self._expiring = {part.path for part in compacted_parts} & self._written_here
        self._written_here -= self._expiring


def keep_latest_version(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keep the row with the highest ``version`` per key. For use as a ``combine`` function."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(keys)
        .agg(F.max_by(values, version).alias("row"))
        .select(*keys, "row.*")
    )
