"""Versioned output tables that tolerate reruns and interrupted writes.

Each write goes to a new numbered directory and is committed once Spark adds its `_SUCCESS` marker.
Readers therefore see either the old or the new snapshot, and nothing is overwritten or deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from shelfcast.operators.distribution import (
    cluster_for_write,
    top_n_per_key,
    with_join_hint,
)
from shelfcast.runtime import cached
from shelfcast.sources.files import HadoopFiles

VERSION_DIGITS = 8
FULL = "full"
# Compaction tiers: deltas merge into one of the next tier, named for the oldest version it covers.
CHANGE_KINDS = ("upsert", "fold", "refold")

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Keep pages small, since filtered scans skip Parquet data at the page level.
    "parquet.page.row.count.limit": "4096",
    "header": "true",
}


def _version_number(version: str) -> int:
    return int(version[1 : 1 + VERSION_DIGITS])


def _version_kind(version: str) -> str:
    return version.split("-")[1]


def _oldest_covered_version(version: str) -> int:
    """Return the oldest version number that this version supersedes, or its own if none."""
    if _version_kind(version) in CHANGE_KINDS[1:]:
        return int(version[-VERSION_DIGITS:])
    return 0 if _version_kind(version) == FULL else _version_number(version)


def _partition_value_from_path(partition_column: str) -> Column:
    return regexp_extract("_metadata.file_path", f".*/{partition_column}=([^/]*)/", 1)


@dataclass
class VersionedTable:
    """A merge-on-read table made up of the latest full snapshot and the deltas written after it.

    With a `key`, a delta replaces earlier rows with the same key; without one it appends rows. Rows
    are sorted by `sort_by` (the key by default) to enable data skipping. Only one writer at a time
    is supported: it lists the directory once and then tracks its own writes in memory.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None
    key: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    fold_size: int = 16
    _live: list[str] | None = field(default=None, init=False)
    _last_number: int = field(default=0, init=False)

    def started_versions(self) -> list[str]:
        """List all version directories, including uncommitted ones, oldest first."""
        return HadoopFiles(self.spark).matching(
            f"{self.path}/v{'[0-9]' * VERSION_DIGITS}-*"
        )

    def live_versions(self, as_of: str | None = None) -> list[str]:
        """List the committed versions that form the current or `as_of` snapshot, oldest first."""
        if as_of is None and self._live is not None:
            return list(self._live)
        fs, live = HadoopFiles(self.spark), []
        upper_bound = _version_number(as_of) + 1 if as_of else 10**VERSION_DIGITS
        for version in reversed(self.started_versions()):
            if _version_number(version) < upper_bound and fs.is_file(
                f"{self.path}/{version}/_SUCCESS"
            ):
                live.append(version)
                upper_bound = _oldest_covered_version(version)
        return live[::-1]

    def read(self, as_of: str | None = None, where: Column | str = "true") -> DataFrame:
        """Read the current or `as_of` snapshot, filtered by the key predicate `where`."""
        versions = self.live_versions(as_of)
        if not self.key or len(versions) < 2:
            return self.read_versions(*versions).filter(where)
        if _version_kind(versions[0]) != FULL:
            return self._latest_changes(versions).filter(where)
        changed_keys = with_join_hint(
            self.read_versions(*versions[1:]).filter(where).select(*self.key)
        )
        unchanged = self.read_versions(versions[0]).join(
            changed_keys, list(self.key), "left_anti"
        )
        return self._latest_changes(versions[1:]).unionByName(unchanged).filter(where)

    def read_versions(self, *versions: str) -> DataFrame:
        """Read the given versions as written, without merging by key."""
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.path}/{version}" for version in versions]
        reader = self.spark.read.format(self.file_format)
        if self.partition_by and len(versions) > 1:
            # Partition discovery requires a single root, so parse the values from the file paths.
            df = reader.load(paths, schema=self.schema, recursiveFileLookup=True)
            return df.withColumns(
                {name: _partition_value_from_path(name) for name in self.partition_by}
            )
        return reader.load(paths, schema=self.schema)

    def replace(self, df: DataFrame) -> str:
        """Write `df` as a new full snapshot and return the version name."""
        return self._write(df, FULL)

    def upsert(self, df: DataFrame) -> list[str]:
        """Upsert by key and return the new version in a list, or an empty list if `df` is empty.

        This is idempotent. It never rewrites the full snapshot; see `compact`.
        """
        with cached(df):
            return [self.add_change(df)] if df.count() else []

    def add_change(self, df: DataFrame) -> str:
        """Upsert a DataFrame known to be non-empty, avoiding the caching that `upsert` needs."""
        version = self._write(df, CHANGE_KINDS[0])
        for kind, next_kind in zip(CHANGE_KINDS, CHANGE_KINDS[1:]):
            deltas = [
                name for name in self.live_versions() if _version_kind(name) == kind
            ]
            if len(deltas) < self.fold_size:
                break
            label = (
                f"{next_kind}-{_oldest_covered_version(deltas[0]):0{VERSION_DIGITS}d}"
            )
            self._write(self._latest_changes(deltas), label)
        return version

    def compact(self) -> None:
        """Rewrite the table as a single full snapshot if it has any live deltas."""
        if any(_version_kind(version) != FULL for version in self.live_versions()):
            self.replace(self.read())

    def append_batch(self, df: DataFrame, batch_id: int) -> str:
        """Append a micro-batch unless it was the last one committed; return its version name."""
        self._become_writer()
        label = f"batch-{batch_id}"
        if not (self._live and self._live[-1].endswith(label)):
            return self._write(df, label)
        # A replayed batch must still be fully evaluated, or the state store would miss its updates.
        df.write.format("noop").mode("append").save()
        return self._live[-1]

    def bookmark(self, name: str, version: str) -> None:
        """Atomically point a named bookmark at a version by adding an empty, numbered file."""
        sequence_number = len(self._marks(name)) + 1
        HadoopFiles(self.spark).mark(
            f"{self.path}/_{name}/{sequence_number:0{VERSION_DIGITS}d}-{version}"
        )

    def bookmarked(self, name: str) -> str | None:
        """Return the version that a bookmark points to, or None if it was never set."""
        markers = self._marks(name)
        return markers[-1].partition("-")[2] if markers else None

    def _marks(self, name: str) -> list[str]:
        return HadoopFiles(self.spark).matching(f"{self.path}/_{name}/[0-9]*")

    def _latest_changes(self, versions: list[str]) -> DataFrame:
        changes = self.read_versions(*versions)
        if len(versions) == 1:
            return changes
        changes_with_path = changes.withColumn("written_to", col("_metadata.file_path"))
        return top_n_per_key(changes_with_path, self.key, "written_to").drop(
            "written_to"
        )

    def _become_writer(self) -> None:
        if self._live is None:
            self._last_number = max(
                map(_version_number, self.started_versions()), default=0
            )
            self._live = self.live_versions()

    def _write(self, df: DataFrame, label: str) -> str:
        self._become_writer()
        self._last_number += 1
        version = f"v{self._last_number:0{VERSION_DIGITS}d}-{label}"
        if sort_columns := self.sort_by or self.key:
            df = cluster_for_write(df, sort_columns)
        # Reserve the version directory so that even a write that fails early is recorded.
        HadoopFiles(self.spark).mark(f"{self.path}/{version}/_STARTED")
        writer = (
            df.write.format(self.file_format).options(**WRITE_OPTIONS).mode("append")
        )
        writer.save(
            f"{self.path}/{version}", partitionBy=list(self.partition_by) or None
        )
        while self._live and _version_number(self._live[-1]) >= _oldest_covered_version(
            version
        ):
            self._live.pop()
        self._live.append(version)
        return version
