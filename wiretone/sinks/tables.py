"""Versioned Parquet tables that store each write in a numbered subdirectory.

A write becomes visible only after Spark has committed it, so readers never see partial writes.
Versions that already exist are skipped, which makes replaying a streaming micro-batch idempotent.
Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiretone import folders
from wiretone.operators.joins import broadcast_if_small
from wiretone.operators.ordered import get_latest_records

NO_VERSION = -1

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class _BatchOutput(NamedTuple):
    version: int
    kind: str
    path: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def version(self) -> int:
        """Return the latest committed version, or `NO_VERSION` before the first write."""
        return next((output.version for output in self._newest_first()), NO_VERSION)

    def _newest_first(self) -> Iterator[_BatchOutput]:
        """Yield committed writes, newest first. A snapshot precedes its version's changes."""
        for name in folders.iter_completed_outputs(self.spark, self.path):
            version, kind, _ = name.split("-")
            yield _BatchOutput(int(version), kind, f"{self.path}/{name}")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{version:012d}-{kind}-{uuid.uuid4().hex}")

    def _load(self, outputs: Sequence[_BatchOutput], schema: str) -> DataFrame:
        return _read_folders(self.spark, [output.path for output in outputs], schema)


class AppendTable(_VersionedTable):
    """An append-only table that writes each versioned batch exactly once."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows, unless the table is already at or past `version`."""
        if version > self.version():
            self._write(df.select(*self.columns), version, _CHANGES)

    def versions(self) -> set[int]:
        """Return the versions of all committed batches."""
        return {output.version for output in self._newest_first()}

    def read(self, versions: Container[int] | None = None) -> DataFrame:
        """Read all committed batches, or only those in `versions`."""
        batches = self._newest_first()
        selected_batches = [
            batch for batch in batches if versions is None or batch.version in versions
        ]
        return self._load(selected_batches, self.schema)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, where each merge writes only the changed rows.

    Reads apply the changes on top of the latest snapshot. After `compact_after` merges, the table
    is compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._compact_after = compact_after
        self._change_schema = f"{schema}, _version bigint, _deleted boolean"

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot of a new table."""
        if self.version() != NO_VERSION:
            raise FileExistsError(self.path)
        self._write(df.select(*self.columns), version, _SNAPSHOT)

    def merge(
        self,
        changes_df: DataFrame,
        delete_if: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert one row per key, or delete the key where `delete_if` is true.

        This is a no-op if `version` is given and the table is already at or past it.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        is_deleted = (
            F.lit(False) if delete_if is None else F.coalesce(delete_if, F.lit(False))
        )
        metadata_cols = [
            F.lit(version).cast("long").alias("_version"),
            is_deleted.alias("_deleted"),
        ]
        self._write(changes_df.select(*self.columns, *metadata_cols), version, _CHANGES)
        if len(self._layers(version)[1]) >= self._compact_after:
            self._write(self.read(version), version, _SNAPSHOT)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of `version`."""
        snapshot, deltas = self._layers(version)
        snapshot_df = self._load(snapshot, self.schema)
        if not deltas:
            return snapshot_df
        changes_df = self._load(deltas, self._change_schema)
        latest_changes_df = (
            get_latest_records(changes_df, self.keys, ["_version"])
            if len(deltas) > 1
            else changes_df
        )
        upserts_df = latest_changes_df.filter(~F.col("_deleted")).select(*self.columns)
        if not snapshot:
            return upserts_df
        changed_keys_df = changes_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        return snapshot_df.join(
            broadcast_if_small(changed_keys_df), join_condition, "left_anti"
        ).unionByName(upserts_df)

    def changed_keys(self, after: int, through: int) -> DataFrame:
        """Return the keys merged in versions (`after`, `through`], possibly with duplicates."""
        newer_outputs = takewhile(
            lambda output: output.version > after, self._newest_first()
        )
        deltas = [
            output
            for output in newer_outputs
            if output.kind == _CHANGES and output.version <= through
        ]
        return self._load(deltas, self._change_schema).select(*self.keys)

    def _layers(
        self, version: int | None
    ) -> tuple[list[_BatchOutput], list[_BatchOutput]]:
        """Return the latest snapshot, if any, and the changes after it, as of `version`."""
        deltas = []
        for output in self._newest_first():
            if version is None or output.version <= version:
                if output.kind == _SNAPSHOT:
                    return [output], deltas
                deltas.append(output)
        return [], deltas


class PeriodTable:
    """An append-only table partitioned by period, so reads scan only the requested partitions.

    Each batch writes a subdirectory in each of its period partitions, then creates a commit marker
    under its version. Only committed subdirectories are visible. No operation lists all batches,
    so the cost of a call does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._finished: dict[int, str] = {}

    def append(self, df: DataFrame, period: Column, version: int) -> None:
        """Append the rows partitioned by `period`, unless `version` is already committed."""
        if self._write_of(version) is not None:
            return
        write_id = f"{version:012d}-{uuid.uuid4().hex}"
        columns = StructType.fromDDL(self.schema).names
        output_df = df.select(
            *columns, period.alias("period"), F.lit(write_id).alias("write")
        )
        writer = output_df.hint("rebalance", "period").write.partitionBy(
            "period", "write"
        )
        writer.mode("append").parquet(f"{self.path}/rows")
        folders.touch(self.spark, f"{self.path}/marks/{version:012d}/{write_id}")

    def periods(self) -> list[int]:
        """Return the periods that have a partition directory, in ascending order."""
        partition_specs = (
            name.partition("=")
            for name in folders.list_names(self.spark, f"{self.path}/rows")
        )
        return sorted(
            int(value) for key, _, value in partition_specs if key == "period"
        )

    def read(
        self,
        periods: Iterable[int] | None = None,
        versions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the committed batches, optionally filtered by `periods` and `versions`."""
        selected_paths = []
        for period in self.periods() if periods is None else periods:
            partition_dir = f"{self.path}/rows/period={period}"
            for name in folders.list_names(self.spark, partition_dir):
                write_id = name.removeprefix("write=")
                version = int(write_id.partition("-")[0])
                if (versions is None or version in versions) and self._write_of(
                    version
                ) == write_id:
                    selected_paths.append(f"{partition_dir}/{name}")
        return _read_folders(self.spark, selected_paths, self.schema)

    def _write_of(self, version: int) -> str | None:
        """Return the ID of the committed write attempt for `version`, or None if there is none."""
        if version not in self._finished:
            if commit_markers := folders.list_names(
                self.spark, f"{self.path}/marks/{version:012d}"
            ):
                self._finished[version] = commit_markers[0]
        return self._finished.get(version)


def _read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    if not paths:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
        return spark.range(1).select(*null_cols).limit(0)
    return spark.read.schema(schema).parquet(*paths)
