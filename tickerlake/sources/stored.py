"""Versioned Parquet tables with atomic writes.

Spark cannot overwrite a directory it is reading from, and an interrupted overwrite loses the existing data.
Each write therefore goes to a new version directory, which is committed by its ``_SUCCESS`` marker::

    prices/00000001-full/      superseded
    prices/00000002-full/      active: the latest committed full snapshot
    prices/00000003-append/    active: committed after that snapshot

Files are never renamed or deleted, which suits object stores and is safe for concurrent readers. Each table
supports one writer at a time. Writes affect only their input rows; only ``compact`` consolidates versions.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickerlake.functions.sql import literal, quoted
from tickerlake.operators.dedupe import first_per_key
from tickerlake.operators.partitioning import repartition_by_row_count
from tickerlake.session import create_small_dataframe
from tickerlake.sources import filesystem

log = logging.getLogger(__name__)

_VERSION_NAME = re.compile(r"\d{8}-(full|append|patch|drop)")

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

ROWS_PER_COMPACTED_FILE = 4_000_000

# Maximum number of keys to push down as an IN filter. Larger key sets use a join, with the same result.
_MAX_LISTED_KEYS = 1000


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


class VersionedDirectory:
    """Manages the numbered version directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[str]:
        """Return the paths of the active versions, oldest first."""
        active_paths = []
        for name in reversed(self._version_names()):
            if filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                if name.endswith("-drop"):
                    break
                active_paths.append(f"{self.path}/{name}")
                if name.endswith("-full"):
                    break
        return active_paths[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy may delete."""
        active_paths = self.versions()
        version_paths = (f"{self.path}/{name}" for name in self._version_names())
        return [
            version_path
            for version_path in version_paths
            if active_paths and version_path < active_paths[0]
        ]

    def exists(self) -> bool:
        """Return whether the table has an active committed version."""
        return bool(self.versions())

    def _version_names(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.path)
        for name in names:
            if not _VERSION_NAME.fullmatch(name):
                raise OSError(f"{self.path} is not a stored table: it holds {name!r}")
        return names

    def _next_folder(self, version_type: str) -> str:
        names = self._version_names()
        next_version = int(names[-1].partition("-")[0]) + 1 if names else 1
        return f"{self.path}/{next_version:08d}-{version_type}"

    def _write(
        self,
        writer: DataFrameWriter,
        version_type: str,
        file_format: str = "parquet",
        mark: bool = True,
    ) -> str:
        version_path = self._next_folder(version_type)
        writer.option(SUCCESS_MARKER_SETTING, mark).save(version_path, file_format)
        return version_path


class _ParquetTable(VersionedDirectory, ABC):
    """Base class for versioned Parquet tables. If ``schema`` is omitted, it is inferred from the files."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path)
        self.schema = schema

    def compact(self) -> CompactionResult:
        """Atomically rewrite the table into as few files as its size allows, without changing its rows."""
        if not self.exists():
            return CompactionResult(0, 0)
        files_before = self._file_count()
        self._rewrite()
        result = CompactionResult(files_before, self._file_count())
        log.info("compacted %s: %s", self.path, result)
        return result

    def drop(self) -> None:
        """Logically drop the table, leaving its files for a retention policy to delete."""
        if self.exists():
            self._write(self.spark.range(0).write, "drop")

    @abstractmethod
    def _rewrite(self) -> None:
        """Rewrite the current rows as a single full snapshot."""

    def _file_count(self) -> int:
        return sum(
            len(self._read([version_path]).inputFiles())
            for version_path in self.versions()
        )

    def _read(self, paths: Collection[str]) -> DataFrame:
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return create_small_dataframe(self.spark, [], self.schema)


class StoredTable(_ParquetTable):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Return the current rows. A table that was never written reads as empty if it has a declared schema."""
        return self._read(self.versions())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the written rows."""
        version_path = self._write(df.write, "full")
        return self.spark.read.schema(df.schema).parquet(version_path)

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append ``df`` and return the written rows."""
        version_path = self._write(df.write, "append")
        return self.spark.read.schema(df.schema).parquet(version_path)

    def append_if_any(self, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but commit the new version only if it is not empty."""
        version_path = self._write(df.write, "append", mark=False)
        appended_df = self.spark.read.schema(df.schema).parquet(version_path)
        if not appended_df.isEmpty():
            filesystem.touch(self.spark, f"{version_path}/_SUCCESS")
        return appended_df

    def writes(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per active version, newest first."""
        return (
            self._read([version_path]) for version_path in reversed(self.versions())
        )

    def _rewrite(self) -> None:
        df = self.read()
        self.replace(df.repartition(df.count() // ROWS_PER_COMPACTED_FILE + 1))


class MergeOnReadTable(_ParquetTable):
    """A table with one row per ``key``, where upserts write only the changed rows.

    Upserts are appended, and reads deduplicate each key by ``precedence``, falling back to the latest write.
    Compaction discards superseded rows and sorts by key, so selective reads can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        key: Sequence[str],
        precedence: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.precedence = f"{precedence}, _file DESC" if precedence else "_file DESC"

    def revise(self, df: DataFrame) -> DataFrame:
        """Atomically upsert ``df``, which must have at most one row per key, and return the written rows."""
        return self._read([self._write(df.write, "append")])

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those that match ``filter_df`` on the leading key column."""
        version_paths = self.versions()
        leading_key = self.key[0]
        revisions_df = self._read(version_paths)
        if not version_paths:
            return revisions_df
        df = revisions_df.selectExpr("*", "_metadata.file_path AS _file")
        if filter_df is not None:
            keys_df = filter_df.select(leading_key).distinct()
            key_literals = [
                literal(value) for (value,) in keys_df.take(_MAX_LISTED_KEYS + 1)
            ]
            if len(key_literals) <= _MAX_LISTED_KEYS:
                df = df.filter(
                    f"{quoted(leading_key)} IN ({', '.join(key_literals) or 'NULL'})"
                )
            else:
                row_count = revisions_df.count()
                df, keys_df = (
                    repartition_by_row_count(side, [leading_key], row_count)
                    for side in (df, keys_df)
                )
                # Avoid a semi join: Spark may push it below the repartition, adding a shuffle.
                df = df.join(keys_df, leading_key)
        return first_per_key(df, self.key, self.precedence).select(revisions_df.columns)

    def _rewrite(self) -> None:
        self._write(self.read().orderBy(*self.key).write, "full")


class PartitionedTable(_ParquetTable):
    """A table partitioned by an integer expression of its key, so updates rewrite only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str
    ):
        super().__init__(spark, path, schema)
        self.partition = f"coalesce({partition_expr}, 0)"

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.selectExpr(self.partition).distinct().collect()}

    def partition_folders(self) -> dict[int, str]:
        """Map each partition value to the path of its latest version."""
        return {
            int(name.removeprefix("part=")): f"{version_path}/{name}"
            for version_path in self.versions()
            for name in filesystem.list_names(self.spark, version_path)
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``partitions``."""
        partition_paths = self.partition_folders()
        return self._read(
            [
                path
                for part, path in partition_paths.items()
                if partitions is None or part in partitions
            ]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._partitioned(df), "full")

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite only the partitions present in ``df``."""
        self._write(self._partitioned(df), "patch")

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[int]:
        """Overwrite affected partitions with ``merge_fn(existing_df, batch_df)`` and return their partition values."""
        affected_partitions = self.partitions_of(batch_df)
        if affected_partitions:
            self.replace_partitions(merge_fn(self.read(affected_partitions), batch_df))
        return affected_partitions

    def _rewrite(self) -> None:
        self.replace(self.read())

    def _partitioned(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing produces few files per partition while still splitting large partitions across tasks.
        partitioned_df = df.selectExpr("*", f"{self.partition} AS part")
        return partitioned_df.hint("rebalance", "part").write.partitionBy("part")
