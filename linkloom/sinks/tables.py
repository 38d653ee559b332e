"""Parquet tables with atomic commits, for jobs that may be interrupted at any time.

Each change is staged in a new directory under ``data/`` and then committed by a small manifest under
``versions/``, which lists the table's directories and the writer's progress. A failure before the manifest
is written leaves the table unchanged. Each table supports one writer at a time, and files are never deleted.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.operators.ordering import first_per_group
from linkloom.runtime import files
from linkloom.runtime.scratch import snapshot

# Maximum number of keys to look up with a pushed-down filter that uses Parquet indexes.
_MAX_POINT_LOOKUPS = 256


def _parse_generation(folder: str) -> int:
    return int(folder.partition(".")[2] or 0)


def _is_one_of(column: Column, values: Sequence[Any]) -> Column:
    """Build a balanced OR of equality checks, which allows per-value Parquet page skipping, unlike a long ``isin``."""
    if len(values) <= 1:
        return column == values[0] if values else F.lit(False)
    return _is_one_of(column, values[::2]) | _is_one_of(column, values[1::2])


class VersionedTable:
    """A table supporting append and overwrite, pinned to the version this instance opened or last wrote.

    Given a ``schema``, the table reads as empty until its first version is published. Whenever a generation
    reaches ``compact_after`` directories, they are compacted into one directory of the next generation.
    Both the directory count and write amplification therefore grow logarithmically with the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = "",
        partition_by: Sequence[str] = (),
        compact_after: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.version = 0
        self.folders = []
        self.progress = {}
        self._schema = schema
        if latest_version := self._latest_version():
            self._adopt(files.read_json(spark, self._version_file(latest_version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _adopt(self, manifest: dict[str, Any]) -> None:
        self.version, self.folders, self.progress = (
            manifest["version"],
            manifest["folders"],
            manifest["progress"],
        )
        self._schema = StructType.fromJson(manifest["schema"])

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version > 0

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        if not self._schema:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if not self.exists:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self._rows_in(self.folders)

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        # Spark reads empty-string partition values back as null.
        return df.select(*self._schema.names).fillna("", self.partition_by)

    def stage(self, df: DataFrame, generation: int = 0) -> str:
        """Write ``df`` to a new directory that is not yet visible to readers, and return its name."""
        folder = f"change={uuid.uuid4()}.{generation}"
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        return folder

    def _compacted(self, df: DataFrame, is_all: bool) -> DataFrame:
        """Prepare ``df`` for compaction of the newest directories, or of the whole table if ``is_all``."""
        return df.hint("rebalance", *self.partition_by)

    def stage_merge(self, df: DataFrame) -> list[str]:
        """Stage an append of ``df``, compacting if needed, and return the directories to :meth:`publish`."""
        retained, generation = self.folders, 0
        while sum(
            _parse_generation(folder) == generation for folder in retained
        ) >= max(self.compact_after - 1, 1):
            retained, generation = [
                folder for folder in retained if _parse_generation(folder) > generation
            ], generation + 1
        if to_compact := [folder for folder in self.folders if folder not in retained]:
            df = self._compacted(
                self._rows_in(to_compact).unionByName(df), is_all=not retained
            )
        return [*retained, self.stage(df, generation)]

    def publish(
        self, folders: Sequence[str], schema: StructType, **progress: Any
    ) -> None:
        """Atomically commit ``folders`` as the table's contents and record ``progress``."""
        manifest = {
            "version": self.version + 1,
            "folders": list(folders),
            "progress": {**self.progress, **progress},
            "schema": schema.jsonValue(),
        }
        files.write_json(self.spark, self._version_file(manifest["version"]), manifest)
        self._adopt(manifest)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append ``df`` to the table."""
        self.publish(self.stage_merge(df), df.schema, **progress)

    def append_new(self, df: DataFrame) -> int:
        """Idempotently append the distinct rows of ``df`` not already in the table, and return their count."""
        inserts = snapshot(
            df.distinct().subtract(self.read()) if self.exists else df.distinct()
        )
        if inserts.rows or not self.exists:
            self.append(inserts.df)
        inserts.drop()
        return inserts.rows

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.publish([self.stage(df)], df.schema, **progress)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, which a retention job may delete once they have no readers."""
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in self.folders
        ]


class MergedTable(VersionedTable, ABC):
    """A merge-on-read table with one row per key, where a merge writes only the incoming rows.

    Rows with the same key are combined at read time. Files are sorted by key, so point lookups
    read only a few Parquet pages per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str = "",
        compact_after: int = 8,
    ) -> None:
        super().__init__(spark, path, schema, compact_after=compact_after)
        self.keys = list(keys)

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce stored rows to at most one per key."""

    def _compacted(self, df: DataFrame, is_all: bool) -> DataFrame:
        return self._combine(df.repartitionByRange(*self.keys)).sortWithinPartitions(
            *self.keys
        )

    def stage_merge(self, df: DataFrame) -> list[str]:
        """Stage a merge of ``df``, sorting each partition by key, and return the directories to :meth:`publish`."""
        return super().stage_merge(df.sortWithinPartitions(*self.keys))

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``lookup_keys`` on the leading key columns."""
        df = super().read()
        if not self.exists:
            return df
        if lookup_keys is not None:
            key_values = [
                row[0]
                for row in lookup_keys.select(self.keys[0])
                .distinct()
                .take(_MAX_POINT_LOOKUPS + 1)
            ]
            if len(key_values) <= _MAX_POINT_LOOKUPS:
                df = df.filter(_is_one_of(F.col(self.keys[0]), key_values))
            df = df.join(
                lookup_keys.distinct(), lookup_keys.columns, "left_semi"
            ).select(*df.columns)
        return self._combine(df)


class KeyedTable(MergedTable):
    """A merge-on-read table that keeps the latest row for each key."""

    def _combine(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, [F.desc("_version")])

    def _compacted(self, df: DataFrame, is_all: bool) -> DataFrame:
        # Keep tombstones until a full compaction, since older directories may still contain the deleted keys.
        return super()._compacted(df, is_all).filter(~(F.col("_deleted") & is_all))

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching ``lookup_keys`` on the leading key columns."""
        df = super().read(lookup_keys)
        return (
            df.filter(~F.col("_deleted")).drop("_version", "_deleted")
            if self.exists
            else df
        )

    def merge(
        self, df: DataFrame, delete_where: Column | bool = False, **progress: Any
    ) -> None:
        """Upsert ``df``, which must have one row per key; rows matching ``delete_where`` are deleted instead."""
        changes = df.withColumns(
            {"_version": F.lit(self.version + 1), "_deleted": F.lit(delete_where)}
        )
        self.publish(self.stage_merge(changes), changes.schema, **progress)
