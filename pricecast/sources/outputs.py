"""Versioned output tables that can be overwritten safely.

Spark's ``overwrite`` mode deletes before it writes, so a job that fails in between loses the table,
and a job cannot overwrite a table it is reading. Here each write goes to a new ``version=...`` folder and then
commits a manifest of the table's current folders, so neither readers nor writers need to list older versions.
Nothing is ever deleted; retention is left to the storage owner.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from pricecast.sources import filesystem
from pricecast.sources.formats import PARQUET, FileFormat

_log = logging.getLogger(__name__)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class OutputTable:
    """A versioned table that supports one writer at a time.

    Without ``partition_by``, a write overwrites the whole table. With it, a write is a dynamic partition
    overwrite on the first partition column. ``schema`` includes the partition columns.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    file_format: FileFormat = PARQUET

    def write(
        self, rows: DataFrame, version: int | None = None, replaces: Iterable = ()
    ) -> "OutputTable":
        """Commit the rows as the next version, or as an explicit ``version`` such as a streaming batch id.

        Partitions listed in ``replaces`` are overwritten even if ``rows`` has no data for them.
        """
        n_manifests, latest_version, folders = self._state()
        new_version = latest_version + 1 if version is None else version
        rows = rows if self.schema is None else rows.select(*self.schema.names)
        writer = self.file_format.writer(rows).partitionBy(*self.partition_by)
        version_dir = f"version={new_version:010d}_{uuid.uuid4().hex[:8]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/{version_dir}"
        )
        for value in replaces:
            folders.pop(_partition_key(value), None)
        manifest = json.dumps(
            [
                max(latest_version, new_version),
                folders | dict(self._listed(version_dir)),
            ]
        )
        filesystem.write_text(self.spark, self._manifest(n_manifests), manifest)
        _log.info("published %s/%s", self.path, version_dir)
        return self

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally pruned to values of the first partition column."""
        folders = self.current_folders(partitions)
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        options = {"basePath": self.path} if self.partition_by else {}
        df = self.file_format.read(self.spark, folders, self.schema, **options)
        return (
            df.drop("version") if self.schema is None else df.select(*self.schema.names)
        )

    def read_matching(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Read the partitions, such as dates or weeks, that occur in ``rows``; other partitions are not scanned."""
        values = [row[0] for row in rows.select(partition_column).distinct().collect()]
        if partition_column == self.partition_by[0]:
            return self.read(values)
        return self.read().filter(
            col(partition_column).isin(values)
            | (isnull(partition_column) & lit(None in values))
        )

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._state()[1]

    def current_folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the folders of the current snapshot, for tools that read files directly."""
        folders = self._state()[2]
        keys = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(_partition_key, partitions)
        )
        return sorted(f"{self.path}/{folders[key]}" for key in keys)

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by newer versions; they can be deleted once no job is reading them."""
        _, latest_version, folders = self._state()
        superseded = {
            folder
            for _, folder in self._listed()
            if _parse_version_number(folder) <= latest_version
        } - set(folders.values())
        return [f"{self.path}/{folder}" for folder in sorted(superseded)]

    def _state(self) -> tuple[int, int, dict[str, str]]:
        """Return the manifest count (by binary search), the latest version and each partition's current folder."""

        def is_missing(index: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        n_manifests = bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_missing
        )
        for index in reversed(range(n_manifests)):
            # An interrupted write leaves a truncated manifest.
            with suppress(json.JSONDecodeError):
                return n_manifests, *json.loads(
                    filesystem.read_text(self.spark, self._manifest(index))
                )
        listing = self._listed()
        return (
            n_manifests,
            _parse_version_number(listing[-1][1]) if listing else -1,
            dict(listing),
        )

    def _manifest(self, index: int) -> str:
        return f"{self.path}/_manifests/{index:010d}.json"

    def _listed(self, version_glob: str = "version=*") -> list[tuple[str, str]]:
        """List ``(partition value, relative folder)`` pairs for completed writes, oldest first."""
        completed_versions = [
            basename(dirname(marker))
            for marker in filesystem.glob(
                self.spark, f"{self.path}/{version_glob}/_SUCCESS"
            )
        ]
        if not self.partition_by:
            return [("", version) for version in completed_versions]
        return [
            (
                unquote(basename(folder).partition("=")[2]),
                f"{version}/{basename(folder)}",
            )
            for version in completed_versions
            for folder in filesystem.glob(
                self.spark, f"{self.path}/{version}/{self.partition_by[0]}=*"
            )
        ]


def _partition_key(value: object) -> str:
    return _NULL_PARTITION if value in (None, "") else str(value)


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix("version=").partition("_")[0])


def publish(rows: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back with the same schema."""
    return (
        OutputTable(rows.sparkSession, path, rows.schema, file_format=file_format)
        .write(rows)
        .read()
    )
