"""Versioned, append-only and partitioned tables that let jobs be safely stopped and rerun.

Each table is a plain directory of Parquet or CSV files, reads as empty before its first write,
and does not support concurrent writers.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)

from claimlens.schema import Schema, to_ddl
from claimlens.sources import folders
from claimlens.sources.inputs import records_to_dataframe

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class _Table:
    """Base table. ``stored_names`` maps ``schema`` columns to names used only in the files."""

    spark: SparkSession
    path: str
    schema: Schema
    stored_names: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def frame(self, *records: dict) -> DataFrame:
        """Create a DataFrame from ``records`` with this table's schema."""
        return records_to_dataframe(self.spark, records, self.schema)

    def padded(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with any missing table columns added as nulls."""
        return self.frame().unionByName(df, allowMissingColumns=True)

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.schema.items()
        )
        return df.selectExpr(*casts)

    def _stored_schema(self) -> Schema:
        return {
            self.stored_names.get(name, name): dtype
            for name, dtype in self.schema.items()
        }

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.toDF(*self._stored_schema()).write.format("parquet")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _load(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return self.frame()
        reader = self._reader().schema(to_ddl(self._stored_schema())).options(**options)
        name_pairs = zip(self._stored_schema(), self.schema)
        return reader.load(paths).selectExpr(
            *(f"`{stored_name}` AS `{name}`" for stored_name, name in name_pairs)
        )


class _NumberedTable(_Table):
    """A table where each write gets a new numbered directory, committed by its ``_SUCCESS`` file."""

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return self.last_write() is not None

    def last_write(self) -> str | None:
        """Return the directory name of the latest committed write, if any."""
        return next(filter(self._is_finished, reversed(self._writes())), None)

    def _writes(self) -> list[str]:
        return [
            name
            for name in folders.list_folder(self.spark, self.path)
            if name.isdigit()
        ]

    def _is_finished(self, write_id: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{write_id}/_SUCCESS")

    def _write_next(self, df: DataFrame) -> None:
        next_id = max(map(int, self._writes()), default=0) + 1
        writer = self._writer(self._conform(df))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(f"{self.path}/{next_id:09d}")


class VersionedTable(_NumberedTable):
    """A table replaced atomically: readers see the previous version until the next is committed."""

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        latest_version = self.last_write()
        return self._load([f"{self.path}/{latest_version}"] if latest_version else [])

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the table and read it back."""
        self._write_next(df)
        return self.read()

    def read_or_publish(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first publishing the result of ``compute`` if no version exists."""
        return self.read() if self.exists() else self.publish(compute())

    def replace_where(self, condition: Column, df: DataFrame) -> DataFrame:
        """Publish a new version in which ``df`` replaces the rows matching ``condition``."""
        return self.publish(self.read().filter(~condition).union(self._conform(df)))


class AppendTable(_NumberedTable):
    """An append-only table with atomic appends."""

    def read(self) -> DataFrame:
        """Read the rows from all committed appends."""
        committed_ids = filter(self._is_finished, self._writes())
        return self._load([f"{self.path}/{write_id}" for write_id in committed_ids])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write_next(df)

    def append_new(self, df: DataFrame, *key_cols: str) -> None:
        """Append the rows of ``df`` that match no existing row on ``key_cols``."""
        self.append(df.join(self.read(), list(key_cols), "left_anti"))


@dataclass(frozen=True)
class PartitionedTable(_Table):
    """A table whose partitions (e.g. by day, run or file) are overwritten independently.

    The first column must be non-null in data rows; a null marks a placeholder row.
    """

    by: tuple[str, ...]

    def has(self, value: object) -> bool:
        """Return whether a directory exists for ``value`` of the first partition column."""
        return folders.exists(self.spark, self._folder_of(value))

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read all partitions, or only the given values of the first partition column.

        Unlike a filter, ``partition_values`` also avoids listing files in the other partitions.
        """
        paths = (
            [self.path]
            if partition_values is None
            else map(self._folder_of, partition_values)
        )
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        first_col = next(iter(self.schema))
        return self._load(existing_paths, basePath=self.path).filter(
            f"{first_col} IS NOT NULL"
        )

    def replace(self, df: DataFrame, redone: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``redone`` holds the partition values of everything the job processed. Dynamic partition
        overwrite only replaces partitions that receive rows, so an existing partition that is now
        empty is overwritten with one placeholder row of nulls, which ``read`` filters out.
        """
        df = self._conform(df)
        if redone is not None and folders.exists(self.spark, self.path):
            existing_paths = self._partition_folders()
            empty_partitions_df = redone.select(*self.by).subtract(df.select(*self.by))
            placeholders = (
                partition.asDict()
                for partition in empty_partitions_df.toLocalIterator()
                if self._folder_of(*partition) in existing_paths
            )
            df = df.union(self.frame(*placeholders))
        writer = self._writer(df).partitionBy(*self.by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def _partition_folders(self) -> set[str]:
        paths = {self.path}
        for _ in self.by:
            paths = {
                f"{parent}/{name}"
                for parent in paths
                for name in folders.list_folder(self.spark, parent)
            }
        return paths

    def _folder_of(self, *values: object) -> str:
        def escape_value(value: object) -> str:
            return _ESCAPED_IN_FOLDER_NAMES.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )

        segments = (
            f"{column}={escape_value(value)}" for column, value in zip(self.by, values)
        )
        return "/".join([self.path, *segments])


class CsvTable(PartitionedTable):
    """A partitioned CSV table with headers that round-trips strings losslessly.

    Nulls are written as empty fields and empty strings as ``""``.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).format("csv").options(**CSV_DIALECT)

    def _reader(self) -> DataFrameReader:
        # Spark reads both missing fields and any text equal to nullValue as null. Use a random
        # nullValue that won't occur in the data so that quoted empty strings are not read as null.
        return self.spark.read.format("csv").options(
            **CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex
        )
