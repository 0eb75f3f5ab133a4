"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway, and appending to it duplicates
them if a batch is replayed. Every write therefore goes to a new subfolder, and is committed by
publishing a small version file that lists the table's current folders::

    readings/_versions/2.json
    readings/write=5f0c1e/tm_month=2024-10-01/part-00000.parquet

Files are never modified or deleted once written, so a job can read the table it is overwriting.
"""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wattledger.sources.folders import Folder
from wattledger.sources.layout import SMALL_FILE_BYTES, Layout
from wattledger.sources.versions import (
    Version,
    load_version,
    get_latest_version_number,
    save_version,
)


class Batch(NamedTuple):
    """A writer ID and batch number. A table applies each batch at most once."""

    writer: str
    number: int


class Table:
    """A stored table, pinned to the version this instance last opened or committed.

    Appends and folder-level rewrites are committed on top of concurrent writes. A conflicting
    write that would undo another writer's changes raises `FileExistsError`.
    `layout` only applies to a new table; an existing table keeps its stored layout.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        latest_number = get_latest_version_number(self._folder)
        self.version = (
            self.version_at(latest_number) if latest_number else Version(0, layout)
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.version.number > 0

    @property
    def columns(self) -> list[str]:
        """The table's column names, excluding the partition column."""
        return self._schema_of(self.version).names

    def reopened(self) -> "Table":
        """Return a new instance at the latest version, including other writers' commits."""
        return Table(self.spark, self.path, self.version.layout)

    def version_at(self, number: int) -> Version:
        """Load the version with the given number."""
        return load_version(self._folder, number)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return (
            batch is not None
            and self.version.batches.get(batch.writer, -1) >= batch.number
        )

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table with the partition column appended, to allow partition pruning.

        For time-partitioned tables, folders entirely outside the time range are never listed.
        """
        time_range = (since, until) if self.version.layout.grain else ()
        return self._scan(self.version.folders_of(self.version.partitions(*time_range)))

    def rows(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default), without the partition column."""
        version = self.version
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        return self.rows_in(folders)

    def rows_in(self, folders: Collection[str]) -> DataFrame:
        """Read the given current, staged or historical folders, without the partition column."""
        return self._scan(folders).drop(self.version.layout.partition_column)

    def small_and_large(self, folders: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Split the result of `rows_in` into rows from small files and rows from large files."""
        df = self.rows_in(folders)
        is_small = (
            F.col("_metadata.file_size") < SMALL_FILE_BYTES if folders else F.lit(True)
        )
        return df.filter(is_small), df.filter(~is_small)

    def appended_since(self, previous: Version) -> DataFrame | None:
        """Return the rows appended since a previous version, or None if any rows were replaced."""
        old_folders = set(previous.folders)
        new_folders = set(self.version.folders)
        return (
            self._scan(new_folders - old_folders)
            if old_folders <= new_folders
            else None
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if not self.exists:
            self._publish(self._reshaped(schema))
        return self

    def add_column(
        self, name: str, type_ddl: str, derived_as: str | None = None
    ) -> None:
        """Add a column without rewriting data. Adding an identical column again is a no-op.

        The column is null for existing rows, unless the SQL expression `derived_as` is given,
        in which case it is computed on read for all rows.
        """
        schema = self._schema_of(self.version)
        data_type = DataType.fromDDL(type_ddl)
        if name in schema.names:
            if (schema[name].dataType, self.version.derived.get(name)) != (
                data_type,
                derived_as,
            ):
                raise ValueError(f"the table has a different column {name} already")
            return
        # Validate the expression now so that an invalid one cannot break every later read.
        self.rows_in([]).selectExpr(f"CAST({derived_as or 'NULL'} AS {type_ddl})")
        derived = self.version.derived | ({name: derived_as} if derived_as else {})
        self._publish(
            replace(self._reshaped(schema.add(name, data_type)), derived=derived)
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, **metrics: Column
    ) -> list[str]:
        """Append rows, matching columns by name, and return the new folders.

        Missing columns are filled with null; unknown columns raise an error. `metrics` are
        aggregates computed over the written rows and stored in the version's `notes`.
        """
        if self.has_applied(batch):
            return []
        added = self.create(df.schema).stage(df)
        notes = {}
        if metrics:
            agg_exprs = (metric.alias(name) for name, metric in metrics.items())
            notes = self.rows_in(added).agg(*agg_exprs).first().asDict()
        self.commit(added, batch=batch, **notes)
        return added

    def replace(self, df: DataFrame, batch: Batch | None = None, **notes: Any) -> None:
        """Overwrite the table's data and schema. Fails on any concurrent commit."""
        if not self.has_applied(batch):
            version = self._reshaped(df.schema)
            self._publish(
                version, self._write(df, version), version.folders, batch, notes
            )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, **notes: Any
    ) -> None:
        """Overwrite `partitions`, even those with no new rows. Fails on any concurrent commit."""
        removed = self.version.folders_of(partitions)
        self._publish(self.version, self.stage(df), removed, notes=notes)

    def stage(self, df: DataFrame, in_place: DataFrame | None = None) -> list[str]:
        """Write rows to new folders, which are not part of the table until committed.

        `in_place` holds rows from the table's own large files, which are written without a shuffle.
        """
        return self._write(df, self.version, in_place)

    def commit(
        self,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        batch: Batch | None = None,
        **notes: Any,
    ) -> None:
        """Atomically add and remove folders, retrying on top of concurrent commits.

        Fails if another writer changed the schema, a note being updated or a folder being removed.
        """
        base = self.version
        notes = {
            name: value
            for name, value in notes.items()
            if base.notes.get(name) != value
        }
        while not self.has_applied(batch):
            try:
                return self._publish(self.version, added, removed, batch, notes)
            except FileExistsError:
                latest = self.reopened().version
                notes_changed = any(
                    latest.notes.get(name) != base.notes.get(name) for name in notes
                )
                if (
                    notes_changed
                    or latest.schema != base.schema
                    or set(removed) - set(latest.folders)
                ):
                    raise
                self.version = latest

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return the folders referenced only by expired versions, for a retention job to delete."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        min_retained = max(self.version.number - keep_versions + 1, 1)
        older = {
            f
            for number in range(1, min_retained)
            for f in self.version_at(number).folders
        }
        unused = older - set(self.version_at(min_retained).folders)
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _schema_of(self, version: Version) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(version.schema)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        layout = self.version.layout
        schema = self._schema_of(self.version).add(
            layout.partition_column, layout.partition_type
        )
        if not folders:
            return _align_to_schema(self.spark.range(0).drop("id").limit(0), schema)
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{name}" for name in sorted(folders))).drop(
            "write"
        )
        for name, expression in self.version.derived.items():
            df = df.withColumn(name, F.expr(expression).cast(schema[name].dataType))
        return df

    def _reshaped(self, schema: StructType) -> Version:
        """Return this version with a new schema. A new table must not shadow existing files."""
        version = self.version
        parquet_name = f"{self.path.rpartition('/')[2]}.parquet"
        if not self.exists and any(
            not name.startswith("write=") for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not part of a table"
            )
        if not self.exists and self._folder.has(f"../{parquet_name}"):
            raise FileExistsError(
                f"{self.path} would hide {parquet_name}; copy that to a new folder"
            )
        data_schema = StructType(
            [c for c in schema if c.name != version.layout.partition_column]
        )
        derived = {
            name: sql
            for name, sql in version.derived.items()
            if name in data_schema.names
        }
        return replace(version, schema=data_schema.jsonValue(), derived=derived)

    def _write(
        self, df: DataFrame, version: Version, in_place: DataFrame | None = None
    ) -> list[str]:
        partition_column = version.layout.partition_column
        write_dir = f"write={uuid.uuid4().hex}"
        df = _align_to_schema(df.drop(partition_column), self._schema_of(version))
        df = version.layout.arrange(df, in_place)
        df.write.partitionBy(partition_column).parquet(f"{self.path}/{write_dir}")
        return [f"{write_dir}/{name}" for name in self._folder.names(write_dir)]

    def _publish(
        self,
        base: Version,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        batch: Batch | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        removed_set = set(removed)
        version = replace(
            base,
            number=base.number + 1,
            folders=[
                *(folder for folder in base.folders if folder not in removed_set),
                *added,
            ],
            batches=base.batches | ({batch.writer: batch.number} if batch else {}),
            notes=base.notes | (notes or {}),
        )
        save_version(self._folder, version)
        self.version = version


def create_or_replace_table(
    df: DataFrame, path: str, layout: Layout = Layout()
) -> Table:
    """Create or replace the table at `path` with the contents of `df`."""
    table = Table(df.sparkSession, path, layout)
    table.replace(df)
    return table


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match `schema`, filling missing columns with null."""
    input_columns = set(df.columns)
    unknown_columns = sorted(input_columns - set(schema.names))
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[c.name]} AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )
