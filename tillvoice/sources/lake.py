"""Versioned Parquet or ORC tables with atomic commits.

Overwriting a folder in place exposes partial writes to readers and loses the old data on a crash. Instead, each
change is written to a new folder, and a small numbered manifest lists the folders that make up the table::

    <table>/data/write_id=<id>/[order_year=2024/order_month=3/]part-*
    <table>/superseded/<id>/part-*
    <table>/versions/000000000007.json

Files are never deleted, so readers get snapshot isolation. The scheduler must ensure a single writer per table:
a commit is rejected if another writer committed first, but simultaneous commits may go undetected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillvoice.operators.frames import null_safe_join, create_empty_df
from tillvoice.schemas import PARTITION_COLUMNS, STRING
from tillvoice.sources.folders import Folder
from tillvoice.sources.registrations import update_catalog_locations

CommitMetadata = Mapping[str, Any]

# File formats that round-trip all types and values losslessly. Avro requires the spark-avro package.
TABLE_FORMATS = ("parquet", "orc", "avro")
SMALL_FILE_BYTES = 8 << 20
FILE_PATH_COLUMN = "_file"
WRITE_ID_COLUMN = "write_id"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or table definition is incompatible with a stored table's schema."""


@dataclass(frozen=True)
class Lake:
    """A folder of tables that are named by layer: 'silver.sales' lies in ``<root>/silver/sales``.

    Tables that are written anew get ``table_format``. Without one they keep theirs, and new ones are Parquet.
    """

    spark: SparkSession
    root: str
    table_format: str | None = None

    def __post_init__(self):
        if self.table_format is not None and not _is_format_available(
            self.spark, self.table_format
        ):
            raise ValueError(f"the table format {self.table_format!r} is not available")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            self.path(name),
            PARTITION_COLUMNS.get(name, ()),
            self.table_format,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


class Table:
    """A versioned table at a path, optionally partitioned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        table_format: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.data_path = f"{self.folder.path}/data"
        self.partition_by = partition_by
        self.table_format = table_format

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if the table has never been written."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the folder.
        latest, step = 0, 1
        while self.folder.has(_version_file_path(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self.folder.has(_version_file_path(latest + step)):
                latest += step
        return (
            self.version(latest)
            if latest
            else TableVersion(self, table_format=self.table_format or TABLE_FORMATS[0])
        )

    def version(self, number: int) -> TableVersion:
        manifest = json.loads(self.folder.read_text(_version_file_path(number)))
        return TableVersion(
            self, number, StructType.fromJson(manifest.pop("schema")), **manifest
        )

    def committed(self) -> TableVersion:
        """Return the latest version, raising FileNotFoundError if the table has no commits."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(
                f"no table has been committed at {self.folder.path}"
            )
        return version

    def read(self) -> DataFrame:
        return self.committed().read()

    def overwrite(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        merge_schema: bool = False,
    ) -> TableVersion:
        """Replace all rows. With ``merge_schema``, existing columns missing from ``df`` are kept as nulls."""
        base_version = self.current()
        return base_version.stage(
            _widen_to_schema(df, base_version.schema) if merge_schema else df, notes
        ).commit()

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> TableVersion:
        return self.current().amend(df, notes=notes).commit()

    def replace_partitions(
        self, df: DataFrame, partition_filter: Column
    ) -> TableVersion:
        """Overwrite the partitions matching a predicate on the partition columns, even if ``df`` has no rows for them."""
        base_version = self.committed()
        return base_version.amend(
            df.filter(partition_filter),
            retire=collect_file_paths(
                base_version.read_with_file().filter(partition_filter)
            ),
        ).commit()

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> TableVersion:
        """Compact the small files left by appends and merges into larger ones. Other files are not rewritten."""
        base_version = self.committed()
        files_df = self.spark.read.format("binaryFile").load(
            base_version.locations, recursiveFileLookup=True
        )
        small_files = collect_file_paths(
            _with_file_path(files_df).filter(F.col("length") < small_bytes)
        )
        if len(small_files) < 2 and len(base_version.superseded) < 2:
            return base_version
        compacted = replace(
            base_version.amend(
                base_version.only(small_files).read().hint("rebalance"),
                retire=small_files,
            ),
            superseded=(),
        )
        return (
            compacted.supersede(base_version.read_superseded(), base_version.keys)
            if base_version.superseded
            else compacted
        ).commit()


class ChangeSet(NamedTuple):
    """The rows added and removed between two versions. A row added and then removed appears in both."""

    added: DataFrame
    removed: DataFrame


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    ``notes`` is metadata committed atomically with the data, which lets a job checkpoint its progress exactly. The
    ``superseded`` folders hold copies of rows replaced by merges; a row is identified by ``keys`` and ``WRITE_ID_COLUMN``.
    """

    table: Table
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    paths: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)
    table_format: str = TABLE_FORMATS[0]
    keys: Sequence[str] = ()
    superseded: Sequence[str] = ()

    @property
    def locations(self) -> list[str]:
        return [f"{self.table.data_path}/{path}" for path in self.paths]

    @property
    def location(self) -> str | None:
        """The single folder where external readers find exactly this version's rows (as after an overwrite), or None."""
        is_single_folder = (
            len(self.paths) == 1 and "/" not in self.paths[0] and not self.superseded
        )
        return self.locations[0] if is_single_folder else None

    def read(self) -> DataFrame:
        return (
            self.read_with_origin().drop(WRITE_ID_COLUMN)
            if self.paths
            else create_empty_df(self.table.spark, self.schema)
        )

    def read_with_origin(self) -> DataFrame:
        """Read the table with ``WRITE_ID_COLUMN``, which identifies the write that added each row."""
        return self._still_current(self._scan())

    def read_with_file(self) -> DataFrame:
        """Read the table with each row's data file path in ``FILE_PATH_COLUMN``."""
        return self._still_current(_with_file_path(self._scan())).drop(WRITE_ID_COLUMN)

    def read_added(self) -> DataFrame:
        """Read only the rows written by this version."""
        return replace(self, paths=self.paths[-1:], superseded=()).read()

    def read_superseded(self) -> DataFrame:
        folders = [f"{self.table.folder.path}/{folder}" for folder in self.superseded]
        return (
            self._reader().load(folders)
            if folders
            else create_empty_df(self.table.spark, self._stored_schema)
        )

    def changes_since(self, base_version: TableVersion) -> ChangeSet | None:
        """Return the changes from appends and merges since ``base_version``, or None if any other operation occurred."""
        if not (
            {*base_version.paths} <= {*self.paths}
            and {*base_version.superseded} <= {*self.superseded}
        ):
            return None
        added = replace(
            self, paths=sorted({*self.paths} - {*base_version.paths}), superseded=()
        )
        removed = replace(
            self, superseded=sorted({*self.superseded} - {*base_version.superseded})
        )
        return ChangeSet(added.read(), removed.read_superseded().drop(WRITE_ID_COLUMN))

    def only(self, paths: Sequence[str]) -> TableVersion:
        """Return a view of this version restricted to the given files or folders."""
        return replace(self, paths=paths)

    def files(self) -> set[str]:
        """Return the data file paths, relative to the table's data folder."""
        return {_to_relative_path(uri) for uri in self._scan().inputFiles()}

    def stage(self, df: DataFrame, notes: CommitMetadata | None = None) -> TableVersion:
        """Stage a new version containing only ``df``. It is not visible to readers until ``commit``."""
        empty_version = TableVersion(
            self.table,
            self.number,
            table_format=self.table.table_format or self.table_format,
        )
        return empty_version.amend(df, notes=notes)

    def amend(
        self,
        df: DataFrame,
        retire: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> TableVersion:
        """Stage a new version that appends ``df`` and excludes the files in ``retire``.

        Supports schema evolution: columns may be added or omitted, and rows written without a column read it as null.
        """
        df = _widen_to_schema(df, self.schema)
        folder = f"{WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        partition_by = self.table.partition_by
        # Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
        writer = (
            df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
        ).write
        writer.partitionBy(*partition_by).save(
            f"{self.table.data_path}/{folder}", self.table_format
        )
        paths = [*self._paths_without(retire), folder]
        notes = {**self.notes, **(notes or {})}
        return replace(
            self, number=self.number + 1, schema=df.schema, paths=paths, notes=notes
        )

    def supersede(self, df: DataFrame, keys: Sequence[str]) -> TableVersion:
        """Return this staged version with the rows in ``df``, a subset of ``read_with_origin``, marked as superseded."""
        if self.superseded and list(keys) != list(self.keys):
            raise SchemaMismatch(
                f"a table merged by {list(self.keys)} cannot be merged by {list(keys)}"
            )
        folder = f"superseded/{uuid.uuid4().hex}"
        df.hint("rebalance").write.save(
            f"{self.table.folder.path}/{folder}", self.table_format
        )
        return replace(self, keys=keys, superseded=[*self.superseded, folder])

    def commit(self) -> TableVersion:
        manifest = {
            name: getattr(self, name)
            for name in ("paths", "notes", "table_format", "keys", "superseded")
        }
        manifest["schema"] = self.schema.jsonValue()
        self.table.folder.write_text(
            _version_file_path(self.number), json.dumps(manifest)
        )
        self.show_in_catalog()
        return self

    def show_in_catalog(self) -> None:
        """Point the table's catalog entries at this version. A job skipping an already applied commit reruns only this."""
        update_catalog_locations(
            self.table.spark,
            self.table.folder,
            self.location,
            self.table_format,
            self.schema,
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(WRITE_ID_COLUMN, STRING)])

    def _reader(self) -> DataFrameReader:
        return self.table.spark.read.format(self.table_format).schema(
            self._stored_schema
        )

    def _scan(self) -> DataFrame:
        df = self._reader().load(self.locations, basePath=self.table.data_path)
        # Restore the column order, since Spark puts partition columns last.
        ordered_columns = [f"`{name}`" for name in self._stored_schema.names]
        return df.selectExpr(*ordered_columns) if self.table.partition_by else df

    def _still_current(self, df: DataFrame) -> DataFrame:
        if not self.superseded:
            return df
        join_keys = [*self.keys, WRITE_ID_COLUMN]
        return null_safe_join(
            df, self.read_superseded().select(*join_keys), join_keys, "anti"
        )

    def _paths_without(self, removed_files: Collection[str]) -> Sequence[str]:
        """Return the remaining paths, collapsing files to their topmost intact folder to keep the manifest small."""
        if not removed_files:
            return self.paths
        partial_folders = {
            folder
            for path in (*removed_files, *self.paths)
            for folder in _get_path_prefixes(path)[:-1]
        }
        remaining_files = self.files().difference(removed_files)
        return sorted(
            {
                next(
                    path
                    for path in _get_path_prefixes(file)
                    if path not in partial_folders
                )
                for file in remaining_files
            }
        )


def get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct relative file paths for rows from ``TableVersion.read_with_file``."""
    return sorted(
        _to_relative_path(uri)
        for (uri,) in df.select(FILE_PATH_COLUMN).distinct().collect()
    )


def _is_format_available(spark: SparkSession, table_format: str) -> bool:
    try:
        return table_format in TABLE_FORMATS and bool(
            spark.read.load([], table_format, "id int").columns
        )
    except AnalysisException:
        return False


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_PATH_COLUMN, F.col("_metadata.file_path"))


def _version_file_path(number: int) -> str:
    return f"versions/{number:012d}.json"


def _to_relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(f"/{WRITE_ID_COLUMN}=") + 1 :])


def _get_path_prefixes(file: str) -> list[str]:
    return list(accumulate(file.split("/"), "{}/{}".format))


def _widen_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    old_types = get_column_types(table_schema)
    new_types = get_column_types(df.schema)
    type_conflicts = [
        f"{name}: {data_type} to {new_types[name]}"
        for name, data_type in old_types.items()
        if new_types.get(name, data_type) != data_type
    ]
    if type_conflicts:
        raise SchemaMismatch(
            f"a stored column cannot change its type ({', '.join(type_conflicts)})"
        )
    if list(new_types)[: len(old_types)] == list(old_types):
        return df
    return create_empty_df(df.sparkSession, table_schema).unionByName(
        df, allowMissingColumns=True
    )
