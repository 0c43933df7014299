"""The warehouse: a Spark catalog database with all tables stored under one root directory.

All state is stored in that directory. Tables are re-registered when opened, so jobs can resume
in a new process even without a metastore. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple, Protocol, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.sources.folders import make_folder, get_path_and_filesystem
from reelwright.sources.ledger import CommitLog
from reelwright.sources.workspace import new_scratch_path, temporary_table

# Number of table versions to retain so that in-flight reads can finish after a replace.
RETAINED_VERSIONS = 3
# Compaction thresholds for keyed tables: delta count and ratio of delta rows to base rows.
MAX_DELTAS = 256
MAX_DELTA_RATIO = 0.5
# Pairwise tables are far larger than their inputs, and Snappy compresses their numeric data poorly.
COMPRESSION = "zstd"
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

CombineFn = Callable[[Column, Column], Column]


class TableSpec(NamedTuple):
    """The name and fixed schema of a published table."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names


class TableStore(Protocol):
    """A serving store for results: a ``Warehouse`` or a relational ``Database``."""

    def read(self, name: str) -> DataFrame: ...

    def replace(self, name: str, df: DataFrame) -> DataFrame: ...


class Warehouse:
    """A catalog database of external tables, created if it does not exist."""

    def __init__(self, spark: SparkSession, folder: str, database: str = "reelwright"):
        self.spark = spark
        self.folder = make_folder(spark, str(folder))
        self.database = database
        location = _quote_literal(self.folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
        )
        db_uri = spark.catalog.getDatabase(_quote_identifier(database)).locationUri
        if (
            get_path_and_filesystem(spark, unquote(db_uri))[0]
            != get_path_and_filesystem(spark, unquote(self.folder))[0]
        ):
            raise ValueError(
                f"The database {database} belongs to {db_uri}; choose another name"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory, for jobs run without one."""
        return cls(spark, new_scratch_path(spark), f"reelwright_{uuid.uuid4().hex}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def ledger(self, name: str) -> CommitLog:
        """Return the commit log that tracks a job's progress or a table's versions."""
        return CommitLog(self.spark, f"{self.folder}/ledgers/{name}")

    def declare(
        self, name: str, schema: str, folder: str, layout: str = "USING parquet"
    ) -> None:
        """Register an external table with a fixed schema over the files currently in ``folder``."""
        table = self.qualified(name)
        location = _quote_literal(make_folder(self.spark, folder))
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == StructType.fromDDL(schema):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} has other columns and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} ({schema}) {layout} LOCATION {location}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table, even if another process has replaced it."""
        table = self.qualified(name)
        if keyed_table := KeyedTable.find(self, name):
            return keyed_table.read()
        if latest_commit := self.ledger(name).last(None, None):
            folder = self.version_folder(name, int(latest_commit[0]))
            table_exists = self.spark.catalog.tableExists(table)
            table_df = (
                self.spark.table(table)
                if table_exists
                else self.spark.read.parquet(folder)
            )
            self.declare(name, table_df.schema.toDDL(), folder)
        return self.spark.table(table)

    def version_folder(self, name: str, version: int) -> str:
        """Return the directory for a table version. Directories are reused round-robin."""
        return f"{self.folder}/{name}/slot-{version % RETAINED_VERSIONS}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically replace a table and read it back."""
        SnapshotTable(self, name, df.schema.toNullable().toDDL()).replace(df)
        return self.spark.table(self.qualified(name))

    def replace_folder(self, name: str, df: DataFrame, schema: str) -> DataFrame:
        """Overwrite and register a Parquet table at a fixed location, for path-based readers."""
        folder = f"{self.folder}/{name}"
        _compressed_writer(df.to(StructType.fromDDL(schema))).parquet(
            folder, mode="overwrite"
        )
        self.declare(name, schema, folder)
        return self.read(name)

    def replace_bucketed(
        self, name: str, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Overwrite a table bucketed by ``key`` and read it back.

        The result is read as plain Parquet because a bucketed scan runs only one task per bucket.
        """
        folder = f"{self.folder}/{name}"
        writer = _delta_encoded_writer(df).bucketBy(num_buckets, key)
        writer.saveAsTable(
            self.qualified(name), format="parquet", mode="overwrite", path=folder
        )
        return self.spark.read.schema(df.schema).parquet(folder)

    def overwrite_by_position(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an existing table, matching columns by position and keeping its definition."""
        df.toDF(*self.read(name).columns).write.insertInto(
            self.qualified(name), overwrite=True
        )
        return self.read(name)


class PartitionedTable:
    """A table partitioned by one or more columns, created if it does not exist."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        partition_cols: str,
        format: str = "orc",
    ):
        self._spark = warehouse.spark
        self._table = warehouse.qualified(name)
        self._folder = f"{warehouse.folder}/{name}"
        self._format = format
        if not self._spark.catalog.tableExists(self._table):
            options = "OPTIONS (partitionOverwriteMode 'dynamic')"
            layout = f"USING {format} {options} PARTITIONED BY ({partition_cols})"
            warehouse.declare(name, schema, self._folder, layout)
            self.find_partitions()

    def find_partitions(self) -> None:
        """Recover partitions that exist in storage but are missing from the catalog."""
        self._spark.catalog.recoverPartitions(self._table)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._spark.table(self._table)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        df.select(self.read().columns).write.insertInto(self._table)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        df.select(self.read().columns).write.insertInto(self._table, overwrite=True)
        # A streaming micro-batch uses a separate session, which refreshes only its own caches.
        self._spark.catalog.refreshTable(self._table)


class DayTable(PartitionedTable):
    """A table partitioned by ``day``."""

    def __init__(
        self, warehouse: Warehouse, name: str, data_schema: str, format: str = "orc"
    ):
        super().__init__(warehouse, name, f"{data_schema}, day date", "day", format)

    def read(self, day: date | None = None) -> DataFrame:
        """Read the full table, or a single day using partition pruning."""
        df = super().read()
        return df if day is None else df.where(F.col("day") == day)

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one day's partition, even if ``df`` is empty. No ``day`` column is required.

        If the write fails, the partition stays empty until it is rerun.
        """
        data_df = df.to(self.read().drop("day").schema)
        _delta_encoded_writer(data_df).save(
            f"{self._folder}/day={day}", self._format, mode="overwrite"
        )
        self._spark.sql(
            f"ALTER TABLE {self._table} ADD IF NOT EXISTS PARTITION (day = '{day}')"
        )
        self._spark.catalog.refreshTable(self._table)


class SnapshotTable:
    """A versioned table that is fully replaced on each write.

    A new version is written alongside the current one and becomes visible only once committed to
    the log. A failed run leaves the table unchanged, and a job can read the table it is replacing.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._warehouse = warehouse
        self._name = name
        self._schema = StructType.fromDDL(schema)
        self._versions = warehouse.ledger(name)

    def declare(self) -> Self:
        """Register the current version in the catalog. It is empty until the first commit."""
        folder = self._warehouse.version_folder(self._name, self._version())
        self._warehouse.declare(self._name, self._schema.toDDL(), folder)
        return self

    def read(self) -> DataFrame:
        """Read the current version."""
        self.declare()
        return self._warehouse.spark.table(self._warehouse.qualified(self._name))

    def has_batch(self, batch: str) -> bool:
        """Return whether a version has been committed under this batch name."""
        return self._versions.last(None, batch) is not None

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Write ``df`` as a new version and record ``batch`` in the same atomic commit."""
        version = self._version() + 1
        folder = self._warehouse.version_folder(self._name, version)
        _delta_encoded_writer(df.to(self._schema)).parquet(folder, mode="overwrite")
        self._versions.record(f"{version:012d}", batch)
        self.declare()

    def _version(self) -> int:
        latest_commit = self._versions.last(None, None)
        return int(latest_commit[0]) if latest_commit else 0


class _MergeState(NamedTuple):
    """State of a keyed table. The last ``deltas`` merges are not yet compacted into the base."""

    count: int = 0
    base_version: int = 0
    base_rows: int = 0
    deltas: int = 0
    delta_rows: int = 0

    def with_delta(self, row_count: int) -> _MergeState:
        """Return the state after one more merge is written as a delta."""
        updates = {"deltas": self.deltas + 1, "delta_rows": self.delta_rows + row_count}
        return self._replace(count=self.count + 1, **updates)

    @property
    def slots(self) -> list[int]:
        """The active delta partitions. Spare ring buffer slots let in-flight reads finish."""
        return [
            (self.count - offset) % (2 * MAX_DELTAS) for offset in range(self.deltas)
        ]


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts.

    An upsert writes only the changed rows as a delta, and a view merges the deltas with a bucketed
    base table. The base is rewritten only when the deltas hit a compaction threshold. Both kinds of
    write become visible once committed to the log, so a failed write leaves the table unchanged.
    The bucket count is fixed at creation to the session's number of shuffle partitions.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, keys: Sequence[str]
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._values = [name for name in self._schema.names if name not in keys]
        self._log = warehouse.ledger(f"{name}.merges")
        layout = warehouse.ledger(f"{name}.layout")
        if layout.last(None, None) is None:
            layout.record(
                warehouse.spark.conf.get("spark.sql.shuffle.partitions"), " ".join(keys)
            )
        self._buckets = int(layout.last(None, None)[0])
        self._declared: _MergeState | None = None

    @classmethod
    def find(cls, warehouse: Warehouse, name: str) -> KeyedTable | None:
        """Open a keyed table from storage, or return ``None`` if it has no committed merges."""
        layout = warehouse.ledger(f"{name}.layout").last(None, None)
        if (
            not layout
            or not (
                state := _read_merge_state(warehouse.ledger(f"{name}.merges"))
            ).count
        ):
            return None
        base_df = warehouse.spark.read.parquet(
            warehouse.version_folder(name, state.base_version)
        )
        return cls(warehouse, name, base_df.schema.toDDL(), layout[1].split())

    def declare(self) -> Self:
        """Register a view of the current rows in the catalog. It is empty until the first merge."""
        state = _read_merge_state(self._log)
        if state == self._declared:
            return self
        keys, values = (
            ", ".join(map(_quote_identifier, names))
            for names in (self._keys, self._values)
        )
        columns = ", ".join(map(_quote_identifier, self._schema.names))
        bucket_spec = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets} BUCKETS"
        )
        layout = f"USING parquet {bucket_spec}"
        folder = self._warehouse.version_folder(self._name, state.base_version)
        self._warehouse.declare(
            f"{self._name}_base", self._schema.toDDL(), folder, layout
        )
        view, base, recent, deltas = map(
            self._qualified, ("", "_base", "_recent", "_deltas")
        )
        view_sql = f"SELECT {columns} FROM {base}"
        if state.deltas:
            self._deltas().find_partitions()
            self._warehouse.spark.sql(
                f"""CREATE OR REPLACE VIEW {recent} AS SELECT {keys}, latest.* FROM (
                    SELECT {keys}, max_by(struct({values}), merge_no) AS latest FROM {deltas}
                    WHERE slot IN ({", ".join(map(str, state.slots))}) GROUP BY {keys})"""
            )
            view_sql += f" ANTI JOIN {recent} USING ({keys})"
            view_sql += f" UNION ALL SELECT {columns} FROM {recent}"
        self._warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_sql}")
        self._declared = state
        return self

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._warehouse.spark.table(self.declare()._qualified())

    def has_batch(self, batch: str) -> bool:
        """Return whether a merge has been committed under this batch name."""
        return self._log.last(None, batch) is not None

    def merge(
        self, changes: DataFrame, combine: CombineFn | None = None, batch: str = ""
    ) -> None:
        """Upsert ``changes``, which must have unique, non-null keys.

        For an existing key, ``combine`` receives the old and new non-key columns as structs and
        returns the struct to store. If it is omitted, the new values overwrite the old ones
        without a lookup in the table.
        """
        with temporary_table(
            changes.to(self._schema), self._warehouse.spark
        ) as staged_df:
            state = self._write(staged_df, combine)
        self._log.record(" ".join(f"{value:012d}" for value in state), batch)
        self.declare()

    def _write(self, changes: DataFrame, combine: CombineFn | None) -> _MergeState:
        """Write a delta or a compacted base, and return the state to commit."""
        before = _read_merge_state(self._log)
        after = before.with_delta(change_count := changes.count())
        merged_df = (
            self._combined(changes, combine) if combine and before.count else changes
        )
        if before.count and not change_count:
            after = before
        elif (
            after.deltas <= MAX_DELTAS
            and after.delta_rows < MAX_DELTA_RATIO * after.base_rows
        ):
            delta_cols = {"merge_no": F.lit(after.count), "slot": F.lit(after.slots[0])}
            self._deltas().replace_partitions(
                merged_df.withColumns(delta_cols).hint("rebalance")
            )
        else:
            version = before.base_version + 1
            base_df = (
                self.read()
                .join(changes, self._keys, "left_anti")
                .unionByName(merged_df)
            )
            after = _MergeState(
                before.count + 1, version, self._write_base(base_df, version)
            )
        return after

    def _combined(self, changes: DataFrame, combine: CombineFn) -> DataFrame:
        """Combine changes with stored delta or base values. Bucketing avoids shuffling the base."""
        self.declare()
        layers = ["_recent", "_base"] if self._declared.deltas else ["_base"]
        values = F.struct(*self._values)
        df = changes.select(*self._keys, values.alias("new"))
        for layer in layers:
            layer_df = self._warehouse.spark.table(self._qualified(layer))
            df = df.join(
                layer_df.select(*self._keys, values.alias(layer)), self._keys, "left"
            )
        old, new = F.coalesce(*layers), F.col("new")
        merged_values = F.when(old.isNull(), new).otherwise(combine(old, new))
        return df.select(*self._keys, merged_values.alias("kept")).select(
            *self._keys, "kept.*"
        )

    def _write_base(self, df: DataFrame, version: int) -> int:
        """Write a version of the base table and return its row count."""
        spark = self._warehouse.spark
        folder = self._warehouse.version_folder(self._name, version)
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        staging_table = self._qualified(f"_staging_{uuid.uuid4().hex}")
        bucketed_df = df.select(self._schema.names).repartition(
            self._buckets, *self._keys
        )
        writer = bucketed_df.write.bucketBy(self._buckets, self._keys).sortBy(
            self._keys
        )
        writer.saveAsTable(
            staging_table, format="parquet", mode="overwrite", path=folder
        )
        spark.sql(f"DROP TABLE {staging_table}")
        return spark.read.schema(self._schema).parquet(folder).count()

    def _deltas(self) -> PartitionedTable:
        schema = f"{self._schema.toDDL()}, merge_no bigint, slot int"
        return PartitionedTable(
            self._warehouse, f"{self._name}_deltas", schema, "slot", "parquet"
        )

    def _qualified(self, suffix: str = "") -> str:
        return self._warehouse.qualified(self._name + suffix)


def _read_merge_state(log: CommitLog) -> _MergeState:
    entry = log.last(None, None)
    return _MergeState(*map(int, entry[0].split())) if entry else _MergeState()


def publish(df: DataFrame, name: str, serving_store: TableStore | None) -> DataFrame:
    """Replace a serving table and read it back. Uses a scratch warehouse if no store is given."""
    return (serving_store or Warehouse.scratch(df.sparkSession)).replace(name, df)


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", COMPRESSION)


def _delta_encoded_writer(df: DataFrame) -> DataFrameWriter:
    """Return a compressed writer that delta-encodes ids if all columns are bigint or double.

    This stores ascending ids compactly but requires Parquet v2 data pages, so do not use it for
    directories that other tools read by path.
    """
    all_numeric = all(dtype in ("bigint", "double") for _, dtype in df.dtypes)
    return (
        _compressed_writer(df).options(**_DELTA_ENCODING)
        if all_numeric
        else _compressed_writer(df)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
