"""Readers that load input tables by name from any supported source."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.schemas import SCHEMAS


class TableReader(Protocol):
    """Interface for reading tables by name, e.g. from a warehouse or a relational database."""

    def read(self, name: str) -> DataFrame: ...


# A directory of ``<table>.parquet`` files, a reader, or a mapping of table names to DataFrames.
Source = str | PathLike | TableReader | Mapping[str, DataFrame]


@dataclass(frozen=True)
class Files:
    """A directory that stores each table as a file or subdirectory named ``<table>.<format>``.

    Names that already have an extension are used as is.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    schemas: Mapping[str, str] = field(default_factory=SCHEMAS.copy, repr=False)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        return self.spark.read.load(
            self._path(name), self.format, self.schemas.get(name)
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new table, failing if it already exists."""
        timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        df.write.save(
            self._path(name), self.format, timestampNTZFormat=timestamp_format
        )

    def _path(self, name: str) -> str:
        return (
            f"{self.folder}/{name}"
            if "." in name
            else f"{self.folder}/{name}.{self.format}"
        )


@dataclass(frozen=True)
class CatalogTables:
    """Reader for a database in the Spark catalog, such as one backed by a Hive metastore."""

    spark: SparkSession
    database: str

    def read(self, name: str) -> DataFrame:
        """Read a table using its catalog schema."""
        return self.spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class DocumentStore:
    """Reader for document collections accessed through a Spark connector.

    ``options`` holds the connection and partitioning settings. ``name_option`` is the
    connector option that specifies the collection name.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name_option: str = "collection"
    schemas: Mapping[str, str] = field(default_factory=SCHEMAS.copy, repr=False)

    def read(self, name: str) -> DataFrame:
        """Read a collection with its declared schema instead of inferring one by sampling."""
        options = {**self.options, self.name_option: name}
        return self.spark.read.load(
            format=self.format, schema=self.schemas[name], **options
        )


@dataclass(frozen=True)
class MixedSources:
    """Reader for tables stored in different sources or under different names.

    ``places`` maps a logical table name to its reader and physical name. All other tables are
    read from ``default``.
    """

    places: Mapping[str, tuple[TableReader, str]]
    default: TableReader | None = None

    def read(self, name: str) -> DataFrame:
        """Read a table from its source, using the schema declared for its logical name."""
        reader, physical_name = self.places.get(name, (self.default, name))
        if reader is None:
            raise ValueError(f"No source is given for the table {name}")
        if isinstance(reader, Files | DocumentStore):
            reader = replace(reader, schemas={physical_name: reader.schemas.get(name)})
        return reader.read(physical_name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the input table ``name`` from any supported source type."""
    if isinstance(source, Mapping):
        return source[name]
    if isinstance(source, str | PathLike):
        source = Files(spark, str(source))
    return source.read(name)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one stop word per line into a ``word`` column, without trimming."""
    return spark.read.text(path).toDF("word")
