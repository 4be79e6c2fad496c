"""Access to a job's raw input tables, independent of where they are stored."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import LANDED_LINES, LANDED_LINES_DDL, Source
from tillroll.sources.csv_files import read_csv
from tillroll.sources.deliveries import read_delivery_folder
from tillroll.sources.folders import qualify_path, exists, materialize
from tillroll.sources.warehouse import Warehouse

Sources = str | os.PathLike | Warehouse | Mapping[str, DataFrame]


class Feeds:
    """Opens raw tables lazily, so only the tables that a job reads need to exist.

    ``sources`` is one of:

    * a folder containing, for each source, ``raw_orders.parquet``, ``raw_orders/`` (Parquet),
      ``orders.csv`` or ``raw_orders.csv``, as either a file or a folder of files; pending files
      are stored in ``deliveries/``, or as one row per line in ``landed_lines.parquet``;
    * a :class:`Warehouse` containing the raw tables;
    * a mapping from raw table name to DataFrame.
    """

    def __init__(self, spark: SparkSession, sources: Sources) -> None:
        self.spark = spark
        self._sources = sources
        self._folder = (
            qualify_path(spark, os.fspath(sources))
            if isinstance(sources, str | os.PathLike)
            else None
        )
        self._opened: dict[Source, DataFrame] = {}

    def raw(self, source: Source) -> DataFrame:
        """Return all raw rows of a source."""
        if source not in self._opened:
            self._opened[source] = self._open(source)
        return self._opened[source]

    def landed_lines(self) -> DataFrame:
        """Return the lines of delivered files that are pending ingestion."""
        if self._folder is None:
            return self._sources[LANDED_LINES]
        if path := self._find(f"{LANDED_LINES}.parquet", LANDED_LINES):
            return self.spark.read.schema(LANDED_LINES_DDL).parquet(path)
        if path := self._find("deliveries"):
            return materialize(read_delivery_folder(self.spark, path))
        raise FileNotFoundError(
            f"{self._folder} holds neither {LANDED_LINES}.parquet nor deliveries"
        )

    def stored(self, name: str) -> DataFrame | None:
        """Return the named table from the source schema or mapping, or ``None`` if there is no such table."""
        return (
            self._sources[name]
            if self._folder is None and name in self._sources
            else None
        )

    def are_stored(self) -> bool:
        """Return whether the raw tables come from files or a schema rather than potentially expensive DataFrames."""
        return not isinstance(self._sources, Mapping)

    def lie_in(self, warehouse: Warehouse) -> bool:
        """Return whether the raw tables are read from the given warehouse schema."""
        return (
            isinstance(self._sources, Warehouse)
            and self._sources.name.lower() == warehouse.name.lower()
        )

    def load_into(self, warehouse: Warehouse, source: Source) -> None:
        """Overwrite the raw table in the target schema, unless source and target are the same table."""
        if not self.lie_in(warehouse):
            warehouse.replace_table(source.raw_name, self.raw(source))

    def link_into(self, warehouse: Warehouse, source: Source) -> None:
        """Register a raw table in a new schema, copying the data only if the catalog cannot reference it."""
        name = source.raw_name
        if isinstance(self._sources, Warehouse):
            warehouse.replace_view(
                name, f"SELECT * FROM {self._sources.qualified(name)}"
            )
        elif path := self._parquet_path(source):
            warehouse.link_table(name, source.raw_ddl, path)
        else:
            self.load_into(warehouse, source)

    def _open(self, source: Source) -> DataFrame:
        if self._folder is None:
            return self._sources[source.raw_name]
        if path := self._parquet_path(source):
            return (
                self.spark.read.schema(source.raw_ddl)
                .parquet(path)
                .selectExpr(*source.raw_columns)
            )
        if path := self._find(f"{source.name}.csv", f"{source.raw_name}.csv"):
            return read_csv(self.spark, source, path)
        raise FileNotFoundError(
            f"{self._folder} holds neither {source.raw_name}.parquet nor {source.name}.csv"
        )

    def _parquet_path(self, source: Source) -> str | None:
        return (
            self._find(f"{source.raw_name}.parquet", source.raw_name)
            if self._folder
            else None
        )

    def _find(self, *names: str) -> str | None:
        paths = (f"{self._folder}/{name}" for name in names)
        return next((path for path in paths if exists(self.spark, path)), None)
