"""A catalog schema with failure-safe table replacement and views over its tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.functions.text import literal
from tillroll.sources.folders import (
    qualify_path,
    is_local,
    list_folder,
    generate_folder_path,
    generate_unique_name,
)

_INCOMING_SUFFIX = "__incoming"
_OUTGOING_SUFFIX = "__outgoing"
_FORMAT = "parquet OPTIONS (compression 'zstd')"


def sql_identifier(name: str) -> str:
    """Quote a schema or relation name for SQL. Only ASCII letters, digits and ``_`` are allowed."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid schema or relation name.")
    return f"`{name}`"


def get_warehouse_folder(spark: SparkSession) -> str:
    """Return the folder that stores named schemas in a session without a metastore.

    Spark's default is on a single machine's local disk, so it is rejected outside local mode.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir")
    if re.fullmatch(r"file:.*/spark-warehouse/?", folder) and not is_local(spark):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that all executors can reach."
        )
    return folder


class Warehouse:
    """A schema in the session's catalog. ``warehouse["fct_daily_sales"]`` reads one of its relations."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._schema = sql_identifier(name)

    @classmethod
    def open(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """Get or create the named schema. Without a name, create a new schema in the shared folder."""
        if name is None:
            return cls.create(spark, generate_unique_name("run"))
        warehouse = cls(spark, name)
        if warehouse.exists():
            return warehouse
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            return cls.in_folder(
                spark, f"{get_warehouse_folder(spark)}/{name.lower()}.db", name
            )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {sql_identifier(name)}")
        return warehouse

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "Warehouse":
        """Create a schema with its own location under the shared folder. Fails if the schema already exists."""
        spark.sql(
            f"CREATE SCHEMA {sql_identifier(name)} LOCATION {literal(generate_folder_path(spark, 'schema'))}"
        )
        return cls(spark, name)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, name: str | None = None
    ) -> "Warehouse":
        """Create a schema in ``folder`` and register any tables that a previous process stored there.

        A session without a metastore loses its catalog when it ends. This recovers the tables,
        but not the views, which have no files.
        """
        name, folder = name or generate_unique_name("run"), qualify_path(spark, folder)
        tables = [entry for entry in list_folder(spark, folder) if entry.isidentifier()]
        if not tables:
            spark.sql(
                f"CREATE SCHEMA {sql_identifier(name)} LOCATION {literal(folder)}"
            )
            return cls(spark, name)
        warehouse = cls.create(spark, name)
        for table in tables:
            warehouse._adopt(table, f"{folder}/{table}")
        spark.sql(f"ALTER SCHEMA {sql_identifier(name)} SET LOCATION {literal(folder)}")
        return warehouse

    def __getitem__(self, relation: str) -> DataFrame:
        return self.spark.table(self.qualified(relation))

    def __contains__(self, relation: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(relation))

    def exists(self) -> bool:
        """Return whether the schema exists in the catalog."""
        return self.spark.catalog.databaseExists(self._schema)

    def qualified(self, relation: str) -> str:
        """Return the quoted, schema-qualified name of a relation."""
        return f"{self._schema}.{sql_identifier(relation)}"

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        static_partitions: Mapping[tuple[str, ...], DataFrame] | None = None,
    ) -> DataFrame:
        """Fully replace a table and return the stored result.

        An overwrite drops the old table before writing, so a failure would lose the data. Instead, rows
        are written to a temporary table that is swapped in once complete. The temporary table is registered
        in the catalog up front, so the next write can clean up after an interrupted one.

        ``static_partitions`` maps partition values to additional rows, which are inserted without a sort.
        """
        temp_table = generate_unique_name(name + _INCOMING_SUFFIX)
        self._settle(name)
        try:
            self._declare(temp_table, df.schema, partition_by)
            df.select(*self[temp_table].columns).write.insertInto(
                self.qualified(temp_table)
            )
            for values, partition_df in (static_partitions or {}).items():
                self._add_to_partition(
                    temp_table,
                    dict(zip(partition_by, values, strict=True)),
                    partition_df,
                )
            if name in self:
                self._rename(name, name + _OUTGOING_SUFFIX)
            self._rename(temp_table, name)
        finally:
            self._settle(name)
        return self[name]

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.replace_table(name, tables[name]), tables
        )

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from a query and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self[name]

    def link_table(self, name: str, ddl: str, path: str) -> None:
        """Register an external table over existing Parquet files. The files are never copied or deleted."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet OPTIONS (path {literal(path)})"
        )

    def _declare(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        columns_ddl = ", ".join(
            f"{sql_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) USING {_FORMAT} {partition_clause}"
        )

    def _add_to_partition(
        self, table: str, partition: Mapping[str, str], df: DataFrame
    ) -> None:
        partition_spec = ", ".join(
            f"{sql_identifier(column)} = {literal(value)}"
            for column, value in partition.items()
        )
        view = generate_unique_name("placed")
        df.select(*self[table].drop(*partition).columns).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT INTO {self.qualified(table)} PARTITION ({partition_spec}) SELECT * FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _adopt(self, table: str, path: str) -> None:
        """Register existing files as a managed table.

        Spark refuses to create one over existing files, so create it elsewhere and then update its location.
        """
        has_data = _INCOMING_SUFFIX not in table and any(
            name[0] not in "_." for name in list_folder(self.spark, path)
        )
        self._declare(
            table,
            (
                self.spark.read.parquet(path).schema
                if has_data
                else StructType.fromDDL("unknown string")
            ),
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {literal(path)}"
        )

    def _settle(self, name: str) -> None:
        """Restore the old table if the swap did not complete, and drop leftover temporary tables."""
        pattern = f"{name}{_INCOMING_SUFFIX}*|{name}{_OUTGOING_SUFFIX}"
        temp_tables = self.spark.sql(
            f"SHOW TABLES IN {self._schema} LIKE {literal(pattern)}"
        )
        for table in (row.tableName for row in temp_tables.collect()):
            if table.endswith(_OUTGOING_SUFFIX) and name not in self:
                self._rename(table, name)
            else:
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(old_name)} RENAME TO {self.qualified(new_name)}"
        )
        # Some catalogs do not update partition locations when a rename moves the table's files.
        description = self.spark.sql(
            f"DESCRIBE TABLE {self.qualified(new_name)}"
        ).collect()
        if any(row.col_name == "# Partition Information" for row in description):
            self.spark.sql(f"REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")
