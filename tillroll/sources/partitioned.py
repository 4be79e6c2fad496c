"""Parquet tables that are appended to or updated a few partitions at a time.

They are plain partitioned folders that any Spark reader can open. Writes use Spark's dynamic
partition overwrite, which stages the new files and commits them only after every task has
succeeded, so a failed write leaves the table unchanged.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillroll.functions.text import literal
from tillroll.operators.frames import with_columns
from tillroll.sources.folders import exists, move_folder, list_folder

_ROWS_PER_BLOCK = 2**20
_MAX_BLOCKS = 1024


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that computes its integer value.

    If ``is_gathered`` is set, rows are already clustered by partition and are written without a shuffle.
    """

    column: str
    expression: str
    is_gathered: bool = False


# For feed rows stored in arrival order.
BY_ARRIVAL = Partitioning("year", "year(loaded_at)", is_gathered=True)


def by_year(time_column: str) -> Partitioning:
    """Partition by the year of a non-null date or timestamp column."""
    return Partitioning("year", f"year({time_column})")


def by_month(date: str) -> Partitioning:
    """Partition by month, such as ``month=202501``. Null and out-of-range dates go to ``month=0``."""
    return Partitioning(
        "month",
        f"if(year({date}) BETWEEN 2000 AND 2099, year({date}) * 100 + month({date}), 0)",
    )


@dataclass(frozen=True)
class ByIdBlock:
    """Range partitioning by ID, so that a batch of recent IDs touches few partitions.

    The block width is derived from the table's initial load and stored in the name of the partition
    column. Block numbers wrap around, which caps the partition count as the table grows.
    If ``lanes`` is greater than 1, each block is subpartitioned by ``lane_column`` modulo ``lanes``.
    """

    id_column: str
    min_width: int = _ROWS_PER_BLOCK
    lane_column: str = "0"
    lanes: int = 1

    def resolve(self, stored_column: str | None, df: DataFrame) -> Partitioning:
        """Return the existing table's partitioning, or derive one from ``df`` for a new table."""
        width = (
            int(stored_column.removeprefix("block_of_"))
            if stored_column
            else self._width_for(df)
        )
        block = f"pmod(coalesce({self.id_column}, 0) DIV {width}, {_MAX_BLOCKS})"
        subpartition = f"pmod(coalesce({self.lane_column}, 0), {self.lanes})"
        return Partitioning(
            f"block_of_{width}", f"int({block} * {self.lanes} + {subpartition})"
        )

    def _width_for(self, df: DataFrame) -> int:
        """Estimate the block width, ignoring outlier IDs and reserving half of the blocks for growth."""
        bounds_expr = f"percentile_approx({self.id_column}, array(0.01, 0.99), 500)"
        row_count, bounds = df.selectExpr("count(*)", bounds_expr).first()
        low, high = bounds or (0, 0)
        num_blocks = min(
            row_count // (_ROWS_PER_BLOCK * self.lanes) + 4, _MAX_BLOCKS // 2
        )
        return max((high - low) // num_blocks, self.min_width)


class _PartitionedFolder:
    def __init__(
        self, spark: SparkSession, path: str, ddl: str, layout: Partitioning | ByIdBlock
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(ddl)
        self._layout = layout

    def partitions(self) -> set[int]:
        """Return the existing partition values."""
        return set(self._folders())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``. The partitioning scheme bounds the result size."""
        partition_values = df.selectExpr(self._partitioning(df).expression).distinct()
        return {partition for (partition,) in partition_values.collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed."""
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*self._paths(partitions))
        )

    def _paths(self, partitions: Collection[int] | None) -> list[str]:
        selected = [
            name
            for value, name in self._folders().items()
            if partitions is None or value in partitions
        ]
        return [f"{self.path}/{name}" for name in sorted(selected)]

    def _folders(self) -> dict[int, str]:
        return {
            int(name.split("=")[1]): name
            for name in list_folder(self.spark, self.path)
            if "=" in name
        }

    def _partitioning(self, df: DataFrame) -> Partitioning:
        if isinstance(self._layout, ByIdBlock):
            stored_column = next(
                (name.split("=")[0] for name in self._folders().values()), None
            )
            self._layout = self._layout.resolve(stored_column, df)
        return self._layout

    def _arrange(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Return ``df`` prepared for writing, and its partition column. Rebalancing produces well-sized files."""
        partitioning = self._partitioning(df)
        with_partition = with_columns(
            df.to(self.schema), **{partitioning.column: partitioning.expression}
        )
        prepared = (
            with_partition
            if partitioning.is_gathered
            else with_partition.hint("rebalance", partitioning.column)
        )
        return prepared, partitioning.column

    def _overwrite(self, df: DataFrame, *partition_columns: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).parquet(self.path)


class PartitionedLog(_PartitionedFolder):
    """An append-only table. Each batch has its own folders, so replaying a batch creates no duplicates."""

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Write ``df`` as the given batch."""
        prepared, column = self._arrange(df)
        self._overwrite(
            with_columns(prepared, batch=literal(str(batch))), column, "batch"
        )

    def read_batches(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` column. Filtering on it uses partition pruning."""
        paths = self._paths(partitions)
        if not paths:
            return with_columns(self.read(partitions=()), batch="string(NULL)")
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("batch", "string")
        ).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names, "batch")


class PartitionedTable(_PartitionedFolder):
    """A mutable table. Updates rewrite only the affected partitions."""

    def replace(self, df: DataFrame, partitions: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        prepared, column = self._arrange(df)
        observation = Observation()
        self._overwrite(
            prepared.observe(observation, expr(f"collect_set({column}) AS partitions")),
            column,
        )
        for partition in set(partitions).difference(observation.get["partitions"]):
            self.read(partitions=()).write.mode("overwrite").parquet(
                f"{self.path}/{column}={partition}"
            )

    def read_for_update(self, partitions: Collection[int]) -> DataFrame:
        """Read partitions that are about to be rewritten. Only the table's writer may call this.

        Spark commits a partition by deleting the old folder and then moving the staged one into place.
        If the previous writer was killed between those steps, this completes the move first.
        """
        names = list_folder(self.spark, self.path)
        for staging in (
            f"{self.path}/{name}"
            for name in names
            if name.startswith(".spark-staging-")
        ):
            if exists(self.spark, f"{staging}/_SUCCESS"):
                for name in (
                    list_folder(self.spark, staging)
                    - list_folder(self.spark, self.path)
                    - {"_SUCCESS"}
                ):
                    move_folder(self.spark, f"{staging}/{name}", f"{self.path}/{name}")
        return self.read(partitions)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, changes)``, which must be idempotent."""
        if affected := self.partitions_of(changes):
            self.replace(merge_fn(self.read_for_update(affected), changes))

    def merge_once(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Like :meth:`merge`, but for an additive ``merge_fn`` that must apply each batch exactly once.

        The table needs a ``batch_id`` column. It is written together with the aggregates, so a batch
        replayed after a crash skips exactly the partitions it has already been applied to.
        """
        affected = self.partitions_of(changes)
        committed = self.partitions_of(
            self.read_for_update(affected).where(f"batch_id >= {batch_id}")
        )
        if pending := affected - committed:
            pending_changes = changes.where(
                expr(self._partitioning(changes).expression).isin(pending)
            )
            self.replace(
                with_columns(
                    merge_fn(self.read(pending), pending_changes),
                    batch_id=f"{batch_id}L",
                )
            )
