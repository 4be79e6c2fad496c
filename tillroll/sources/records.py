"""Job metadata: run reports and the journal of completed steps."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.text import literal
from tillroll.sources.folders import (
    exists,
    get_shared_folder,
    generate_unique_name,
    write_table,
)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Using Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def store_report(report: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a report to ``<folder>/<name>/run=<time and id>`` and read it back.

    Earlier runs are retained, so reading ``<folder>/<name>`` returns the full history with a ``run`` column.
    The default folder is ``reports`` in the shared folder.
    """
    folder = folder or f"{get_shared_folder(report.sparkSession)}/reports"
    run_id = generate_unique_name(datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f"))
    return write_table(report, f"{folder}/{name}/run={run_id}")


class Journal:
    """A file-backed log of step outcomes that lets a new process resume a multi-step job."""

    DDL = "step string, outcome string, recorded_at timestamp"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it has already completed. An interrupted step is rerun from the start."""
        entries = self.entries()
        if not entries.where(
            f"step = {literal(step)} AND outcome = 'finished'"
        ).isEmpty():
            return
        try:
            action()
        except BaseException:
            self._record(step, "stopped")
            raise
        self._record(step, "finished")

    def entries(self) -> DataFrame:
        """Return all entries. The journal is append-only."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.DDL)
        return self.spark.read.schema(self.DDL).parquet(self.path)

    def _record(self, step: str, outcome: str) -> None:
        create_small_df(
            self.spark, [(step, outcome, datetime.now(UTC))], self.DDL
        ).write.mode("append").parquet(self.path)
