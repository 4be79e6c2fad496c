"""Streaming, exactly-once ingestion of CSV deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.model import LANDED_LINES, LANDED_LINES_DDL, SOURCES
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.sources.deliveries import (
    REJECTED_LINES_DDL,
    validate_lines,
    get_loaded_rows,
    rejected_lines,
)
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import pinned
from tillroll.sources.partitioned import PartitionedLog, by_month
from tillroll.streaming.job import StreamJob

_FILE_KEY = ["file_name", "source_name"]
_STATUSES = ("loaded", "bad_header", "malformed", "bad_id")
_LEDGER_DDL = """
    file_name string, source_name string,
    loaded_count bigint, bad_header_count bigint, malformed_count bigint, bad_id_count bigint,
    last_loaded_at timestamp_ntz
"""


class LiveDeliveries(StreamJob):
    """Appends landed lines to ``<folder>/raw_*`` or ``<folder>/rejected_lines``, and maintains ``<folder>/ledger``.

    All lines of a delivered file must arrive in the same batch, since they are validated against its header.
    """

    inputs = {LANDED_LINES: LANDED_LINES_DDL}

    @property
    def ledger(self) -> PartitionedLog:
        return PartitionedLog(
            self.spark, f"{self.folder}/ledger", _LEDGER_DDL, by_month("last_loaded_at")
        )

    def prepare(self, landed_lines: DataFrame) -> DataFrame:
        return landed_lines

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with pinned(self.spark, validate_lines(batch_df)) as validated_df:
            rows_by_log = {
                self._log(source.raw_name, source.raw_ddl): get_loaded_rows(
                    validated_df, source
                )
                for source in SOURCES
            }
            rows_by_log[self._log("rejected_lines", REJECTED_LINES_DDL)] = (
                rejected_lines(validated_df)
            )
            run_concurrently(
                self.spark,
                lambda log: log.append(rows_by_log[log], batch_id),
                rows_by_log,
            )
            # Write the ledger last, so that it never lists a file whose rows are not stored yet.
            count_exprs = {
                f"{status}_count": f"count_if(status = '{status}')"
                for status in _STATUSES
            }
            ledger_entries = aggregate_by(
                union_by_name([batch_df, validated_df]),
                _FILE_KEY,
                **count_exprs,
                last_loaded_at="max(loaded_at)",
            )
            self.ledger.append(ledger_entries, batch_id)

    def result(self) -> DataFrame:
        sum_exprs = {f"{status}_count": f"sum({status}_count)" for status in _STATUSES}
        return aggregate_by(
            self.ledger.read(),
            _FILE_KEY,
            **sum_exprs,
            last_loaded_at="max(last_loaded_at)",
        )

    def _log(self, name: str, ddl: str) -> PartitionedLog:
        return PartitionedLog(
            self.spark, f"{self.folder}/{name}", ddl, by_month("loaded_at")
        )

    def _with_parts(
        self, history: Sequence[DataFrame], num_batches: int
    ) -> list[DataFrame]:
        """Assign parts by file name hash instead of arrival time, so that no file is split across batches."""
        return [
            with_columns(df, part=f"pmod(xxhash64(file_name), {num_batches})")
            for df in history
        ]


def stream_landed_files(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Backfill :class:`LiveDeliveries` with all landed files and return the ledger's per-file line counts by status."""
    return LiveDeliveries(spark, folder).backfill(Feeds(spark, sources).landed_lines())
