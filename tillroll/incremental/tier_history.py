"""Customer loyalty tier history with validity periods, as a slowly changing dimension (SCD Type 2)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.loads import apply_incremental_loads
from tillroll.model import CUSTOMERS
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.operators.versions import get_latest_records
from tillroll.sources.copies import FeedReplica
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import generate_folder_path, pinned
from tillroll.sources.partitioned import ByIdBlock, PartitionedTable
from tillroll.sources.records import Journal

_HISTORY_DDL = """
    customer_id bigint, period_no bigint, loyalty_tier string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean
"""


class TierHistory:
    """Maintains the ``<folder>/tier_history`` table.

    All customer versions are stored alongside it. Periods alone are not enough: a late-arriving version
    can split a period, and the later periods then depend on versions that did not originally change the tier.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partitioning = ByIdBlock("customer_id")
        self.table = PartitionedTable(
            spark, f"{folder}/tier_history", _HISTORY_DDL, partitioning
        )
        self.journal = Journal(spark, f"{folder}/journal")
        self._versions = FeedReplica(
            spark, f"{folder}/versions", CUSTOMERS.raw_ddl, partitioning
        )

    def apply(self, load_id: str, customers: DataFrame) -> None:
        """Apply a load of raw customer rows, closing and opening periods for the affected customers."""
        self.journal.run_once(
            load_id,
            partial(self._apply, load_id, customers.where("customer_id IS NOT NULL")),
        )

    def catch_up(self, customers: DataFrame, cutoffs: Sequence[str] = ()) -> None:
        """Given the full raw table, apply the rows added since the last load."""
        apply_incremental_loads(
            {self._versions: customers.where("customer_id IS NOT NULL")},
            cutoffs,
            self.journal,
            self.apply,
        )

    def _apply(self, load_id: str, customers: DataFrame) -> None:
        self._versions.append(customers, load_id)
        affected_ids = customers.select("customer_id").distinct()
        versions = self._versions.read(self._versions.partitions_of(customers))
        periods = self.table.read_for_update(self.table.partitions_of(customers))
        # Materialize the slices: range partitioning uses sampling, so boundaries could change on each evaluation.
        with pinned(
            self.table.spark,
            _range_partition_versions(
                lookup_join(versions, affected_ids, "customer_id", "left_semi")
            ),
        ) as tier_versions:
            self.table.replace(
                union_by_name(
                    [
                        lookup_join(periods, affected_ids, "customer_id", "left_anti"),
                        _build_tier_periods(tier_versions),
                    ]
                )
            )


def customer_tier_history(
    spark: SparkSession,
    sources: Sources,
    cutoffs: Sequence[str] = ("2025-07-01",),
    folder: str | None = None,
) -> DataFrame:
    """Incrementally refresh and return the tier history, splitting new customer rows into loads at ``cutoffs``."""
    history = TierHistory(spark, folder or generate_folder_path(spark, "tier_history"))
    history.catch_up(Feeds(spark, sources).raw(CUSTOMERS), cutoffs)
    return history.table.read()


def _range_partition_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate and range-partition tiers by customer and load time into numbered slices of similar size."""
    deduplicated = get_latest_records(
        versions, ["customer_id", "loaded_at"], CUSTOMERS.version_order
    )
    partitioned = deduplicated.select(
        "customer_id", "loaded_at", "loyalty_tier"
    ).repartitionByRange("customer_id", "loaded_at")
    return with_columns(partitioned, slice="spark_partition_id()")


def _build_tier_periods(tier_versions: DataFrame) -> DataFrame:
    """Build periods from range-partitioned versions. A period starts at a customer's first version and each tier change.

    A customer record that is resent with every sale would be too skewed for one window partition. Versions
    are therefore compared within each slice, and a second window over one row per slice reconciles the boundaries.
    """
    slice_window = "OVER (PARTITION BY customer_id, slice ORDER BY loaded_at)"
    flagged = with_columns(
        tier_versions,
        differs=f"struct(loyalty_tier) IS DISTINCT FROM lag(struct(loyalty_tier)) {slice_window}",
    )
    changes = flagged.where("differs")
    numbered_changes = with_columns(
        changes,
        step=f"row_number() {slice_window}",
        next_step_at=f"lead(loaded_at) {slice_window}",
    )
    period_starts = numbered_changes.join(
        _reconcile_slice_boundaries(numbered_changes), ["customer_id", "slice"]
    ).where("step > carried_over")
    return period_starts.selectExpr(
        "customer_id",
        "periods_before + step - carried_over AS period_no",
        "loyalty_tier",
        "loaded_at AS valid_from",
        "coalesce(next_step_at, next_start_at) AS valid_to",
        "coalesce(next_step_at, next_start_at) IS NULL AS is_current",
    )


def _reconcile_slice_boundaries(numbered_changes: DataFrame) -> DataFrame:
    """Return, per customer and slice, whether the prior tier carries over, the prior period count and the next period start."""
    slice_summaries = aggregate_by(
        numbered_changes,
        ["customer_id", "slice"],
        step_count="count(*)",
        opening="min_by(struct(loyalty_tier), step)",
        closing="max_by(struct(loyalty_tier), step)",
        first_at="min(loaded_at)",
        second_at="min(next_step_at)",
    )
    running_window = "OVER (PARTITION BY customer_id ORDER BY slice)"
    following_window = "OVER (PARTITION BY customer_id ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return with_columns(
        slice_summaries, carried_over=f"int(opening <=> lag(closing) {running_window})"
    ).selectExpr(
        "customer_id",
        "slice",
        "carried_over",
        f"sum(step_count - carried_over) {running_window} - (step_count - carried_over) AS periods_before",
        f"min(if(carried_over = 1, second_at, first_at)) {following_window} AS next_start_at",
    )
