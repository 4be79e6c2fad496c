"""Current rows and facts, deduplicated to the latest version of each record.

Feeds may resend a row, unchanged or corrected. The staging views and marts retain every version
for the data quality checks. Reports and models use only the latest version.
If their sources are a snapshot, these rows are read from it instead of being recomputed.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from tillroll.functions.measures import widen_units
from tillroll.functions.typed import parse_column
from tillroll.model import (
    CUSTOMERS,
    INVENTORY,
    IS_SALE,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    Source,
)
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.operators.sieve import (
    is_large_parquet,
    split_by_bloom_filter,
    split_duplicate_candidates,
)
from tillroll.operators.versions import get_latest_records
from tillroll.sources.feeds import Feeds
from tillroll.staging.views import stage

# Inventory is tracked per store and product.
STORE_PRODUCT_KEY = ["store_id", "product_id"]

# Maps each sales measure to the order line column that it sums.
SALES_MEASURES = {
    "unit_count": "quantity",
    "gross_sales": "gross_amount",
    "total_discount": "discount_amount",
    "net_sales": "net_amount",
}


def snapshot_name(name: str) -> str:
    """Return the snapshot table name for a source or for one of the facts in this module."""
    return f"snapshot_{name}"


def _unless_in_snapshot(
    compute: Callable[[Feeds], DataFrame],
) -> Callable[[Feeds], DataFrame]:
    @wraps(compute)
    def read_or_compute(feeds: Feeds) -> DataFrame:
        snapshot_df = feeds.stored(snapshot_name(compute.__name__))
        return compute(feeds) if snapshot_df is None else snapshot_df

    return read_or_compute


def deduplicate_and_stage(raw_df: DataFrame, source: Source) -> DataFrame:
    """Keep the latest raw row for each id and cast its columns. Rows with a null id are dropped."""
    return stage(
        get_latest_records(
            raw_df.where(f"{source.id} IS NOT NULL"), [source.id], source.version_order
        ),
        source,
    )


def get_current_rows(feeds: Feeds, source: Source) -> DataFrame:
    """Return the current rows of a source, from the snapshot if there is one."""
    snapshot_df = feeds.stored(snapshot_name(source.name))
    return _compute_current_rows(feeds, source) if snapshot_df is None else snapshot_df


def get_current_columns(
    feeds: Feeds, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Return the id and the given columns of the current rows, pruning all columns after the last one selected.

    Versions are compared left to right, so later columns only break ties between rows that match on these.
    """
    current_df = feeds.stored(snapshot_name(source.name))
    if current_df is None:
        pruned_columns = source.columns[
            max(map(source.columns.index, [source.id, *columns])) + 1 :
        ]
        current_df = _compute_current_rows(feeds, source, pruned_columns)
    return current_df.select(source.id, *columns)


def _compute_current_rows(
    feeds: Feeds, source: Source, pruned_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the current rows. In a large table, only duplicate candidates are shuffled and sorted."""
    raw_df = with_columns(
        feeds.raw(source), **dict.fromkeys(pruned_columns, "string(NULL)")
    )
    if not (feeds.are_stored() and is_large_parquet(raw_df)):
        return deduplicate_and_stage(raw_df, source)
    candidates_df, unique_df = split_duplicate_candidates(raw_df, source.id)
    return union_by_name(
        [deduplicate_and_stage(candidates_df, source), stage(unique_df, source)]
    )


def join_current_columns(
    df: DataFrame, feeds: Feeds, source: Source, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add columns from the source's current rows, joining on its id. Each is ``name`` or ``name AS alias``."""
    lookup_df = get_current_columns(
        feeds, source, [column.split()[0] for column in columns]
    )
    return lookup_join(df, lookup_df.selectExpr(source.id, *columns), source.id, how)


def live_orders(feeds: Feeds) -> DataFrame:
    """Return the current orders that count as sales, including those without lines."""
    return get_current_rows(feeds, ORDERS).where(IS_SALE)


def customer_orders(feeds: Feeds) -> DataFrame:
    """Return the :func:`live_orders` that have a customer id and an order date."""
    return live_orders(feeds).where(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )


@_unless_in_snapshot
def sold_lines(feeds: Feeds) -> DataFrame:
    """Return the current order lines joined to their headers in :func:`live_orders`."""
    return lookup_join(
        get_current_rows(feeds, ORDER_ITEMS), live_orders(feeds), "order_id"
    )


def sold_products(feeds: Feeds) -> DataFrame:
    """Return the sold lines without quantities and amounts, to avoid reading and shuffling those columns."""
    lines = feeds.stored(snapshot_name(sold_lines.__name__))
    if lines is None:
        lines = lookup_join(
            get_current_columns(feeds, ORDER_ITEMS, ["order_id", "product_id"]),
            live_orders(feeds),
            "order_id",
        )
    return lines.select("order_item_id", "product_id", *ORDERS.columns)


def estimate_max_sold_lines(feeds: Feeds) -> int:
    """Return an upper bound on the number of sold lines without computing them."""
    lines = feeds.stored(snapshot_name(sold_lines.__name__))
    return (feeds.raw(ORDER_ITEMS) if lines is None else lines).count()


@_unless_in_snapshot
def returned_lines(feeds: Feeds) -> DataFrame:
    """Return the current order lines referenced by a return. Filtering first avoids deduplicating the other lines."""
    lines = feeds.raw(ORDER_ITEMS)
    returned_ids = feeds.raw(RETURNS).select("order_item_id")
    if feeds.are_stored() and is_large_parquet(lines):
        lines, _ = split_by_bloom_filter(lines, returned_ids)
    return deduplicate_and_stage(
        lookup_join(lines, returned_ids.distinct(), "order_item_id", "left_semi"),
        ORDER_ITEMS,
    )


def aggregate_order_totals(lines: DataFrame, **measures: str) -> DataFrame:
    """Aggregate typed lines by ``order_id`` into the sales measures and any additional ``measures``.

    A sales measure is null if all its inputs are null. Units are summed as decimals, so that an order
    that is filtered out later cannot overflow here.
    """
    sum_exprs = {name: f"sum({column})" for name, column in SALES_MEASURES.items()}
    return aggregate_by(
        with_columns(lines, quantity=widen_units("quantity")),
        ["order_id"],
        **sum_exprs,
        **measures,
    )


@_unless_in_snapshot
def sold_orders(feeds: Feeds) -> DataFrame:
    """Return the :func:`live_orders` that have lines, one row per order, with the sales measures.

    Prefer this to :func:`sold_lines` when product detail is not needed. Lines are aggregated before
    joining to their header, so the join is one-to-one and orders can be counted without ``distinct``.
    """
    orders_with_totals = live_orders(feeds).join(
        aggregate_order_totals(get_current_rows(feeds, ORDER_ITEMS)), "order_id"
    )
    return with_columns(orders_with_totals, unit_count="bigint(unit_count)")


@_unless_in_snapshot
def daily_tiers(feeds: Feeds) -> DataFrame:
    """Return each customer's end-of-day loyalty tier for every ``day`` on which their record was loaded."""
    versions = with_columns(
        feeds.raw(CUSTOMERS).where("customer_id IS NOT NULL"), day="date(loaded_at)"
    )
    key_columns = ["customer_id", "day"]
    return get_latest_records(versions, key_columns, CUSTOMERS.version_order).select(
        *key_columns, "loyalty_tier"
    )


def filter_valid_stock_counts(raw_inventory: DataFrame) -> DataFrame:
    """Keep raw inventory rows that have a store, a product and a valid date, parsed into ``counted_on``."""
    parsed_df = with_columns(raw_inventory, counted_on=parse_column("snapshot_date"))
    return parsed_df.where(
        "store_id IS NOT NULL AND product_id IS NOT NULL AND counted_on IS NOT NULL"
    )


@_unless_in_snapshot
def stock_counts(feeds: Feeds) -> DataFrame:
    """Return the latest typed inventory row per store, product and date. A recount supersedes earlier counts."""
    latest_df = get_latest_records(
        filter_valid_stock_counts(feeds.raw(INVENTORY)),
        [*STORE_PRODUCT_KEY, "counted_on"],
        INVENTORY.version_order,
    )
    return stage(latest_df, INVENTORY)
