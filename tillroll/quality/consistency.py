"""Consistency audits for rows that are individually valid but conflict with each other."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.measures import sum_money, sum_units
from tillroll.functions.typed import parse_column
from tillroll.model import INVENTORY, ORDER_ITEMS, ORDERS, RETURNS
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.feeds import Feeds, Sources
from tillroll.staging.current import (
    STORE_PRODUCT_KEY,
    get_current_rows,
    filter_valid_stock_counts,
    returned_lines,
    join_current_columns,
)

# Conditions under which a return is inconsistent with its order line, by rule name.
_REFERENCE_MISMATCH_CONDITIONS = {
    "wrong_order": "claimed_order IS DISTINCT FROM order_id",
    "wrong_product": "claimed_product IS DISTINCT FROM product_id",
    "before_order": "return_date < order_date",
    "cancelled_order": "order_status = 'cancelled'",
}


def audit_return_totals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find order lines whose total returns exceed the quantity sold or the amount paid.

    This catches duplicate refunds issued under different return ids, each of which is valid on its own.
    """
    feeds = Feeds(spark, sources)
    return_totals_df = aggregate_by(
        get_current_rows(feeds, RETURNS),
        ["order_item_id"],
        return_count="count(*)",
        units_returned=sum_units("quantity_returned"),
        refunded=sum_money("return_amount"),
    )
    order_items_df = get_current_rows(feeds, ORDER_ITEMS).select(
        "order_item_id", "quantity", "net_amount"
    )
    return with_columns(
        order_items_df.join(return_totals_df, "order_item_id"),
        too_many_units="coalesce(units_returned > quantity, false)",
        too_much_refunded="coalesce(refunded > net_amount, false)",
    ).where("too_many_units OR too_much_refunded")


def audit_return_links(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find returns that mismatch their line's order or product, predate the sale, or belong to a cancelled order."""
    feeds = Feeds(spark, sources)
    returns_df = get_current_rows(feeds, RETURNS).withColumnsRenamed(
        {"order_id": "claimed_order", "product_id": "claimed_product"}
    )
    with_line_df = lookup_join(returns_df, returned_lines(feeds), "order_item_id")
    with_order_df = join_current_columns(
        with_line_df, feeds, ORDERS, "order_date", "order_status", how="left"
    )
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in _REFERENCE_MISMATCH_CONDITIONS.items()
    )
    results_df = with_order_df.selectExpr(
        "return_id",
        f"explode(array({rule_exprs})) AS rule",
        "order_item_id",
        "return_amount",
    )
    return results_df.where("rule IS NOT NULL")


def audit_inventory_grain(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find duplicate stock counts per store, product and date, and flag those with conflicting quantities.

    These duplicates violate the inventory mart's grain and inflate its totals.
    """
    inventory_df = with_columns(
        filter_valid_stock_counts(Feeds(spark, sources).raw(INVENTORY)),
        on_hand=parse_column("quantity_on_hand"),
        reserved=parse_column("quantity_reserved"),
    )
    conflict_conditions = [
        f"min({column}) IS DISTINCT FROM max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in ("on_hand", "reserved")
    ]
    return aggregate_by(
        inventory_df,
        [*STORE_PRODUCT_KEY, "counted_on AS snapshot_date"],
        row_count="count(*)",
        id_count="count(DISTINCT inventory_id)",
        is_conflict=" OR ".join(conflict_conditions),
        newest_inventory_id="max(struct(loaded_at, inventory_id)).inventory_id",
    ).where("row_count > 1")
