"""Data quality check definitions for the warehouse: 60 on the raw tables, 41 on staging and 25 on the marts."""

from dataclasses import replace

from tillroll.model import ALLOWED_VALUES, SOURCE_BY_ID, SOURCES, VALUE_TYPES, Source
from tillroll.quality.checks import Check

# Raw columns that must be non-null even though they are neither keys nor codes.
_EXTRA_REQUIRED_COLUMNS = ("brand_name", "store_name", "email", "order_date")


def _declare(relation: str, **columns_by_check: list[str]) -> list[Check]:
    """Build a relation's checks. Foreign keys in raw tables reference raw tables; all others reference staging views."""
    checks = []
    for name, columns in columns_by_check.items():
        for column in columns:
            if name == "relationships":
                source = SOURCE_BY_ID[column]
                parent = (
                    source.raw_name if relation.startswith("raw_") else source.view_name
                )
                checks.append(
                    Check(relation, column, name, parent=parent, parent_column=column)
                )
            elif name == "accepted_values":
                checks.append(
                    Check(relation, column, name, values=ALLOWED_VALUES[column])
                )
            else:
                checks.append(Check(relation, column, name))
    return checks


def _build_raw_checks(source: Source) -> list[Check]:
    unique_keys = [source.id, *source.unique_codes]
    required_columns = {
        *unique_keys,
        *source.parents,
        *source.coded_columns,
        *_EXTRA_REQUIRED_COLUMNS,
    }
    return _declare(
        source.raw_name,
        not_null=[column for column in source.columns if column in required_columns],
        unique=unique_keys,
        relationships=list(source.parents),
        accepted_values=list(source.coded_columns),
    )


SOURCE_CHECKS = tuple(
    check for source in SOURCES for check in _build_raw_checks(source)
)

STAGING_CHECKS = (
    *_declare("stg_brands", not_null=["brand_id"], unique=["brand_id"]),
    *_declare(
        "stg_stores",
        not_null=["store_id", "brand_id"],
        unique=["store_id"],
        relationships=["brand_id"],
        accepted_values=["store_type"],
    ),
    *_declare(
        "stg_products",
        not_null=["product_id", "sku"],
        unique=["product_id", "sku"],
        relationships=["brand_id"],
        non_negative=["unit_price", "unit_cost"],
    ),
    *_declare(
        "stg_customers",
        not_null=["customer_id"],
        unique=["customer_id"],
        relationships=["brand_id"],
        accepted_values=["loyalty_tier"],
    ),
    *_declare(
        "stg_orders",
        not_null=["order_id"],
        unique=["order_id"],
        relationships=["customer_id", "store_id"],
        accepted_values=["channel", "order_status"],
    ),
    *_declare(
        "stg_order_items",
        not_null=["order_item_id", "net_amount"],
        unique=["order_item_id"],
        relationships=["order_id", "product_id"],
        non_negative=["net_amount"],
    ),
    *_declare(
        "stg_returns",
        not_null=["return_id", "return_amount"],
        unique=["return_id"],
        relationships=["order_item_id"],
        non_negative=["return_amount"],
    ),
    *_declare(
        "stg_inventory",
        not_null=["inventory_id", "quantity_available"],
        unique=["inventory_id"],
        relationships=["store_id", "product_id"],
        non_negative=["quantity_available"],
    ),
)

MART_CHECKS = (
    *_declare(
        "fct_daily_sales",
        not_null=["daily_sales_key", "order_date", "net_sales"],
        unique=["daily_sales_key"],
        accepted_values=["channel"],
        non_negative=["gross_sales", "net_sales"],
    ),
    *_declare(
        "fct_store_performance",
        not_null=["store_id"],
        unique=["store_id"],
        relationships=["store_id"],
        non_negative=["net_sales", "avg_order_value"],
    ),
    *_declare(
        "fct_inventory_availability",
        not_null=["inventory_id", "quantity_available"],
        unique=["inventory_id"],
        relationships=["store_id", "product_id"],
        non_negative=["quantity_available"],
    ),
    *_declare(
        "fct_return_rates",
        not_null=["product_id"],
        unique=["product_id"],
        relationships=["brand_id"],
        non_negative=["units_sold", "units_returned", "return_amount", "return_rate"],
    ),
)

ALL_CHECKS = (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)


def _to_raw_check(check: Check) -> Check:
    raw_name_by_view = {source.view_name: source.raw_name for source in SOURCES}
    return replace(
        check,
        relation=raw_name_by_view[check.relation],
        parent=raw_name_by_view.get(check.parent),
    )


# A staging view keeps every row of its raw table, with ids and free text unchanged, so each of these
# staging checks finds the same violations as the equivalent check on the raw table.
RAW_CHECK_BY_STAGING_CHECK = {
    check: _to_raw_check(check)
    for check in STAGING_CHECKS
    if check.column not in VALUE_TYPES and _to_raw_check(check) in SOURCE_CHECKS
}


def get_checks(*relations: str) -> list[Check]:
    """Return the checks declared on the given relations."""
    return [check for check in ALL_CHECKS if check.relation in relations]
