"""Schemas of the eight retail sources: columns, keys, value types and allowed values.

Raw tables store each feed as received. Ids are ``bigint``, all other source columns are strings, and
``loaded_at`` is the ingestion timestamp. Nothing is enforced at ingestion; data quality checks run later.
"""

from dataclasses import dataclass

# Target types for parsing the string columns that hold numbers and dates.
VALUE_TYPES = {
    "quantity": "whole",
    "quantity_returned": "whole",
    "quantity_on_hand": "whole",
    "quantity_reserved": "whole",
    "quantity_available": "whole",
    "unit_price": "money",
    "unit_cost": "money",
    "discount_amount": "money",
    "return_amount": "money",
    "opened_date": "date",
    "signup_date": "date",
    "order_date": "date",
    "return_date": "date",
    "snapshot_date": "date",
    "change_date": "date",
    "sale_date": "date",
}

# Allowed values for each categorical column (case-sensitive).
ALLOWED_VALUES = {
    "store_type": ("physical", "online"),
    "category": ("Tops", "Bottoms", "Dresses", "Outerwear", "Accessories"),
    "loyalty_tier": ("none", "silver", "gold"),
    "channel": ("store", "ecommerce", "mobile"),
    "order_status": ("completed", "cancelled", "returned"),
    "return_reason": ("size", "defect", "changed_mind", "other"),
}

# Business keys with the same uniqueness constraint as their table's primary key.
UNIQUE_CODES = ("brand_code", "sku")

# An order counts as a sale unless its status is cancelled or null. Returned orders still count.
IS_SALE = "order_status <> 'cancelled'"

# Landed CSV files awaiting ingestion, one row per line of text.
LANDED_LINES = "landed_lines"
LANDED_LINES_DDL = "file_name string, line_no bigint, source_name string, line_text string, loaded_at timestamp_ntz"


def is_id(column: str) -> bool:
    """Return whether the column is a primary or foreign key."""
    return column.endswith("_id")


@dataclass(frozen=True)
class Source:
    """A source feed. The first column is the primary key, and any other ``*_id`` column is a foreign key."""

    name: str
    columns: tuple[str, ...]
    prefix: str = "raw_"

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def raw_name(self) -> str:
        return self.prefix + self.name

    @property
    def view_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return (*self.columns, "loaded_at")

    @property
    def raw_ddl(self) -> str:
        fields = [
            f"{column} {'bigint' if is_id(column) else 'string'}"
            for column in self.columns
        ]
        return ", ".join([*fields, "loaded_at timestamp_ntz"])

    @property
    def version_order(self) -> tuple[str, ...]:
        """Sort columns that determine the latest version of a row, in order of precedence."""
        return ("loaded_at", *self.columns)

    @property
    def parents(self) -> dict[str, "Source"]:
        """Mapping from each foreign key column to the source it references."""
        return {
            column: SOURCE_BY_ID[column] for column in self.columns[1:] if is_id(column)
        }

    @property
    def typed_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column in VALUE_TYPES)

    @property
    def coded_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column in ALLOWED_VALUES)

    @property
    def unique_codes(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column in UNIQUE_CODES)


BRANDS = Source("brands", ("brand_id", "brand_code", "brand_name"))
STORES = Source(
    "stores",
    (
        "store_id",
        "store_name",
        "brand_id",
        "store_type",
        "city",
        "province",
        "country",
        "opened_date",
    ),
)
PRODUCTS = Source(
    "products",
    (
        "product_id",
        "brand_id",
        "sku",
        "product_name",
        "category",
        "unit_price",
        "unit_cost",
    ),
)
CUSTOMERS = Source(
    "customers",
    (
        "customer_id",
        "brand_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "province",
        "loyalty_tier",
        "signup_date",
    ),
)
ORDERS = Source(
    "orders",
    ("order_id", "customer_id", "store_id", "channel", "order_date", "order_status"),
)
ORDER_ITEMS = Source(
    "order_items",
    (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
    ),
)
RETURNS = Source(
    "returns",
    (
        "return_id",
        "order_id",
        "order_item_id",
        "product_id",
        "return_date",
        "quantity_returned",
        "return_amount",
        "return_reason",
    ),
)
INVENTORY = Source(
    "inventory",
    (
        "inventory_id",
        "store_id",
        "product_id",
        "quantity_on_hand",
        "quantity_reserved",
        "snapshot_date",
    ),
)

# In dependency order: each source comes after the sources it references.
SOURCES = (BRANDS, STORES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, RETURNS, INVENTORY)
SOURCE_BY_ID = {source.id: source for source in SOURCES}

# Daily stock and sales feeds. Used only by reports, not by builds, checks or audits.
SHELF_LOG = Source(
    "shelf_log",
    ("entry_id", "store_id", "product_id", "change_date", "quantity_available"),
    prefix="",
)
SHELF_SALES = Source(
    "shelf_sales",
    (
        "sale_id",
        "store_id",
        "product_id",
        "sale_date",
        "quantity",
        "unit_price",
        "discount_amount",
    ),
    prefix="",
)
