"""Test staging and the marts on a small dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests import made_up
from tests.compare import rows_of
from tillroll.marts import tables
from tillroll.model import BRANDS, ORDER_ITEMS, ORDERS, STORES
from tillroll.reports.sales import daily_sales_trend, sales_cube
from tillroll.sources.feeds import Feeds
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.snapshot import snapshot_current_rows
from tillroll.staging.views import publish_view, stage, stg_order_items, stg_orders


def to_decimals(*amounts):
    return tuple(map(Decimal, amounts))


def test_daily_sales_include_returned_orders_and_exclude_cancelled_or_empty_orders(
    spark, tidy
):
    may_1, may_2 = date(2024, 5, 1), date(2024, 5, 2)
    assert rows_of(tables.fct_daily_sales(spark, tidy)) == [
        (
            may_1,
            1,
            "North",
            "ecommerce",
            1,
            1,
            *to_decimals("1.00", "0.00", "1.00"),
            "2024-05-01|1|ecommerce",
        ),
        (
            may_1,
            1,
            "North",
            "store",
            2,
            4,
            *to_decimals("30.00", "1.50", "28.50"),
            "2024-05-01|1|store",
        ),
        (
            may_1,
            2,
            "South",
            "store",
            1,
            800,
            *to_decimals("16000.00", "100.00", "15900.00"),
            "2024-05-01|2|store",
        ),
        (
            may_2,
            1,
            "North",
            "mobile",
            1,
            1,
            *to_decimals("1.01", "0.00", "1.01"),
            "2024-05-02|1|mobile",
        ),
    ]


def test_store_performance_rounds_half_up_and_excludes_stores_without_sales(
    spark, tidy
):
    mart = tables.fct_store_performance(spark, tidy).select(
        "store_id", "order_count", "net_sales", "avg_order_value"
    )
    assert rows_of(mart) == [
        (10, 2, *to_decimals("28.50", "14.25")),
        (11, 2, *to_decimals("2.01", "1.01")),
        (20, 1, *to_decimals("15900.00", "15900.00")),
    ]


def test_inventory_uses_store_brand(spark, tidy):
    mart = tables.fct_inventory_availability(spark, tidy)
    assert rows_of(
        mart.select("inventory_id", "brand_id", "quantity_available", "is_available")
    ) == [
        (1, 1, 3, True),
        (2, 1, 0, False),
        (3, 1, 4, True),
        (4, 1, 5, True),
    ]


def test_return_rates_are_null_without_sales_and_zero_without_returns(spark, tidy):
    mart = tables.fct_return_rates(spark, tidy).select(
        "product_id", "units_sold", "units_returned", "return_rate"
    )
    assert rows_of(mart) == [
        (100, 3, 1, Decimal("0.3333")),
        (101, 3, 0, 0),
        (102, 0, 0, None),
        (200, 800, 57, Decimal("0.0713")),
        (201, 0, 1, None),
    ]


def test_duplicate_orders_and_lines_multiply_totals_without_join_explosion(spark, tidy):
    feeds = Feeds(spark, tidy)
    sources = {source.raw_name: feeds.raw(source) for source in (STORES, BRANDS)}
    for source in (ORDERS, ORDER_ITEMS):
        first_row_df = feeds.raw(source).where(f"{source.id} = 1")
        sources[source.raw_name] = first_row_df.selectExpr(
            "*", "explode(sequence(1, 1000000)) AS copy"
        ).drop("copy")
    mart = tables.DAILY_SALES.rows(Feeds(spark, sources))
    assert rows_of(mart.select("order_count", "unit_count")) == [(1, 2 * 10**12)]


def test_staging_view_reflects_raw_table_changes(spark, tidy):
    orders = Feeds(spark, tidy).raw(ORDERS)
    warehouse = Warehouse.open(spark)
    warehouse.replace_table("raw_orders", orders)
    assert publish_view(warehouse, ORDERS).count() == 7
    warehouse.replace_table("raw_orders", orders.where("order_id < 3"))
    assert warehouse["stg_orders"].count() == 2


def test_single_mart_can_be_rebuilt_in_named_schema(spark, tidy, schema):
    tables.fct_store_performance(spark, tidy, schema)
    warehouse = Warehouse(spark, schema)
    raw_files = warehouse.replace_table(
        "raw_orders", warehouse["raw_orders"].where("store_id = 10")
    ).inputFiles()
    assert tables.fct_store_performance(spark, warehouse, schema).count() == 1
    assert warehouse["raw_orders"].inputFiles() == raw_files
    assert stg_orders(spark, warehouse).count() == 2


def test_snapshot_rejects_schema_containing_raw_tables(spark, tidy, schema):
    stg_orders(spark, tidy, schema)
    with pytest.raises(ValueError, match="schema of its own"):
        snapshot_current_rows(spark, tidy, schema)


def test_reads_raw_table_from_partitioned_folder(spark, tidy, tmp_path):
    orders = Feeds(spark, tidy).raw(ORDERS)
    orders.write.partitionBy("channel").parquet(f"{tmp_path}/raw_orders")
    assert rows_of(stg_orders(spark, tmp_path)) == rows_of(stage(orders, ORDERS))


def test_strict_staging_reports_invalid_value_even_in_unread_column(
    spark, tidy, tmp_path
):
    assert stg_order_items(spark, tidy, strict=True).count() == 7
    # The unparseable price is synthetic test data.
    folder = made_up.write(
        tmp_path,
        made_up.make_clean_tables(order_items=["8,1,100,,1.00,0", "9,1,100,1,ten,0"]),
    )
    raw_df = Feeds(spark, folder).raw(ORDER_ITEMS)
    for view in (
        stg_order_items(spark, folder, strict=True),
        stage(raw_df, ORDER_ITEMS, strict=True),
    ):
        with pytest.raises(
            SparkRuntimeException, match='raw_order_items.unit_price: "ten"'
        ):
            view.count()


@pytest.mark.parametrize(
    "job",
    [
        tables.fct_daily_sales,
        tables.fct_store_performance,
        tables.fct_return_rates,
        sales_cube,
        daily_sales_trend,
    ],
)
def test_huge_quantities_in_cancelled_order_do_not_overflow(spark, tidy, tmp_path, job):
    raw_tables = made_up.make_clean_tables(
        order_items=[f"{n},6,201,{'9' * 18},1.00,0" for n in range(10, 20)]
    )
    assert rows_of(job(spark, made_up.write(tmp_path, raw_tables))) == rows_of(
        job(spark, tidy)
    )
