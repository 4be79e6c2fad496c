"""Test the reports on the clean dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests import made_up
from tests.compare import rows_of
from tillroll.reports import customers, products, sales, stock

MAY = date(2024, 5, 1)


def to_decimals(*amounts):
    return tuple(map(Decimal, amounts))


def create_tables_with_june_sale(folder):
    """Write tables where customer 1 reorders 12 shirts and store 10 restocks scarves after two stockout snapshots."""
    extra_rows = {
        "orders": ["8,1,10,store,2024-06-10,completed"],
        "order_items": ["8,8,100,12,10.00,0"],
        "inventory": ["5,10,101,0,0,2024-06-07", "6,10,101,9,0,2024-06-30"],
    }
    return made_up.write(folder, made_up.make_clean_tables(**extra_rows))


def test_top_products_exclude_cancelled_orders(spark, tidy):
    assert rows_of(products.top_products(spark, tidy)) == [
        (MAY, 1, "Accessories", 1, 101, "N-2", 3, Decimal("2.01")),
        (MAY, 1, "Tops", 1, 100, "N-1", 3, Decimal("28.50")),
        (MAY, 2, "Bottoms", 1, 200, "S-1", 800, Decimal("15900")),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, tidy):
    classes = products.product_abc_classes(spark, tidy).select(
        "product_id", "sales_rank", "abc_class"
    )
    assert rows_of(classes) == [
        (100, 1, "A"),
        (101, 2, "B"),
        (102, None, "D"),
        (200, 1, "A"),
        (201, None, "D"),
    ]


def test_margins_deduct_refunds_and_reverse_cost_of_returned_goods(spark, tidy):
    assert rows_of(products.margin_after_returns(spark, tidy)) == [
        (MAY, 1, "Accessories", *to_decimals("2.01", "0", "1.50", "0.51"), 0),
        (MAY, 1, "Tops", *to_decimals("28.50", "8.50", "8", "12"), 0),
        (MAY, 2, "Bottoms", *to_decimals("15900", "1030", "5944", "8926"), 0),
        (MAY, 2, "Dresses", *to_decimals("0", "50", "-20", "-30"), 0),
    ]


def test_return_reason_shares_are_computed_per_category_and_channel(spark, tidy):
    assert rows_of(products.return_reasons_and_lag(spark, tidy)) == [
        ("Bottoms", "store", "defect", 1, 50, Decimal("900"), 0.5, 4, 4),
        ("Bottoms", "store", "other", 1, 7, Decimal("130"), 0.5, 5, 5),
        ("Tops", "store", "size", 1, 1, Decimal("8.50"), 1.0, 3, 3),
    ]


def test_multiple_returns_per_line_do_not_double_count_customer_sales(spark, tidy):
    assert rows_of(customers.customer_lifetime_value(spark, tidy)) == [
        (
            1,
            1,
            "none",
            4,
            MAY,
            date(2024, 5, 2),
            *to_decimals("30.51", "8.50", "22.01", "7.63"),
        ),
        (2, 2, "gold", 1, MAY, MAY, *to_decimals("15900", "1030", "14870", "15900")),
    ]


def test_cohort_retention_is_half_when_one_of_two_customers_reorders(spark, tmp_path):
    retention = customers.cohort_retention(
        spark, create_tables_with_june_sale(tmp_path)
    )
    assert rows_of(retention) == [(MAY, 0, 2, 6, 2, 1.0), (MAY, 1, 1, 1, 2, 0.5)]


def test_trends_use_calendar_days(spark, tmp_path):
    days = ["2024-05-07", "2024-05-08", "2025-04-30"]
    orders = [f"{8 + n},1,10,store,{day},completed" for n, day in enumerate(days)]
    tables = made_up.make_clean_tables(
        orders=orders, order_items=[f"{n},{n},100,1,1.00,0" for n in (8, 9, 10)]
    )
    trend = sales.daily_sales_trend(spark, made_up.write(tmp_path, tables)).where(
        "brand_id = 1 AND channel = 'store'"
    )
    assert [row[3:] for row in rows_of(trend)] == [
        (*to_decimals("28.50", "28.50", "28.50", "28.50"), None),
        (*to_decimals("1", "29.50", "29.50", "29.50"), None),
        (*to_decimals("1", "2", "30.50", "30.50"), None),
        to_decimals("1", "1", "1", "1", "28.50"),
    ]


def test_stock_cover_uses_latest_inventory_snapshot(spark, tmp_path):
    assert rows_of(
        stock.stock_cover(spark, create_tables_with_june_sale(tmp_path))
    ) == [
        (10, 100, date(2024, 6, 30), 5, 12, 28 * 5 / 12, "low"),
        (10, 101, date(2024, 6, 30), 9, 0, None, "idle"),
        (10, 200, date(2024, 5, 31), 4, 0, None, "idle"),
    ]


def test_stockout_lasts_until_next_in_stock_snapshot(spark, tmp_path):
    stockouts = stock.stockout_spells(spark, create_tables_with_june_sale(tmp_path))
    assert rows_of(stockouts) == [
        (10, 101, date(2024, 5, 31), date(2024, 6, 7), 2, date(2024, 6, 30), 30)
    ]


def test_receipts_are_derived_from_inventory_snapshots_and_sales(spark, tmp_path):
    assert [
        row[4:]
        for row in rows_of(
            stock.sell_through(spark, create_tables_with_june_sale(tmp_path))
        )
    ] == [
        (5, 6, 12, 13, 12 / 18),
        (3, 0, 0, -3, None),
        (0, 9, 0, 9, 0.0),
    ]
