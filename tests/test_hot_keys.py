"""Test that skewed joins (one key holds half the rows) are split across tasks, even with default session settings."""

import re

import pytest

from tests.compare import get_physical_plan
from tillroll.marts.tables import DAILY_SALES, INVENTORY_AVAILABILITY
from tillroll.model import SOURCES, VALUE_TYPES, is_id
from tillroll.reports.stock import stock_at_sale
from tillroll.sources.deliveries import validate_lines
from tillroll.sources.feeds import Feeds
from tillroll.streaming.monitors import UnmatchedLinesMonitor

SKEWED_KEY_EXPR = "if(id % 2 = 0, 0, id)"
LOADED_AT_EXPR = (
    "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS loaded_at"
)
VALUE_EXPRS_BY_TYPE = {
    "whole": "string(id)",
    "money": "string(id)",
    "date": "string(DATE '2025-01-01' + int(id % 2 * id % 400))",
}


@pytest.fixture(autouse=True)
def small_thresholds(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def rows(spark):
    return spark.range(20_000, numPartitions=8)


@pytest.fixture
def tables(rows):
    """Build synthetic raw tables in which every foreign key is skewed."""

    def get_column_expr(source, column):
        if is_id(column):
            return "id" if column == source.id else SKEWED_KEY_EXPR
        return VALUE_EXPRS_BY_TYPE.get(VALUE_TYPES.get(column), "string(id % 3)")

    return {
        s.raw_name: rows.selectExpr(
            *(f"{get_column_expr(s, c)} AS {c}" for c in s.columns), LOADED_AT_EXPR
        )
        for s in SOURCES
    }


def get_skew_join_keys(df):
    """Execute the DataFrame and return the keys of the joins that AQE optimized for skew."""
    df.collect()
    return " ".join(re.findall(r"Join\(skew=true\) \[(.*?)\]", get_physical_plan(df)))


def test_daily_sales_handles_store_skew(spark, tables):
    assert "store_id" in get_skew_join_keys(DAILY_SALES.rows(Feeds(spark, tables)))


def test_inventory_availability_handles_store_and_product_skew(spark, tables):
    join_keys = get_skew_join_keys(INVENTORY_AVAILABILITY.rows(Feeds(spark, tables)))
    assert "store_id" in join_keys and "product_id" in join_keys


def test_stock_at_sale_handles_product_store_day_skew(spark, tables):
    assert "product_id" in get_skew_join_keys(stock_at_sale(spark, tables))


def test_validate_lines_handles_file_name_skew(rows):
    column_exprs = [
        f"string({SKEWED_KEY_EXPR}) AS file_name",
        "id DIV 2 + 1 AS line_no",
        "'brands' AS source_name",
    ]
    line_text_expr = (
        "if(id < 2, 'brand_id,brand_code,brand_name', id || ',NOR,North') AS line_text"
    )
    assert "file_name" in get_skew_join_keys(
        validate_lines(rows.selectExpr(*column_exprs, line_text_expr, LOADED_AT_EXPR))
    )


def test_unmatched_lines_monitor_handles_order_skew(spark, tables, tmp_path):
    monitor = UnmatchedLinesMonitor(spark, str(tmp_path))
    lines_df = tables["raw_order_items"]
    monitor.apply(
        monitor.prepare(lines_df.limit(0), tables["raw_orders"].where("order_id > 0")),
        0,
    )
    assert get_skew_join_keys(monitor._unmatched(lines_df)).count("order_id") == 3
