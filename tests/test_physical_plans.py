"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from tests.compare import get_physical_plan
from tests.test_against_sql import QUERIES
from tillroll.marts.tables import DAILY_SALES, MARTS
from tillroll.model import ORDER_ITEMS
from tillroll.reports.products import top_products
from tillroll.sources.feeds import Feeds
from tillroll.staging.current import get_current_rows, sold_products

# Matches cross and nested loop joins, Python UDFs, single-partition shuffles and forced broadcasts.
UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition|BroadcastExchange"
)
REPORTS = [
    query for query in QUERIES if not query.__name__.startswith(("stg_", "fct_"))
]


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


@pytest.mark.parametrize("query", REPORTS)
def test_report_avoids_unscalable_operators(spark, tidy, query):
    assert not re.findall(
        UNSCALABLE_PLAN_PATTERN, get_physical_plan(query(spark, tidy))
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_scans_each_input_once_and_avoids_unscalable_operators(spark, tidy, mart):
    plan = get_physical_plan(mart.rows(Feeds(spark, tidy)))
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, plan)
    assert plan.count("FileScan") == len(mart.inputs)


def test_daily_sales_use_predicate_pushdown_and_column_pruning(spark, tidy):
    plan = get_physical_plan(DAILY_SALES.rows(Feeds(spark, tidy)))
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,quantity:string,unit_price:string,discount_amount:string>"
        in plan
    )


def test_deduplication_and_top_n_drop_rows_before_shuffle(spark, tidy):
    assert "partial_max" in get_physical_plan(
        get_current_rows(Feeds(spark, tidy), ORDER_ITEMS)
    )
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(top_products(spark, tidy))
    )


def test_basket_jobs_prune_quantity_and_price_columns(spark, tidy):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(sold_products(Feeds(spark, tidy)))
    )
    assert len(read_schemas) == 2 and not re.search(
        "quantity|unit_price|discount_amount", " ".join(read_schemas)
    )
