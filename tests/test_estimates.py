"""Tests for jobs with no exact SQL reference: estimates are checked against exact values, plans against invariants."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests import made_up
from tests.compare import rows_of, query_sql_records
from tillroll.model import INVENTORY, ORDER_ITEMS, ORDERS, SHELF_LOG, SHELF_SALES
from tillroll.quality.profile import profile_sources
from tillroll.reports.customers import approx_active_customers
from tillroll.reports.sales import approx_order_value_quantiles
from tillroll.reports.shelves import estimate_shelf_losses
from tillroll.reports.shortfall import shortfall
from tillroll.reports.stock import estimate_lost_sales, stock_transfer_plan
from tillroll.sources.records import create_small_df

parametrize_messy_and_medium = pytest.mark.parametrize("data", ["messy", "medium"])


@parametrize_messy_and_medium
def test_profile_metrics_are_exact_or_within_tolerance(spark, data_sets, data):
    folder = data_sets[data]
    counts_by_column = defaultdict(Counter)
    for cell in query_sql_records(folder, "raw_cells"):
        counts_by_column[cell["relation"], cell["column_name"]][cell["value"]] += 1
    profile = profile_sources(spark, folder).collect()
    assert len(profile) == 53

    for row in profile:
        counts = counts_by_column[row.table_name, row.column_name]
        assert (row.row_count, row.null_count) == (counts.total(), counts.pop(None, 0))
        assert row.blank_count == sum(
            count for value, count in counts.items() if not value.strip(" ")
        )
        assert row.max_length == max(map(len, counts))
        assert row.approx_distinct == pytest.approx(len(counts), rel=0.05, abs=2)
        tolerance = row.row_count / 100
        assert counts[row.top_value] >= max(counts.values()) - tolerance
        assert (row.top_count or 0) == pytest.approx(
            counts[row.top_value], abs=tolerance
        )


def test_profile_includes_empty_tables(spark, empty):
    assert [row[2:] for row in profile_sources(spark, empty).collect()] == [
        (0, 0, 0, None, 0, None, None)
    ] * 53


@parametrize_messy_and_medium
def test_approx_active_customers_are_close_to_exact_counts(spark, data_sets, data):
    folder = data_sets[data]
    brand_by_store = {
        store["store_id"]: store["brand_id"]
        for store in query_sql_records(folder, "current_stores")
    }
    buyers = defaultdict(lambda: defaultdict(list))
    for order in query_sql_records(folder, "live_orders"):
        brand_id, day, customer_id = (
            brand_by_store.get(order["store_id"]),
            order["order_date"],
            order["customer_id"],
        )
        if None not in (brand_id, day, customer_id):
            buyers[brand_id][day].append(customer_id)

    rows = approx_active_customers(spark, folder).collect()
    assert len(rows) == sum(map(len, buyers.values()))
    for row in rows:
        buyers_by_day = buyers[row.brand_id]
        assert row.order_count == len(buyers_by_day[row.order_date])
        for estimate, window_days in [
            (row.buyers_1d, 1),
            (row.buyers_28d, 28),
            (row.buyers_to_date, 10**6),
        ]:
            exact_buyers = set().union(
                *(
                    ids
                    for day, ids in buyers_by_day.items()
                    if 0 <= (row.order_date - day).days < window_days
                )
            )
            assert estimate == pytest.approx(len(exact_buyers), rel=0.05, abs=2)


@parametrize_messy_and_medium
def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_sets, data
):
    folder = data_sets[data]
    order_totals = defaultdict(Counter)
    for line in query_sql_records(folder, "sold_lines"):
        if line["net_amount"] is not None:
            order_totals[line["store_id"], line["channel"]][line["order_id"]] += line[
                "net_amount"
            ]

    rows = approx_order_value_quantiles(spark, folder).collect()
    assert len(rows) == len(order_totals)
    for row in rows:
        values = sorted(order_totals[row.store_id, row.channel].values())
        assert (row.order_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in [
            (0.5, row.p50_value),
            (0.9, row.p90_value),
            (0.99, row.p99_value),
        ]:
            rank = values.index(estimate)
            assert rank <= (quantile + 0.01) * len(values) + 1
            assert rank + values.count(estimate) >= (quantile - 0.01) * len(values) - 1


def test_quantiles_preserve_precision_of_very_large_order_values(spark, tmp_path):
    tables = {
        "raw_orders": made_up.parse(
            ORDERS, *(f"{n},1,,store,,completed" for n in (1, 2, 3))
        ),
        "raw_order_items": made_up.parse(
            ORDER_ITEMS, *(f"{n},{n},1,{n}23456789012345678,1.01,0" for n in (1, 2, 3))
        ),
    }
    (row,) = approx_order_value_quantiles(
        spark, made_up.write(tmp_path, tables)
    ).collect()
    assert row.p50_value * 100 == 223456789012345678 * 101


@parametrize_messy_and_medium
def test_transfer_plan_maximizes_units_moved_with_few_transfers(spark, data_sets, data):
    folder = data_sets[data]
    surplus = defaultdict(Counter)
    deficit = defaultdict(Counter)
    for row in query_sql_records(folder, "stock_cover"):
        if row["quantity_available"] is not None:
            balance = max(row["quantity_available"], 0) - max(row["units_28d"], 0)
            (surplus if balance > 0 else deficit)[row["product_id"]][
                row["store_id"]
            ] = abs(balance)

    plan = stock_transfer_plan(spark, folder).collect()
    assert plan and min(transfer.units for transfer in plan) >= 1
    for product_id in {*surplus, *(transfer.product_id for transfer in plan)}:
        transfers = [transfer for transfer in plan if transfer.product_id == product_id]
        outbound, inbound = Counter(), Counter()
        for transfer in transfers:
            outbound[transfer.from_store_id] += transfer.units
            inbound[transfer.to_store_id] += transfer.units
        assert outbound <= surplus[product_id] and inbound <= deficit[product_id]
        assert outbound.total() == min(
            surplus[product_id].total(), deficit[product_id].total()
        )
        assert not transfers or len(transfers) < len(outbound) + len(inbound)


def simulate_inventory(folder, sells_without_stock):
    """Write synthetic store feeds with random demand and occasional restocks. Return the unmet demand in units."""
    rng = random.Random(2)
    feeds, unmet_demand = defaultdict(list), 0
    for store_id in range(40):
        stock = 40
        for offset in range(183):
            day = date(2025, 1, 5) + timedelta(offset)
            row_id = len(feeds[ORDERS])
            stock += 60 * (stock == 0 and rng.random() < 0.05)
            feeds[SHELF_LOG].append(f"{row_id},{store_id},1,{day},{stock}")
            demand = rng.randint(0, 4)
            units_sold = demand if sells_without_stock else min(demand, stock)
            stock = max(stock - units_sold, 0)
            unmet_demand = unmet_demand + demand - units_sold
            feeds[ORDERS].append(f"{row_id},1,{store_id},store,{day},completed")
            feeds[ORDER_ITEMS].append(f"{row_id},{row_id},1,{units_sold},5.00,0")
            feeds[SHELF_SALES].append(
                f"{row_id},{store_id},1,{day},{units_sold},5.00,0"
            )
            if offset % 7 == 0:
                feeds[INVENTORY].append(f"{row_id},{store_id},1,{stock},0,{day}")
    made_up.write(
        folder,
        {
            source.raw_name: made_up.parse(source, *lines)
            for source, lines in feeds.items()
        },
    )
    return unmet_demand


def from_daily_feeds(spark, folder):
    return estimate_shelf_losses(spark, folder, "2025-01-05", "2025-07-06")


@pytest.mark.parametrize("estimator", [estimate_lost_sales, from_daily_feeds])
def test_lost_sales_approximate_unmet_demand(spark, tmp_path, estimator):
    unmet_demand = simulate_inventory(tmp_path, sells_without_stock=False)
    estimates = estimator(spark, tmp_path).collect()
    assert sum(row.lost_units for row in estimates) == pytest.approx(
        unmet_demand, rel=0.1
    )
    assert float(sum(row.lost_net_sales for row in estimates)) == pytest.approx(
        5 * unmet_demand, rel=0.1
    )


@pytest.mark.parametrize("estimator", [estimate_lost_sales, from_daily_feeds])
def test_lost_sales_are_near_zero_when_sales_are_independent_of_stock(
    spark, tmp_path, estimator
):
    assert simulate_inventory(tmp_path, sells_without_stock=True) == 0
    estimates = estimator(spark, tmp_path).collect()
    lost_units = abs(sum(row.lost_units for row in estimates))
    assert lost_units < 2 * math.hypot(*(row.standard_error for row in estimates))
    assert lost_units < 0.03 * sum(row.sold_while_short for row in estimates)


def test_stockouts_caused_by_high_demand_do_not_bias_lost_sales(spark, medium):
    """Sales in this dataset are sparse and continue during stockouts, so the true loss is zero."""
    lost_units, units_sold = (
        estimate_lost_sales(spark, medium)
        .selectExpr("sum(lost_units)", "sum(sold_while_short)")
        .first()
    )
    assert abs(lost_units) < 0.15 * units_sold


@pytest.mark.parametrize("units_per_buyer", [1, 6])
def test_two_standard_errors_cover_true_loss_for_single_and_multi_unit_purchases(
    spark, units_per_buyer
):
    """The synthetic stores sell at the same rate in stockout and in-stock weeks, so each has a true loss of zero."""
    rng = random.Random(3)
    weekly_rows = [
        (
            store_id,
            1,
            week < 6,
            7,
            7,
            units_per_buyer * rng.binomialvariate(500, 0.01),
            0.0,
        )
        for store_id in range(500)
        for week in range(26)
    ]
    ddl = "store_id long, product_id long, is_short boolean, days int, exposure int, units long, net_sales double"
    covered_count = (
        shortfall(create_small_df(spark, weekly_rows, ddl))
        .where("abs(lost_units) < 2 * standard_error")
        .count()
    )
    assert 0.91 < covered_count / 500 < 0.99


def test_lost_sales_are_estimated_only_for_stockouts(spark, messy):
    stockout_keys = {
        (spell["store_id"], spell["product_id"])
        for spell in query_sql_records(messy, "stockout_spells")
    }
    rows = estimate_lost_sales(spark, messy).collect()
    assert set() < {(row.store_id, row.product_id) for row in rows} <= stockout_keys
    assert all(row.lost_units is None or row.standard_error > 0 for row in rows)


def test_shelf_losses_account_for_corrections_day_of_week_and_backorders(
    spark, tmp_path, empty
):
    # Store 1 sells 1 unit a day and 8 on Saturdays, with a stockout on the second Saturday. Store 2 is never stocked.
    log_lines = [
        "1,1,1,2026-01-01,50",
        "2,1,1,2026-02-14,9",
        "3,1,1,2026-02-14,0",
        "4,1,1,2026-02-15,9",
        "5,2,1,2026-02-09,",
    ]
    sales_lines = [
        f"{day},1,1,2026-02-{day:02},{ {7: 8, 14: 2}.get(day, 1) },3.00,0"
        for day in range(1, 17)
    ]
    tables = {
        "shelf_log": made_up.parse(SHELF_LOG, *log_lines),
        "shelf_sales": made_up.parse(SHELF_SALES, *sales_lines, sales_lines[3]),
    }
    losses_df = estimate_shelf_losses(
        spark, made_up.write(tmp_path, tables), "2026-02-02", "2026-02-15"
    )
    store_1, store_2 = rows_of(
        losses_df.select(
            "store_id", "days_short", "sold_while_short", "lost_units", "lost_net_sales"
        )
    )
    assert store_1 == (1, 1, 2, pytest.approx(6), 18) and store_2 == (
        2,
        7,
        0,
        pytest.approx(14),
        42,
    )
    assert estimate_shelf_losses(spark, empty).isEmpty()
