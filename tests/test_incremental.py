"""Test that incremental loads produce correct tables without rewriting unaffected partitions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import made_up
from tests.compare import assert_matches_sql, list_parquet_files, sort_rows, rows_of
from tillroll.incremental.daily_sales import DailySalesRefresh, refresh_daily_sales
from tillroll.incremental.orders import OrdersTable
from tillroll.incremental.tier_history import TierHistory, customer_tier_history
from tillroll.model import CUSTOMERS, LANDED_LINES_DDL, ORDER_ITEMS, ORDERS
from tillroll.sources.deliveries import validate_lines
from tillroll.sources.records import create_small_df


def raw(spark, source, *lines, day):
    return create_small_df(
        spark, made_up.parse(source, *lines, at=datetime(2025, 1, day)), source.raw_ddl
    )


def make_customer_line(tier):
    return f"1,1,Ash,One,one@example.com,Alpha,AA,{tier},2022-01-01"


def test_refresh_rewrites_only_affected_months_and_recovers_from_failure(
    spark, tidy, tmp_path, monkeypatch
):
    refresh = DailySalesRefresh(spark, str(tmp_path), tidy)
    orders = [f"{n},1,10,store,2024-0{n}-15,completed" for n in (1, 2, 3, 4)]
    order_lines = [f"{n},{n},100,1,{n}.00,0" for n in (1, 2, 3, 4, 5)]
    refresh.apply(
        "first",
        raw(spark, ORDERS, *orders, day=1),
        raw(spark, ORDER_ITEMS, *order_lines, day=1),
    )
    files_before = list_parquet_files(tmp_path / "daily_sales")

    # Order 2 is cancelled, order 3 moves to June, the header of order 5 arrives late, and line 4 moves to order 5.
    corrections = [
        "2,1,10,store,2024-02-15,cancelled",
        "3,1,20,store,2024-06-01,completed",
        "5,1,10,store,,completed",
    ]
    second_batch = (
        raw(spark, ORDERS, *corrections, day=2),
        raw(spark, ORDER_ITEMS, "4,5,100,1,4.00,0", day=2),
    )
    monkeypatch.setattr(refresh.table, "replace", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.apply("second", *second_batch)

    resumed_refresh = DailySalesRefresh(spark, str(tmp_path), tidy)
    resumed_refresh.apply("second", *second_batch)
    files_after = list_parquet_files(tmp_path / "daily_sales")
    assert rows_of(
        resumed_refresh.table.read().select(
            "order_date", "brand_id", "order_count", "net_sales"
        )
    ) == [
        (None, 1, 1, Decimal(9)),
        (date(2024, 1, 15), 1, 1, Decimal(1)),
        (date(2024, 6, 1), 2, 1, Decimal(3)),
    ]
    assert {path.parent.name for path in files_before & files_after} == {"month=202401"}
    resumed_refresh.apply("second", *second_batch)
    assert list_parquet_files(tmp_path / "daily_sales") == files_after

    updated_sources = made_up.write(
        tmp_path / "renamed", made_up.make_clean_tables(brands=["2,SOU,Southern"])
    )
    DailySalesRefresh(spark, str(tmp_path), updated_sources).restate_brands()
    assert rows_of(resumed_refresh.table.read().select("brand_name")) == [
        ("North",),
        ("North",),
        ("Southern",),
    ]


def test_orders_merge_is_idempotent_and_handles_out_of_order_files(spark, tmp_path):
    def make_validated_df(file_name, *lines, day):
        landed_lines = made_up.make_landed_lines(
            file_name,
            "orders",
            ",".join(ORDERS.columns),
            *lines,
            at=datetime(2025, 1, day),
        )
        return validate_lines(create_small_df(spark, landed_lines, LANDED_LINES_DDL))

    # The last line deliberately has too few fields so that it is rejected.
    early_df = make_validated_df(
        "early.csv",
        "001,1,10,store,2025-01-01,returned",
        "2,1,10,store,2025-01-01,returned",
        "3,1",
        day=1,
    )
    late_df = make_validated_df("late.csv", "1,,10,store,2025-01-01,cancelled", day=2)
    orders_table = OrdersTable(spark, str(tmp_path))
    orders_table.seed(
        raw(
            spark,
            ORDERS,
            *(f"{n},1,10,store,2025-01-01,completed" for n in (1, 2, 10**12)),
            day=1,
        )
    )
    files_before = list_parquet_files(tmp_path / "orders")
    for delivery_df in (late_df, early_df, early_df):
        orders_table.merge(delivery_df)

    assert rows_of(
        orders_table.read().select(
            "order_id", "customer_id", "order_status", "source_file"
        )
    ) == [
        (1, None, "cancelled", "late.csv"),
        (2, 1, "returned", "early.csv"),
        (10**12, 1, "completed", None),
    ]
    assert rows_of(
        orders_table.rejected.read().select("file_name", "line_no", "reason")
    ) == [("early.csv", 4, "malformed")]
    (unchanged_file,) = files_before & list_parquet_files(tmp_path / "orders")
    assert (
        spark.read.parquet(f"{tmp_path}/orders/{unchanged_file}").first().order_id
        == 10**12
    )


def test_late_arriving_version_splits_validity_period(spark, tmp_path):
    history = TierHistory(spark, str(tmp_path))
    initial_df, resent_df = (
        raw(spark, CUSTOMERS, make_customer_line("gold"), day=day) for day in (1, 9)
    )
    history.apply("first", initial_df.union(resent_df))
    for batch_name in ("late", "late_again"):
        history.apply(batch_name, raw(spark, CUSTOMERS, make_customer_line(""), day=5))
    assert rows_of(history.table.read()) == [
        (1, 1, "gold", datetime(2025, 1, 1), datetime(2025, 1, 5), False),
        (1, 2, None, datetime(2025, 1, 5), datetime(2025, 1, 9), False),
        (1, 3, "gold", datetime(2025, 1, 9), None, True),
    ]


def test_tier_history_rerun_applies_only_new_rows(spark, tmp_path):
    initial_df = raw(spark, CUSTOMERS, make_customer_line("none"), day=1)
    customer_tier_history(
        spark, {"raw_customers": initial_df}, cutoffs=[], folder=str(tmp_path)
    )
    files_before = list_parquet_files(tmp_path)
    customer_tier_history(
        spark, {"raw_customers": initial_df}, cutoffs=[], folder=str(tmp_path)
    )
    assert list_parquet_files(tmp_path) == files_before

    updated_df = initial_df.union(
        raw(spark, CUSTOMERS, make_customer_line("gold"), day=2)
    )
    assert (
        customer_tier_history(
            spark, {"raw_customers": updated_df}, cutoffs=[], folder=str(tmp_path)
        ).count()
        == 2
    )


def test_incremental_refresh_ingests_each_row_once_and_skips_unaffected_months(
    spark, tmp_path
):
    tables = made_up.make_clean_tables()
    folder = tmp_path / "job"
    # Later runs add a new order, then a duplicate with the same timestamp, then a line with a backdated timestamp.
    batches = [
        (1, [], []),
        (9, ["8,1,10,store,2024-09-01,completed"], ["8,8,100,1,1.00,0"]),
        (9, [], ["8,8,100,1,1.00,0", "9,8,100,1,2.00,0"]),
        (5, [], ["10,8,100,1,4.00,0"]),
    ]
    for run_index, (day, orders, order_lines) in enumerate(batches):
        tables["raw_orders"] += made_up.parse(
            ORDERS, *orders, at=datetime(2025, 1, day)
        )
        tables["raw_order_items"] += made_up.parse(
            ORDER_ITEMS, *order_lines, at=datetime(2025, 1, day)
        )
        sources = made_up.write(tmp_path / str(run_index), tables)
        may_files = list_parquet_files(folder / "daily_sales" / "month=202405")
        assert_matches_sql(
            refresh_daily_sales(spark, sources, [], str(folder)),
            sources,
            "current_daily_sales",
        )
        assert (
            not run_index
            or list_parquet_files(folder / "daily_sales" / "month=202405") == may_files
        )
    for source in (ORDERS, ORDER_ITEMS):
        log_df = spark.read.parquet(str(folder / source.name)).select(
            *source.raw_columns
        )
        assert rows_of(log_df) == sort_rows(tables[source.raw_name])


def test_many_versions_in_one_hour_are_stored_once_across_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    tiers = ["gold", "gold", "gold", "none", ""] * 60
    timestamps = [
        datetime(2025, 1, 1) + timedelta(seconds=n) for n in range(len(tiers))
    ]
    rows = [
        made_up.parse(CUSTOMERS, make_customer_line(tier), at=ts)[0]
        for tier, ts in zip(tiers, timestamps, strict=True)
    ]
    for input_rows in (rows[:101], rows):
        sources = made_up.write(
            tmp_path / str(len(input_rows)), {"raw_customers": input_rows}
        )
        history_df = customer_tier_history(spark, sources, folder=f"{tmp_path}/job")
    assert_matches_sql(history_df, sources, "customer_tier_history")
    assert spark.read.parquet(f"{tmp_path}/job/versions").count() == len(rows)


def test_interrupted_refresh_resumes_and_includes_new_rows(
    spark, tmp_path, monkeypatch
):
    tables = made_up.make_clean_tables()
    folder = f"{tmp_path}/job"

    def append_and_refresh(day):
        tables["raw_order_items"] += made_up.parse(
            ORDER_ITEMS, f"{day},1,100,1,1.00,0", at=datetime(2025, 1, day)
        )
        sources = made_up.write(tmp_path / str(day), tables)
        assert_matches_sql(
            refresh_daily_sales(spark, sources, [], folder),
            sources,
            "current_daily_sales",
        )

    append_and_refresh(10)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DailySalesRefresh, "_restate_orders", lambda *_: 1 / 0)
        append_and_refresh(11)
    append_and_refresh(12)
    assert spark.read.parquet(f"{folder}/order_items").count() == len(
        tables["raw_order_items"]
    )
