"""Tests for streaming jobs under failures, restarts and out-of-order data."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    list_parquet_files,
    get_physical_plan,
    rows_of,
)
from tillroll.marts import facts
from tillroll.marts.tables import DAILY_SALES, RETURN_RATES
from tillroll.model import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from tillroll.sources.feeds import Feeds
from tillroll.sources.folders import exists, materialize
from tillroll.streaming.deliveries import LiveDeliveries
from tillroll.streaming.latest import LiveOrders, LiveStock
from tillroll.streaming.marts import LiveDailySales, LiveReturnRates
from tillroll.streaming.monitors import (
    LineQualityMonitor,
    UnmatchedLinesMonitor,
    stream_unmatched_lines,
)

JOBS = {
    LiveDeliveries: "delivery_ledger",
    LiveDailySales: "fct_daily_sales",
    LiveReturnRates: "fct_return_rates",
    LiveOrders: "order_deliveries",
    LiveStock: "stock_position",
    LineQualityMonitor: "line_quality",
    UnmatchedLinesMonitor: "unmatched_lines",
}
ORDER_SENSITIVE_JOBS = (LineQualityMonitor, UnmatchedLinesMonitor)


def test_alert_is_emitted_on_timeout_and_never_retracted(spark, tmp_path):
    job = UnmatchedLinesMonitor(spark, f"{tmp_path}/job")
    start = datetime(1969, 12, 31)

    def write_input_files(file_name, delay, line_order_ids, header_order_ids):
        loaded_at = start + delay
        lines = made_up.parse(
            ORDER_ITEMS,
            *(f"{order_id},{order_id},1,1,1,0" for order_id in line_order_ids),
            at=loaded_at,
        )
        headers = made_up.parse(
            ORDERS, *(f"{order_id},,,,," for order_id in header_order_ids), at=loaded_at
        )
        made_up.write_parquet_file(
            tmp_path / "raw_order_items" / file_name, "raw_order_items", lines
        )
        made_up.write_parquet_file(
            tmp_path / "raw_orders" / file_name, "raw_orders", headers
        )

    write_input_files(
        "a.parquet", timedelta(0), line_order_ids=[1, 2, 2], header_order_ids=[]
    )
    write_input_files(
        "b.parquet", timedelta(hours=24), line_order_ids=[8], header_order_ids=[8]
    )
    job.catch_up(str(tmp_path))
    assert job.result().isEmpty()

    write_input_files(
        "c.parquet", timedelta(hours=24), line_order_ids=[], header_order_ids=[1]
    )
    write_input_files(
        "d.parquet",
        timedelta(hours=24, seconds=2),
        line_order_ids=[9],
        header_order_ids=[2],
    )
    job.catch_up(str(tmp_path))
    assert rows_of(job.result()) == [(2, 2, start)] * 2


def test_interrupted_backfill_resumes_from_checkpoint(spark, small, tmp_path):
    attempted_batch_ids = []

    class FailOnceJob(LiveOrders):
        def apply(self, batch, batch_id):
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise RuntimeError("power cut")
            super().apply(batch, batch_id)

    orders = Feeds(spark, small).raw(ORDERS)
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailOnceJob(spark, str(tmp_path)).backfill(orders)
    for _ in range(2):
        assert_matches_sql(
            FailOnceJob(spark, str(tmp_path)).backfill(orders),
            small,
            "order_deliveries",
        )
    assert attempted_batch_ids == [0, 1, 1, 2]


@pytest.mark.alone
def test_stream_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    LiveOrders(spark, f"{tmp_path}/job").catch_up(f"{tmp_path}/inbox")
    assert spark.conf.getAll == original_conf
    assert "spark.sql.streaming.stateStore.providerClass" not in original_conf


def test_return_rates_include_all_products_when_inbox_is_empty(spark, tidy, tmp_path):
    job = LiveReturnRates(spark, f"{tmp_path}/job", tidy)
    job.catch_up(f"{tmp_path}/inbox")
    assert rows_of(job.result().select("units_sold", "return_rate")) == [(0, None)] * 5


@pytest.mark.parametrize(
    ("job_type", "mart"),
    [(LiveDailySales, DAILY_SALES), (LiveReturnRates, RETURN_RATES)],
)
def test_streaming_mart_matches_batch_mart_as_lookup_tables_grow(
    spark, tmp_path, job_type, mart
):
    loads = [
        # Missing references: the header of order 8, product 300, and store 30 (used by order 9).
        {
            ORDER_ITEMS: ["8,8,100,1,20.00,0", "9,1,300,2,5.00,0", "10,9,100,1,7.00,0"],
            ORDERS: ["9,1,30,store,2024-05-01,completed"],
        },
        {
            ORDER_ITEMS: ["11,8,100,1,30.00,0"],
            ORDERS: ["8,1,10,store,2024-07-01,completed"],
            PRODUCTS: ["300,1,N-4,Cap,Accessories,5.00,1.00"],
        },
        # No new streaming input. At the same load time, a header is redelivered and a cancelled order is reinstated.
        {
            ORDERS: [
                "8,1,11,store,2024-07-01,completed",
                "6,2,21,ecommerce,2024-05-02,completed",
            ],
            STORES: ["30,New,2,physical,Beta,BB,CA,2024-01-01"],
        },
    ]
    tables_dir = tmp_path / "tables"
    for name, rows in made_up.make_clean_tables().items():
        made_up.write_parquet_file(tables_dir / name / "first.parquet", name, rows)
    for index, (day, lines_by_source) in enumerate(zip([1, 2, 2], loads, strict=True)):
        for source, lines in lines_by_source.items():
            rows = made_up.parse(source, *lines, at=datetime(2025, 1, day))
            made_up.write_parquet_file(
                tables_dir / source.raw_name / f"{index}.parquet", source.raw_name, rows
            )
        job = job_type(spark, f"{tmp_path}/job", tables_dir)
        job.catch_up(str(tables_dir))
        assert rows_of(job.result()) == rows_of(mart.rows(Feeds(spark, tables_dir)))


def test_streaming_after_finalized_backfill_retracts_false_alerts_and_checks_late_lines(
    spark, tmp_path
):
    noon = datetime(2025, 1, 10, 12)
    job_dir = tmp_path / "job"
    history = {
        "raw_order_items": made_up.parse(
            ORDER_ITEMS, "1,1,1,1,1,0", "2,2,1,1,1,0", at=noon
        )
    }
    alerts = stream_unmatched_lines(
        spark, made_up.write(tmp_path / "history", history), str(job_dir)
    )
    assert rows_of(alerts.select("order_item_id")) == [(1,), (2,)]

    def ingest_and_get_alerted_ids(source, line, delay):
        rows = made_up.parse(source, line, at=noon + delay)
        made_up.write_parquet_file(
            job_dir / "inbox" / source.raw_name / f"{line[0]}.parquet",
            source.raw_name,
            rows,
        )
        job = UnmatchedLinesMonitor(spark, str(job_dir))
        job.catch_up(f"{job_dir}/inbox")
        return [line_id for line_id, *_ in rows_of(job.result())]

    assert ingest_and_get_alerted_ids(ORDERS, "2,,,,,", timedelta(hours=1)) == []
    assert ingest_and_get_alerted_ids(ORDERS, "7,,,,,", timedelta(days=2)) == [1]
    assert ingest_and_get_alerted_ids(
        ORDER_ITEMS, "3,3,1,1,1,0", timedelta(days=-3)
    ) == [1, 3]


@pytest.mark.parametrize("seconds_apart", [0, 60])
def test_short_backfill_runs_three_batches_and_removes_staged_files(
    spark, tmp_path, seconds_apart
):
    batch_sizes = []

    class RowCountingJob(LiveOrders):
        def apply(self, batch, batch_id):
            batch_sizes.append(batch.count())

    rows = [
        (n, *[None] * 5, made_up.NEW_YEAR + timedelta(seconds=n * seconds_apart))
        for n in range(30)
    ]
    orders = Feeds(
        spark, made_up.write(tmp_path / "history", {"raw_orders": rows})
    ).raw(ORDERS)
    RowCountingJob(spark, f"{tmp_path}/job").backfill(orders)
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 30 and min(batch_sizes) >= 9
    assert not list_parquet_files(
        tmp_path / "job" / "inbox"
    ) and not list_parquet_files(tmp_path / "job" / "backlog")
    with pytest.raises(ValueError, match="Newer rows belong in"):
        RowCountingJob(spark, f"{tmp_path}/job").backfill(orders.union(orders))


def test_one_late_stock_row_rewrites_one_small_partition(spark, tmp_path):
    stock_lines = [
        f"1,{store},{product * 500},5,0,2025-01-05"
        for store in range(16)
        for product in range(200)
    ]
    job = LiveStock(spark, f"{tmp_path}/job")
    table_dir = tmp_path / "job" / "stock_position"
    for name, lines in {
        "all": stock_lines,
        "late": ["2,7,50000,9,0,2025-01-05"],
    }.items():
        files_before = list_parquet_files(table_dir)
        made_up.write_parquet_file(
            tmp_path / "raw_inventory" / name,
            "raw_inventory",
            made_up.parse(INVENTORY, *lines),
        )
        job.catch_up(str(tmp_path))
    (rewritten_file,) = list_parquet_files(table_dir) - files_before
    assert (
        spark.read.parquet(str(table_dir / rewritten_file)).count()
        <= len(stock_lines) / 60
    )
    assert rows_of(job.result().groupBy("quantity_on_hand").count()) == [
        (5, len(stock_lines) - 1),
        (9, 1),
    ]


@pytest.mark.parametrize(
    ("job_type", "mart"),
    [(LiveDailySales, DAILY_SALES), (LiveReturnRates, RETURN_RATES)],
)
def test_header_arriving_between_crash_and_replay_is_counted_once(
    spark, tmp_path, job_type, mart
):
    class FailAfterApplyJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("power cut")

    tables_dir = tmp_path / "tables"
    for name, rows in made_up.make_clean_tables(
        order_items=["8,8,100,1,20.00,0"]
    ).items():
        made_up.write_parquet_file(tables_dir / name / "first.parquet", name, rows)
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailAfterApplyJob(spark, f"{tmp_path}/job", tables_dir).catch_up(
            str(tables_dir)
        )

    header = made_up.parse(ORDERS, "8,1,10,store,2024-05-01,completed")
    made_up.write_parquet_file(
        tables_dir / "raw_orders" / "late.parquet", "raw_orders", header
    )
    resumed_job = job_type(spark, f"{tmp_path}/job", tables_dir)
    resumed_job.catch_up(str(tables_dir))
    assert rows_of(resumed_job.result()) == rows_of(mart.rows(Feeds(spark, tables_dir)))


def test_materialized_files_are_removed_after_batch(spark, tmp_path):
    materialized_files = []

    class MaterializingJob(LiveOrders):
        def apply(self, batch, batch_id):
            materialized_files.extend(materialize(batch).inputFiles())

    name = ORDERS.raw_name
    made_up.write_parquet_file(
        tmp_path / "inbox" / name / "first.parquet",
        name,
        made_up.make_clean_tables()[name],
    )
    MaterializingJob(spark, f"{tmp_path}/job").catch_up(f"{tmp_path}/inbox")
    assert materialized_files and not any(
        exists(spark, path) for path in materialized_files
    )


def test_seen_line_ids_are_stored_as_bitmaps_and_duplicates_counted_by_load_date(
    spark, tmp_path
):
    job = LineQualityMonitor(
        spark, f"{tmp_path}/job", made_up.write(tmp_path / "tables", {})
    )
    boundary_ids = [-(2**63), 2**63 - 1]
    batches = [
        {2: [5, 5, 700, *boundary_ids], 1: [*range(-64, 640), None]},
        {3: [5, 701, 701, *boundary_ids], 4: [701, 702]},
    ]
    for index, ids_by_day in enumerate(batches):
        rows = [
            (line_id, 1, 1, "1", "1", "0", datetime(2025, 1, day))
            for day, ids in ids_by_day.items()
            for line_id in ids
        ]
        made_up.write_parquet_file(
            tmp_path / "inbox" / "raw_order_items" / f"{index}.parquet",
            "raw_order_items",
            rows,
        )
        job.catch_up(f"{tmp_path}/inbox")
    assert rows_of(job.result().selectExpr("day(load_date)", "repeat_count")) == [
        (1, 0),
        (2, 2),
        (3, 4),
        (4, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/job/seen_ids").count() == 18


def test_streaming_mart_filters_batches_with_partition_pruning(spark, tidy, tmp_path):
    job = LiveReturnRates(spark, str(tmp_path), tidy)
    first_batch = job._all_rows(ORDERS, 0).where("batch = '0'")
    assert re.search(r"PartitionFilters: \[[^\]]*batch", get_physical_plan(first_batch))
    assert first_batch.count() == Feeds(spark, tidy).raw(ORDERS).count()
    assert job._all_rows(ORDERS, 1).where("batch = '1'").isEmpty()


def test_daily_sales_are_retracted_only_for_orders_with_existing_lines(
    spark, tidy, tmp_path, monkeypatch
):
    job = LiveDailySales(spark, str(tmp_path), tidy)
    feeds = Feeds(spark, tidy)
    original_daily_sales = facts.daily_sales
    order_ids_per_call = []

    def daily_sales_spy(lines, orders, *args):
        order_ids_per_call.append(
            [order_id for (order_id,) in rows_of(orders.select("order_id"))]
        )
        return original_daily_sales(lines, orders, *args)

    monkeypatch.setattr(facts, "daily_sales", daily_sales_spy)
    lines = job.prepare(feeds.raw(ORDER_ITEMS))
    job.apply(lines.where("order_item_id = 1"), 0)
    job.apply(lines.where("order_item_id > 1"), 1)
    assert order_ids_per_call == [[1], [1, 2, 3, 4, 5, 6], [1]]
    assert rows_of(job.result()) == rows_of(DAILY_SALES.rows(feeds))
