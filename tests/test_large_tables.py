"""Large-table code paths return the same results and shuffle few rows. These tests treat every table as large."""

import random
import re
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    count_exchanged_rows,
    get_physical_plan,
    rows_of,
)
from tests.made_up import NEW_YEAR
from tillroll.learning import recommendations
from tillroll.marts.tables import DAILY_SALES, INVENTORY_AVAILABILITY, RETURN_RATES
from tillroll.model import (
    ALLOWED_VALUES,
    ORDERS,
    ORDER_ITEMS,
    SOURCES,
    VALUE_TYPES,
    is_id,
)
from tillroll.operators.graphs import page_rank
from tillroll.operators.id_sets import (
    build_id_bitmap,
    find_duplicate_id_candidates,
    find_missing_ids,
)
from tillroll.operators.joins import filter_by_bitmap
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.plans.loading import control_totals
from tillroll.quality.checks import relationships, unique
from tillroll.quality.failures import list_check_failures
from tillroll.reports import shelves
from tillroll.sources.feeds import Feeds
from tillroll.sources.folders import materialize
from tillroll.sources.records import create_small_df
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.current import (
    get_current_rows,
    get_current_columns,
    deduplicate_and_stage,
    returned_lines,
)
from tillroll.staging.snapshot import snapshot_current_rows

ROW_COUNT = 20_000
VALUES_BY_TYPE = {"whole": "1", "money": "2.00", "date": "2025-01-01"}


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch):
    monkeypatch.setattr("tillroll.operators.sieve._LARGE_BYTES", 0)


def create_large_tables(folder):
    """Write valid synthetic tables with ``ROW_COUNT`` ids each, duplicating the first ten ids."""

    def make_value(column, row_id):
        if column in ALLOWED_VALUES:
            return ALLOWED_VALUES[column][0]
        return (
            row_id
            if is_id(column)
            else VALUES_BY_TYPE.get(VALUE_TYPES.get(column), str(row_id))
        )

    ids = [*range(ROW_COUNT), *range(10)]
    for source in SOURCES:
        columns = {
            column: [make_value(column, row_id) for row_id in ids]
            for column in source.columns
        }
        table = pa.table({**columns, "loaded_at": [NEW_YEAR] * len(ids)})
        parquet.write_table(table, folder / f"{source.raw_name}.parquet")
    return str(folder)


def spy_on_calls(monkeypatch, module, function_name):
    """Patch a module function and return a list that records the first argument of each call."""
    original = getattr(module, function_name)
    captured_dfs = []

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return captured_dfs


def test_finds_duplicate_and_missing_ids_among_dense_sparse_and_extreme_values(spark):
    rng = random.Random(1)
    id_pool = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-900, 900),
        *(rng.getrandbits(63) for _ in range(100)),
    ]
    ids = [*id_pool, *id_pool[:3], *rng.sample(id_pool, 60), 7, 7, *[-64] * 4]
    parent_ids = rng.sample(id_pool, 1_500)
    child_df, parent_df = (
        create_small_df(spark, zip(values), "id bigint") for values in (ids, parent_ids)
    )
    assert rows_of(find_missing_ids(child_df, parent_df, "id")) == sorted(
        zip(set(ids) - {None, *parent_ids})
    )
    candidates = {
        value for (value,) in rows_of(find_duplicate_id_candidates(child_df, "id"))
    }
    assert {value for value, count in Counter(ids).items() if count > 1} - {
        None
    } <= candidates and len(candidates) < 300


@pytest.mark.parametrize(
    ("blocks", "most_caught"),
    [(2**16, 1_500), (1, ROW_COUNT)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, blocks, most_caught
):
    monkeypatch.setattr("tillroll.operators.sieve._MAX_BLOCKS", blocks)
    df = spark.range(ROW_COUNT).selectExpr("nullif(id, 1) AS `the.id`")
    matched, unmatched = map(
        rows_of, split_by_bloom_filter(df, materialize(df.where("`the.id` % 20 = 0")))
    )
    assert (
        Counter(matched + unmatched) == Counter(rows_of(df))
        and len(matched) <= most_caught
    )
    assert {(None,), *zip(range(0, ROW_COUNT, 20))} <= set(matched)


def test_finds_orphans_without_shuffling_parent_ids(spark):
    orphans = relationships(
        spark.range(ROW_COUNT - 5, ROW_COUNT + 2), "id", spark.range(ROW_COUNT), "id"
    )
    assert count_exchanged_rows(orphans) < ROW_COUNT / 10 and rows_of(orphans) == [
        (ROW_COUNT,),
        (ROW_COUNT + 1,),
    ]


def test_daily_sales_does_not_broadcast_order_level_rows(spark, small):
    assert "SortMergeJoin [order_id" in get_physical_plan(
        DAILY_SALES.rows(Feeds(spark, small))
    )


def test_short_history_path_gives_same_recommendations_without_exploding_candidates(
    spark, small, monkeypatch
):
    candidate_dfs = spy_on_calls(monkeypatch, recommendations, "_best")
    recommended_rows = rows_of(recommendations.recommend_products(spark, small))
    monkeypatch.setattr(recommendations, "_SHORT_HISTORY", 0)
    assert (
        rows_of(recommendations.recommend_products(spark, small))
        == recommended_rows
        != []
    )
    assert candidate_dfs[0].count() < len(recommended_rows) < candidate_dfs[2].count()


def test_page_rank_iteration_shuffles_few_rows_per_node_regardless_of_partition_count(
    spark,
):
    nodes = spark.range(300).selectExpr("id AS item", "299L AS total_weight")
    pairs = spark.range(300 * 300, numPartitions=16).selectExpr(
        "id DIV 300 AS item", "id % 300 AS other"
    )
    edges = pairs.where("item <> other").selectExpr("*", "1L AS weight")
    scores = page_rank(
        nodes,
        edges,
        create_small_df(spark, [], "basket bigint, item bigint"),
        iterations=1,
    )
    assert count_exchanged_rows(scores) <= 4 * 300
    assert dict(rows_of(scores)) == pytest.approx(dict.fromkeys(range(300), 1 / 300))


def test_control_totals_are_exact_without_shuffling_every_id(spark, tmp_path):
    totals = control_totals(spark, create_large_tables(tmp_path))
    expected = []
    for source in SOURCES:
        table = parquet.read_table(
            tmp_path / f"{source.raw_name}.parquet", columns=list(source.columns)
        )
        for column, values in table.to_pydict().items():
            expected.append(
                (
                    source.raw_name,
                    column,
                    len(values),
                    0,
                    len(set(values)),
                    len("".join(map(str, values))),
                )
            )
    assert rows_of(totals) == sorted(expected)
    assert count_exchanged_rows(totals) < ROW_COUNT + sum(
        distinct for _, column, _, _, distinct, _ in expected if not is_id(column)
    )


@pytest.mark.parametrize(
    "source", [ORDERS, ORDER_ITEMS], ids=lambda source: source.name
)
def test_prefiltered_current_rows_match_full_deduplication(spark, messy, source):
    feeds = Feeds(spark, messy)
    expected = deduplicate_and_stage(feeds.raw(source), source)
    assert rows_of(get_current_rows(feeds, source)) == rows_of(expected)
    assert rows_of(get_current_columns(feeds, source, source.columns[1:3])) == rows_of(
        expected.select(*source.columns[:3])
    )


def test_deduplication_does_not_shuffle_unique_order_lines(spark, tmp_path):
    lines = get_current_rows(Feeds(spark, create_large_tables(tmp_path)), ORDER_ITEMS)
    assert count_exchanged_rows(lines) < ROW_COUNT / 10 and lines.count() == ROW_COUNT


def test_order_lines_without_returns_are_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    folder = create_large_tables(tmp_path)
    returns_path = tmp_path / "raw_returns.parquet"
    parquet.write_table(parquet.read_table(returns_path).slice(0, 100), returns_path)
    lines = returned_lines(Feeds(spark, folder))
    assert count_exchanged_rows(lines) < ROW_COUNT / 10 and rows_of(
        lines.select(ORDER_ITEMS.id)
    ) == list(zip(range(100)))


def test_prefiltered_snapshot_matches_reference_sql(spark, messy):
    assert_matches_sql(snapshot_current_rows(spark, messy), messy, "snapshot_sizes")


def test_uniqueness_check_does_not_shuffle_every_id(spark):
    duplicates = unique(
        materialize(spark.range(ROW_COUNT).union(spark.range(2)).union(spark.range(1))),
        "id",
    )
    assert count_exchanged_rows(duplicates) < ROW_COUNT / 10 and rows_of(
        duplicates
    ) == [(0, 3), (1, 2)]


def test_shelf_days_are_counted_without_shuffling_daily_rows(
    spark, small, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    materialized_dfs = spy_on_calls(monkeypatch, shelves, "materialize")
    shelves.estimate_shelf_losses(spark, small, last_day="2036-05-24")
    periods = materialized_dfs[-1]
    assert (
        count_exchanged_rows(periods)
        < sum(period.days for period in periods.collect()) / 10
    )


def test_inventory_is_not_shuffled_when_joined_to_small_tables(
    spark, tmp_path, tidy, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    tables = {source.raw_name: Feeds(spark, tidy).raw(source) for source in SOURCES}
    tables["raw_inventory"] = spark.read.parquet(
        f"{create_large_tables(tmp_path)}/raw_inventory.parquet"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        INVENTORY_AVAILABILITY.rows(Feeds(spark, tables))
    )


def test_tables_use_zstd_compression(spark):
    (file,) = (
        Warehouse.open(spark)
        .replace_table("ids", spark.range(ROW_COUNT, numPartitions=1))
        .inputFiles()
    )
    assert file.endswith(".zstd.parquet")


def test_bitmap_filter_selects_exactly_the_matching_rows(spark):
    target_ids = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    ids = [None, -(2**63), 2**63 - 1, 2**63 - 2, 63, *range(-200, 200)]
    df, target_df = (
        create_small_df(spark, zip(values), "id bigint")
        for values in (ids, [*target_ids, 0, None])
    )
    assert rows_of(
        filter_by_bitmap(df, materialize(build_id_bitmap(target_df, "id")), "id")
    ) == sorted(zip([*target_ids, 63]))


def create_oversized_sales(spark, folder):
    """Write a duplicated order with extreme line values and return its feeds and exact (units, net sales) totals."""
    lines = [
        (10**18 - 1, 10**10 - 1, 1),
        (-(10**17) - 7, 123_456_789, 10**10 - 1),
        (1, 10**9, 0),
        (-3, 199, -5),
    ]
    csv_rows = [
        f"1,1,100,{units},{Decimal(price) / 100},{Decimal(discount) / 100}"
        for units, price, discount in lines
    ]
    tables = made_up.make_clean_tables() | {
        "raw_order_items": made_up.parse(ORDER_ITEMS, *csv_rows, "2,1,100,,,"),
        "raw_orders": made_up.parse(ORDERS, *["1,1,10,store,2024-05-01,completed"] * 2),
    }
    net_cents = 2 * sum(units * price - discount for units, price, discount in lines)
    return Feeds(spark, made_up.write(folder, tables)), (
        2 * sum(line[0] for line in lines),
        Decimal(f"{net_cents}e-2"),
    )


def test_daily_sales_are_exact_without_summing_decimals_per_line(spark, tmp_path):
    feeds, expected_totals = create_oversized_sales(spark, tmp_path)
    mart = DAILY_SALES.rows(feeds)
    assert not re.search(r"partial_sum\((gross|net)_amount", get_physical_plan(mart))
    assert rows_of(mart.select("unit_count", "net_sales")) == [expected_totals]


def test_return_rates_apply_weights_after_aggregation_and_stay_exact(spark, tmp_path):
    feeds, expected_totals = create_oversized_sales(spark, tmp_path)
    mart = RETURN_RATES.rows(feeds)
    assert not re.search(r"net_amount#\d+ \* cast\(copies", get_physical_plan(mart))
    assert rows_of(
        mart.where("product_id = 100").select("units_sold", "net_sales")
    ) == [expected_totals]


def create_tables_with_many_lines(folder, *invalid_lines):
    """Write the clean synthetic tables plus ``ROW_COUNT`` valid order lines and any given invalid lines."""
    valid_lines = [
        f"{line_id},1,100,1,5.00,0.00" for line_id in range(100, 100 + ROW_COUNT)
    ]
    return made_up.write(
        folder, made_up.make_clean_tables(order_items=[*valid_lines, *invalid_lines])
    )
