"""Test that failed writes preserve existing data and that updates rewrite only the affected partitions."""

from types import SimpleNamespace

import pytest

from tests.compare import (
    list_parquet_files,
    get_physical_plan,
    count_relation_types,
    rows_of,
)
from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.sources.folders import (
    exists,
    materialize,
    materialize_bucketed,
    pinned,
    get_shared_folder,
    working_copies,
)
from tillroll.sources.partitioned import ByIdBlock, PartitionedLog, PartitionedTable
from tillroll.sources.records import Journal
from tillroll.sources.warehouse import Warehouse, get_warehouse_folder


def create_failing_df(spark):
    return spark.range(30, numPartitions=3).where(
        "assert_true(id < 29, 'task failed') IS NULL"
    )


def test_failed_write_preserves_previous_table_and_cleans_up(spark, tmp_path):
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    warehouse.replace_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="task failed"):
        warehouse.replace_table("numbers", create_failing_df(spark))
    assert warehouse["numbers"].count() == 3
    assert (
        warehouse.replace_table("numbers", warehouse["numbers"].where("id > 0")).count()
        == 2
    )
    assert count_relation_types(spark, warehouse.name) == {"MANAGED": 1}
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


def test_warehouse_recovers_tables_after_process_crash(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers__outgoing")
    (tmp_path / "numbers__incoming" / "_temporary").mkdir(parents=True)
    spark.range(4).selectExpr("id", "id % 2 AS side").write.partitionBy("side").parquet(
        f"{tmp_path}/sides"
    )

    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="task failed"):
        warehouse.replace_table("numbers", create_failing_df(spark))
    assert warehouse["numbers"].count() == 3
    assert warehouse["sides"].where("side = 1").count() == 2
    assert (
        warehouse.replace_table(
            "sides", warehouse["sides"].where("id > 0"), partition_by=["side"]
        ).count()
        == 3
    )


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse.open(spark, "dev` CASCADE; --")


def test_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", ByIdBlock("id", min_width=10)
    )
    table.replace(spark.range(30))
    original_files = list_parquet_files(tmp_path)

    with pytest.raises(Exception, match="task failed"):
        table.replace(create_failing_df(spark), partitions=[0, 1, 2])
    assert list_parquet_files(tmp_path) == original_files

    table.replace(spark.range(10, 12), partitions=[1, 2])
    assert rows_of(table.read()) == [(n,) for n in range(12)]
    assert {
        path.parent.name for path in original_files & list_parquet_files(tmp_path)
    } == {"block_of_10=0"}
    assert spark.read.parquet(str(tmp_path)).count() == 12

    table.replace(spark.range(0), partitions=[0])
    assert table.read().count() == 2


def test_sparse_ids_create_few_partitions_and_initial_partitioning_is_preserved(
    spark, tmp_path
):
    ids = spark.range(1000).selectExpr("xxhash64(id) AS id")
    for changes in (ids, ids.limit(1)):
        table = PartitionedTable(spark, str(tmp_path), "id bigint", ByIdBlock("id"))
        table.merge(
            changes,
            lambda existing_df, new_df: union_by_name([existing_df, new_df]).distinct(),
        )
    assert table.read().count() == 1000
    assert 1 < len(table.partitions()) < 8


def test_recovers_staged_partition_after_writer_crash(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", ByIdBlock("id", min_width=10)
    )
    table.replace(spark.range(25))
    staging = tmp_path / ".spark-staging-killed"
    staging.mkdir()
    (staging / "_SUCCESS").touch()
    (tmp_path / "block_of_10=2").rename(staging / "block_of_10=2")

    table.merge(
        spark.range(25, 26),
        lambda existing_df, new_df: union_by_name([existing_df, new_df]).distinct(),
    )
    assert table.read().count() == 26


def test_merge_once_completes_partial_batch_idempotently(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint, batch_id bigint",
        ByIdBlock("id", min_width=2),
    )
    batch = spark.range(4).selectExpr("id", "1L AS n")

    def sum_counts(existing_df, new_df):
        return aggregate_by(union_by_name([existing_df, new_df]), ["id"], n="sum(n)")

    for batch_id, changes in [
        (0, batch),
        (1, batch.where("id < 2")),
        (1, batch),
        (1, batch),
    ]:
        table.merge_once(changes, sum_counts, batch_id)
    assert rows_of(table.read().drop("batch_id")) == [(n, 2) for n in range(4)]


def test_log_append_is_idempotent_per_batch(spark, tmp_path):
    log = PartitionedLog(
        spark, str(tmp_path), "id bigint", ByIdBlock("id", min_width=2)
    )
    for batch_id in (0, 1, 1):
        log.append(spark.range(3), batch_id)
    assert log.read().count() == 6


def test_journal_retries_failed_step_and_skips_completed_step(spark, tmp_path):
    path, calls = f"{tmp_path}/journal", []
    with pytest.raises(ZeroDivisionError):
        Journal(spark, path).run_once("step", lambda: 1 / 0)
    for _ in range(2):
        Journal(spark, path).run_once("step", lambda: calls.append("ran"))
    assert calls == ["ran"]


def test_pinned_copy_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with pinned(spark, spark.range(3, numPartitions=1)) as pinned_df:
        (file,) = pinned_df.inputFiles()
        assert get_shared_folder(spark).removeprefix("file:") in file
    assert not exists(spark, file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_rejects_local_warehouse_dir(master):
    def make_session(folder):
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": folder},
            sparkContext=SimpleNamespace(master=master),
        )

    assert (
        get_warehouse_folder(make_session("hdfs:///warehouse")) == "hdfs:///warehouse"
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        get_warehouse_folder(make_session("file:/home/me/spark-warehouse"))


def test_bucketed_copy_aggregates_without_shuffle_and_leaves_catalog_unchanged(spark):
    counts = (
        materialize_bucketed(spark.range(20).selectExpr("id % 5 AS key"), "key")
        .groupBy("key")
        .count()
    )
    assert rows_of(counts) == [
        (key, 4) for key in range(5)
    ] and "Exchange" not in get_physical_plan(counts)
    assert not spark.catalog.listTables("default")


def test_working_copies_cleans_up_only_its_own_scope_even_on_failure(spark):
    def is_stored(df):
        return any(exists(spark, path) for path in df.inputFiles())

    unscoped_df = materialize(spark.range(3))
    with pytest.raises(Exception, match="task failed"), working_copies():
        outer_dfs = run_concurrently(spark, materialize, [unscoped_df, unscoped_df])
        with working_copies():
            inner_df = materialize(unscoped_df)
        assert all(map(is_stored, outer_dfs)) and not is_stored(inner_df)
        materialize(create_failing_df(spark))
    assert (
        is_stored(unscoped_df)
        and is_stored(materialize(unscoped_df))
        and not any(map(is_stored, outer_dfs))
    )
