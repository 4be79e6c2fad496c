"""Helpers for comparing DataFrames with reference SQL results and with each other."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.plain_sql import build_query
from tillroll.sources.folders import generate_unique_name


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples."""
    return sort_rows(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. The sort key ignores floats because their last digits may differ."""
    return sorted(
        rows,
        key=lambda row: [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ],
    )


@cache
def sql_result(
    folder: str, name: str, *further_packages: Path
) -> tuple[dict[str, str], list[tuple]]:
    """Run a reference SQL query in DuckDB over the tables in ``folder`` and return its schema and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(build_query(name, *further_packages))
        return dict(
            zip(result.columns, map(str, result.types), strict=True)
        ), sort_rows(result.fetchall())


def query_sql_records(folder: str, name: str) -> list[dict]:
    """Return the rows of a reference SQL query as dicts keyed by column name."""
    columns, rows = sql_result(folder, name)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(
    frame: DataFrame, folder: str, name: str, *further_packages: Path
) -> None:
    """Assert that schema and rows match the reference query: floats within 1e-9 (relative), other values exactly."""
    columns, expected = sql_result(folder, name, *further_packages)
    assert _normalize_column_types(frame.dtypes) == _normalize_column_types(
        columns.items()
    )
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert rows_of(frame) == approx_rows


def list_parquet_files(folder: Path) -> set[Path]:
    """Return the relative paths of all Parquet files under ``folder``. File names change on every rewrite."""
    return {path.relative_to(folder) for path in folder.rglob("*.parquet")}


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_exchanged_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows shuffled or broadcast, to three significant digits."""
    frame.collect()
    plan = frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(r"(?:Shuffle|Broadcast)QueryStage .*rowCount=([\d.E+]+)", plan)
    assert counts
    return round(sum(map(float, counts)))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    tag = generate_unique_name("counted")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    total = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
    assert total
    return total


def count_relation_types(spark: SparkSession, schema: str) -> Counter:
    """Count the tables and views in a schema by table type."""
    return Counter(relation.tableType for relation in spark.catalog.listTables(schema))


def _normalize_column_types(
    columns: Iterable[tuple[str, str]],
) -> list[tuple[str, str]]:
    """Map types to their Spark names. Spark and DuckDB widen decimals differently, so only the scale is kept."""
    type_map = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    return [
        (name, re.sub(r"\(\d+,", "(", type_map.get(dtype.lower(), dtype.lower())))
        for name, dtype in columns
    ]
