"""Report the rows and values that fail the declared data quality checks in all three layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when

from tillroll.concurrency import run_concurrently
from tillroll.functions.text import quoted
from tillroll.marts.facts import DAILY_GRAIN
from tillroll.marts.tables import DAILY_SALES
from tillroll.model import SOURCES, is_id
from tillroll.operators.frames import union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.operators.keys import SuspectKeys, find_suspect_keys
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.quality.checks import Check, Relations, build_key_families
from tillroll.quality.declared import ALL_CHECKS, RAW_CHECK_BY_STAGING_CHECK, get_checks
from tillroll.quality.suites import relations_for
from tillroll.sources.feeds import Feeds, Sources
from tillroll.sources.folders import materialize, pinned, working_copies
from tillroll.sources.warehouse import Warehouse
from tillroll.staging.views import stage

_FAILURE_COLUMNS = ["relation", "column_name", "check_name", "row_key", "failing_value"]
# Checks that compare keys across rows, mapped to the type of violation they detect.
_KEY_VIOLATION_TYPES = {"unique": "repeated", "relationships": "missing"}
# Each relation being processed holds its query plans and Bloom filters in memory.
_MAX_CONCURRENT_RELATIONS = 4


def _get_key_checks(*relations: str) -> list[Check]:
    return [
        check for check in get_checks(*relations) if check.name in _KEY_VIOLATION_TYPES
    ]


# Sources whose staging view has no key checks of its own, so one scan of the raw table covers both.
_SHARED_SCAN_SOURCES = {
    source.raw_name: source
    for source in SOURCES
    if RAW_CHECK_BY_STAGING_CHECK.keys() >= set(_get_key_checks(source.view_name))
}
_SCANNED_RELATIONS = sorted(
    {check.relation for check in ALL_CHECKS}
    - {source.view_name for source in _SHARED_SCAN_SOURCES.values()}
)
_ID_FAMILIES, _ID_PLACES = build_key_families(
    check for check in _get_key_checks(*_SCANNED_RELATIONS) if is_id(check.column)
)


def list_check_failures(
    spark: SparkSession, sources: Sources, schema: str | None = None
) -> DataFrame:
    """Return one row for each failure counted by the declared checks.

    A duplicate or unaccepted value is listed once, with its row count. Other failures are listed per
    row and identified by ``row_key``. The result overwrites ``check_failures`` in ``schema``.
    Each relation's full failing rows are also written to ``failing_<relation>``, with their ``failed_checks``.
    """
    warehouse = Warehouse.open(spark, schema)

    def write_failing_rows(relation: str, flagged_df: DataFrame) -> DataFrame:
        failing_df = _with_failed_checks(
            flagged_df, relations[relation].columns, get_checks(relation)
        )
        written_df = warehouse.replace_table(f"failing_{relation}", failing_df)
        return written_df.selectExpr(
            f"'{relation}' AS relation",
            _row_key_expr(relation, written_df),
            "inline(failed_checks)",
        )

    def process_relation(relation: str) -> DataFrame:
        with working_copies():
            flagged_df = _find_failing_rows(relations, relation, suspect_keys)
            source = _SHARED_SCAN_SOURCES.get(relation)
            if source is None:
                return write_failing_rows(relation, flagged_df)
            with pinned(spark, flagged_df) as raw_df:
                staged_df = stage(
                    raw_df,
                    source,
                    keep=[
                        _flag_column_name(check) for check in _get_key_checks(relation)
                    ],
                )
                return union_by_name(
                    [
                        write_failing_rows(relation, raw_df),
                        write_failing_rows(source.view_name, staged_df),
                    ]
                )

    with relations_for(
        Feeds(spark, sources), ALL_CHECKS
    ) as relations, working_copies():
        suspect_keys = find_suspect_keys(relations, _ID_FAMILIES)
        failures = union_by_name(
            run_concurrently(
                spark, process_relation, _SCANNED_RELATIONS, _MAX_CONCURRENT_RELATIONS
            )
        )
    is_value_check = col("check_name").isin(
        {check.name for check in ALL_CHECKS if check.counts_values}
    )
    row_failures = failures.where(~is_value_check).selectExpr(
        *_FAILURE_COLUMNS, "1L AS row_count"
    )
    value_failures = aggregate_by(
        failures.where(is_value_check),
        failures.drop("row_key").columns,
        row_count="count(*)",
    )
    return warehouse.replace_table(
        "check_failures", union_by_name([row_failures, value_failures])
    )


def _find_failing_rows(
    relations: Relations, relation: str, suspect_keys: SuspectKeys
) -> DataFrame:
    """Return rows that fail a check on the relation or a view sharing its scan, with a flag per key check.

    The relation is read once regardless of size or format, and only rows with a suspect key are shuffled.
    """
    df = _flag_row_violations(relations[relation], relation)
    column_types, keys_by_check, key_counts = dict(df.dtypes), {}, []
    for check in _get_key_checks(relation):
        values, count = _get_suspect_keys(relations, check, suspect_keys)
        if count:
            keys_by_check[check] = values.selectExpr(
                f"try_cast(value AS {column_types[check.column]}) AS {check.column}"
            )
            key_counts.append(count)

    suspect_df, remaining_df = df, df.limit(0)
    if keys_by_check:
        suspect_df, remaining_df = split_by_bloom_filter(
            df, *keys_by_check.values(), counts=key_counts, rest_where="_has_own_fault"
        )
    # Suspected duplicate IDs still need confirming. All their rows are in suspect_df, so checking it is enough.
    unconfirmed_checks = [
        check
        for check in keys_by_check
        if check.name == "unique" and check in _ID_PLACES
    ]
    keys_by_check |= {
        check: _find_invalid_keys({relation: suspect_df}, check).toDF(check.column)
        for check in unconfirmed_checks
    }
    flagged_df = union_by_name(
        [
            _flag_key_violations(suspect_df, _get_key_checks(relation), keys_by_check),
            remaining_df,
        ]
    )
    return flagged_df.where(
        " OR ".join(["_has_own_fault", *map(_flag_column_name, keys_by_check)])
    )


def _get_suspect_keys(
    relations: Relations, check: Check, suspect_keys: SuspectKeys
) -> tuple[DataFrame, int]:
    """Return the materialized keys that may fail a key check, as a ``value`` column, and their count."""
    if check in _ID_PLACES:
        (family, _), violation_type = (
            _ID_PLACES[check],
            _KEY_VIOLATION_TYPES[check.name],
        )
        return suspect_keys.of(family, violation_type), suspect_keys.counts.get(
            (family, violation_type), 0
        )
    values = materialize(_find_invalid_keys(relations, check))
    return values, values.count()


def _find_invalid_keys(relations: Relations, check: Check) -> DataFrame:
    """Return each duplicate or orphaned key once, as a ``value`` column, without shuffling full rows."""
    if check.name == "unique":
        return check.violations(relations).selectExpr("failing_value AS value")
    return check.violations(relations).selectExpr(f"{check.column} AS value").distinct()


def _flag_row_violations(df: DataFrame, relation: str) -> DataFrame:
    """Add ``_has_own_fault``, which is true if a row fails a row-level check before or after type casting."""
    is_violation = _row_violation_condition(relation)
    columns = "*"
    if source := _SHARED_SCAN_SOURCES.get(relation):
        raw_struct = f"struct({', '.join(map(quoted, df.columns))}) AS raw"
        df = stage(
            df.withColumn("raw_fails", is_violation),
            source,
            keep=[raw_struct, "raw_fails"],
        )
        is_violation = col("raw_fails") | _row_violation_condition(source.view_name)
        columns = "raw.*"
    # explode blocks predicate pushdown: a filter pushed below the casts would repeat them for every condition.
    return df.select(columns, explode(array(is_violation)).alias("_has_own_fault"))


def _row_violation_condition(relation: str) -> Column:
    return reduce(
        or_,
        (
            check.row_test
            for check in get_checks(relation)
            if check.name not in _KEY_VIOLATION_TYPES
        ),
        lit(False),
    )


def _flag_key_violations(
    df: DataFrame, checks: Sequence[Check], invalid_keys: Mapping[Check, DataFrame]
) -> DataFrame:
    """Flag rows with invalid keys. The keys are never broadcast, since their size on disk understates their count."""
    for check, keys in invalid_keys.items():
        df = lookup_join(
            df,
            keys.selectExpr("*", f"true AS {_flag_column_name(check)}").hint("merge"),
            check.column,
            "left",
        )
    return df.withColumns(
        {
            _flag_column_name(check): lit(False)
            for check in checks
            if check not in invalid_keys
        }
    )


def _flag_column_name(check: Check) -> str:
    """Return the name of a key check's failure flag column. Matching raw and staging checks share the name."""
    return f"_fails_{check.column}_{check.name}"


def _with_failed_checks(
    flagged_df: DataFrame, columns: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Select ``columns`` from rows that fail any check, and add a ``failed_checks`` array of their failures."""
    failure_structs = []
    for check in checks:
        is_violation = (
            col(_flag_column_name(check))
            if check.name in _KEY_VIOLATION_TYPES
            else check.row_test
        )
        check_fields = [
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
        ]
        failure_structs.append(
            when(
                is_violation,
                struct(
                    *check_fields,
                    col(check.column).cast("string").alias("failing_value"),
                ),
            )
        )
    # Unlike a plain column, the output of explode is not re-evaluated for the filter.
    failed_checks = explode(array(array_compact(array(*failure_structs))))
    return flagged_df.select(*columns, failed_checks.alias("failed_checks")).where(
        "size(failed_checks) > 0"
    )


def _row_key_expr(relation: str, df: DataFrame) -> str:
    if relation != DAILY_SALES.name:
        return f"string({df.columns[0]}) AS row_key"
    key_parts = ", ".join(f"coalesce(string({column}), '')" for column in DAILY_GRAIN)
    return f"concat_ws('|', {key_parts}) AS row_key"
