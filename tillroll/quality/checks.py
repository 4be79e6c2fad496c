"""Generic data quality checks for any relation and column. Each returns its violations and passes if there are none.

Column names are passed unquoted, even if they contain special characters. Nulls pass every check except
:func:`not_null`.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import LongType

from tillroll.operators.frames import quoted_col
from tillroll.operators.id_sets import find_missing_ids
from tillroll.operators.joins import lookup_join
from tillroll.operators.keys import KeyFamilies
from tillroll.operators.sieve import split_duplicate_candidates
from tillroll.sources.warehouse import Warehouse

Relations = Mapping[str, DataFrame] | Warehouse

# Row-level checks. Each builds its failure condition from the column and the accepted values.
_VALUE_TESTS: dict[str, Callable[[Column, Iterable], Column]] = {
    "not_null": lambda value, _: value.isNull(),
    "non_negative": lambda value, _: value < 0,
    "accepted_values": lambda value, accepted: value.isNotNull()
    & ~value.isin(list(accepted)).eqNullSafe(True),
}


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.where(_VALUE_TESTS["not_null"](quoted_col(column), ()))


def non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is negative."""
    return df.where(_VALUE_TESTS["non_negative"](quoted_col(column), ()))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated value as ``failing_value``, with its ``row_count``."""
    candidates_df, _ = split_duplicate_candidates(df, column)
    return _value_counts(
        candidates_df.where(quoted_col(column).isNotNull()), column
    ).where("row_count > 1")


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Return each ``failing_value`` that has no exact match in ``values``, with its ``row_count``.

    ``values`` may be of any type that matches the column. An empty list accepts nothing.
    """
    return _value_counts(
        df.where(_VALUE_TESTS["accepted_values"](quoted_col(column), values)), column
    )


def relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphaned rows, whose foreign key has no match in the parent table.

    Ids compress so well that Spark would mistake millions of them for a small table and broadcast them.
    To avoid this, semi-join to the missing ids instead of anti-joining to the parent ids.
    """
    parent_keys_df = parent_df.select(quoted_col(parent_column).alias(column))
    if (
        df.schema[column].dataType
        == parent_keys_df.schema[column].dataType
        == LongType()
    ):
        return lookup_join(
            df, find_missing_ids(df, parent_keys_df, column), column, "left_semi"
        )
    return lookup_join(
        df.where(quoted_col(column).isNotNull()),
        parent_keys_df.distinct(),
        column,
        "left_anti",
    )


@dataclass(frozen=True)
class Check:
    """A data quality check declared on a single column.

    ``name`` is either a check function in this module or a custom name. A custom check requires either
    ``fails_when``, a row-level SQL condition, or ``rule``, a function that takes a DataFrame and a column
    name and returns the violations.
    """

    relation: str
    column: str
    name: str
    values: tuple[Hashable, ...] = ()
    parent: str | None = None
    parent_column: str | None = None
    rule: Callable[[DataFrame, str], DataFrame] | None = None
    fails_when: str | None = None

    @property
    def label(self) -> str:
        return f"{self.relation}.{self.column}.{self.name}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.parent) if self.parent else (self.relation,)

    @property
    def row_test(self) -> Column | None:
        """The failure condition of a row-level check, or ``None`` for other checks."""
        if self.fails_when:
            return expr(self.fails_when)
        if self.rule is None and self.name in _VALUE_TESTS:
            return _VALUE_TESTS[self.name](quoted_col(self.column), self.values)
        return None

    @property
    def counts_values(self) -> bool:
        """Whether violations are counted as distinct values rather than rows."""
        return self.name in ("unique", "accepted_values")

    def violations(self, relations: Relations) -> DataFrame:
        """Return the rows or values that fail this check."""
        df = relations[self.relation]
        if self.rule:
            return self.rule(df, self.column)
        if self.fails_when:
            return df.where(self.fails_when)
        match self.name:
            case "not_null":
                return not_null(df, self.column)
            case "non_negative":
                return non_negative(df, self.column)
            case "unique":
                return unique(df, self.column)
            case "accepted_values":
                return accepted_values(df, self.column, self.values)
            case "relationships":
                return relationships(
                    df, self.column, relations[self.parent], self.parent_column
                )
        raise ValueError(f"{self.label} is neither a known check nor has it a rule.")


def build_key_families(
    checks: Iterable[Check],
) -> tuple[KeyFamilies, dict[Check, tuple[int, int]]]:
    """Return the key families read by ``unique`` and ``relationships`` checks, and each check's (family, slot)."""
    families: dict[tuple[str, str], list[tuple[str, str]]] = {}
    positions_by_check = {}
    for check in checks:
        column = (check.relation, check.column)
        key = column if check.name == "unique" else (check.parent, check.parent_column)
        members = families.setdefault(key, [key])
        if check.name == "relationships":
            members.append(column)
        positions_by_check[check] = (
            list(families).index(key),
            0 if check.name == "unique" else len(members) - 1,
        )
    return dict(enumerate(families.values())), positions_by_check


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(quoted_col(column).alias("failing_value")).agg(
        count("*").alias("row_count")
    )
