"""Detect duplicate keys and orphaned foreign keys across many columns, with one scan per table.

A *key family* is a key column (slot 0) plus the foreign keys that reference it (slots 1 and up).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.text import quoted
from tillroll.operators.frames import with_columns, union_by_name
from tillroll.operators.id_sets import (
    find_duplicate_id_candidates,
    find_missing_ids,
    build_id_summary,
)
from tillroll.sources.folders import materialize

# Maps each family id to its (table, column) pairs, in slot order.
KeyFamilies = Mapping[int, Sequence[tuple[str, str]]]


@dataclass(frozen=True)
class SuspectKeys:
    """Materialized suspect ids (``family``, ``fault``, ``value``), with a count for each family and fault present.

    ``missing`` ids are exactly those that occur only in a foreign key. ``repeated`` ids include
    every duplicate in the key column, and may include neighbouring ids as false positives.
    """

    ids: DataFrame
    counts: Mapping[tuple[int, str], int]

    def of(self, family: int, fault: str) -> DataFrame:
        """Return the ``value`` column for the given family and fault."""
        ids_df = self.ids.where(f"family = {family} AND fault = '{fault}'").select(
            "value"
        )
        return ids_df if (family, fault) in self.counts else ids_df.limit(0)


def find_suspect_keys(
    tables: Mapping[str, DataFrame], families: KeyFamilies
) -> SuspectKeys:
    """Find duplicate candidates and missing ids from a shared id summary, scanning each table once."""
    ids_df = with_columns(extract_family_ids(tables, families), is_key="slot = 0")
    summary_df = build_id_summary(ids_df, "value", "family", "is_key")
    keys_df = summary_df.where("is_key")
    suspect_dfs = [
        with_columns(
            find_duplicate_id_candidates(keys_df, "value", "family"), fault="'repeated'"
        )
    ]
    if referenced_families := [
        str(family) for family, members in families.items() if len(members) > 1
    ]:
        parent_keys_df = keys_df.where(f"family IN ({', '.join(referenced_families)})")
        suspect_dfs.append(
            with_columns(
                find_missing_ids(
                    summary_df.where("NOT is_key"), parent_keys_df, "value", "family"
                ),
                fault="'missing'",
            )
        )
    materialized_df = materialize(union_by_name(suspect_dfs))
    counts = materialized_df.groupBy("family", "fault").count().collect()
    return SuspectKeys(
        materialized_df, {(family, fault): count for family, fault, count in counts}
    )


def extract_family_ids(
    tables: Mapping[str, DataFrame], families: KeyFamilies
) -> DataFrame:
    """Unpivot non-null ids into (``family``, ``slot``, ``value``) rows, scanning each table once."""
    stack_args_by_table = defaultdict(list)
    for family, members in families.items():
        for slot, (table, column) in enumerate(members):
            stack_args_by_table[table].append(
                f"{family}, {slot}, bigint({quoted(column)})"
            )
    ids_df = union_by_name(
        tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (family, slot, value)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    return ids_df.where("value IS NOT NULL")
