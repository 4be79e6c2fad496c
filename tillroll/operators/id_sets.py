"""Set operations on ``bigint`` ids using bitmaps, with 64 consecutive ids per word.

Aggregating by id costs a hash table entry and a shuffled row per id. Here each id is one bit of a word,
and aggregation is by word. Sparse ids do not share words, so they still cost one row each.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.text import quoted
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.sources.folders import materialize


@dataclass(frozen=True)
class IdTally:
    """A materialized bitmap summary used in place of the source rows, so that several queries share one scan."""

    words: DataFrame

    def where(self, condition: str) -> "IdTally":
        """Filter the summary to the groups that match the condition."""
        return IdTally(self.words.where(condition))


def word_index_expr(id_expr: str) -> str:
    """Return a SQL expression for the index of the bitmap word that contains the id."""
    return f"shiftright({id_expr}, 6)"


def bit_mask_expr(id_expr: str) -> str:
    """Return a SQL expression for a mask with only the id's bit set."""
    return f"shiftleft(1L, int({id_expr} & 63))"


def build_id_bitmap(df: DataFrame, id_column: str, *group_columns: str) -> DataFrame:
    """Encode each group's distinct non-null ids as a bitmap, with the ``bits`` of each ``word`` in one row."""
    return aggregate_by(
        _encode_id_bits(df, id_column, *group_columns),
        ["word", *group_columns],
        bits="bit_or(bit)",
    )


def build_id_summary(df: DataFrame, id_column: str, *group_columns: str) -> IdTally:
    """Materialize the per-group id summary used by :func:`find_missing_ids` and :func:`find_duplicate_id_candidates`."""
    aggregates = {"bit": "bit_or(bit)", "odd": "bit_xor(bit)", "copies": "count(*)"}
    return IdTally(
        materialize(
            aggregate_by(
                _encode_id_bits(df, id_column, *group_columns),
                ["word", *group_columns],
                **aggregates,
            )
        )
    )


def find_missing_ids(
    child_ids: DataFrame | IdTally,
    parent_ids: DataFrame | IdTally,
    id_column: str,
    *group_columns: str,
) -> DataFrame:
    """Return each group's exact set of non-null ids that are in ``child_ids`` but not ``parent_ids``, without a join."""
    parent_words_df = _to_summary_words(
        parent_ids, id_column, *group_columns
    ).withColumnRenamed("bit", "known")
    combined_df = union_by_name(
        [_to_summary_words(child_ids, id_column, *group_columns), parent_words_df]
    )
    missing_bitmap_df = aggregate_by(
        combined_df,
        ["word", *group_columns],
        bits="bit_or(bit) & ~coalesce(bit_or(known), 0L)",
    )
    return _decode_bitmap(missing_bitmap_df, id_column, *group_columns)


def find_duplicate_id_candidates(
    ids: DataFrame | IdTally, id_column: str, *group_columns: str
) -> DataFrame:
    """Return each group's duplicate ids, plus any ids that share a word with an id occurring more than twice.

    A word's row count is at least its number of distinct ids plus its number of ids with an even count.
    If it equals that lower bound, the ids with an even count are exactly the duplicates.
    """
    present_bits = "bit_or(bit)"
    even_count_bits = "bit_or(bit) & ~bit_xor(odd)"
    candidate_bits = f"if(sum(copies) = bit_count({present_bits}) + bit_count({even_count_bits}), {even_count_bits}, {present_bits})"
    return _decode_bitmap(
        aggregate_by(
            _to_summary_words(ids, id_column, *group_columns),
            ["word", *group_columns],
            bits=candidate_bits,
        ),
        id_column,
        *group_columns,
    )


def _encode_id_bits(df: DataFrame, id_column: str, *group_columns: str) -> DataFrame:
    id_expr = quoted(id_column)
    return df.where(f"{id_expr} IS NOT NULL").selectExpr(
        f"{word_index_expr(id_expr)} AS word",
        f"{bit_mask_expr(id_expr)} AS bit",
        *group_columns,
    )


def _to_summary_words(
    ids: DataFrame | IdTally, id_column: str, *group_columns: str
) -> DataFrame:
    """Return the words of an ``IdTally``, or encode each DataFrame row as a word with a single bit set."""
    return (
        ids.words
        if isinstance(ids, IdTally)
        else with_columns(
            _encode_id_bits(ids, id_column, *group_columns), odd="bit", copies="1L"
        )
    )


def _decode_bitmap(
    bitmap_df: DataFrame, id_column: str, *group_columns: str
) -> DataFrame:
    """Decode a bitmap into ids, sorted by group within each partition to enable data skipping once written."""
    bitmap_df = bitmap_df.where("bits <> 0")
    positions_df = with_columns(
        bitmap_df.sortWithinPartitions(*group_columns) if group_columns else bitmap_df,
        place="explode(sequence(0, 63))",
    )
    set_bits_df = positions_df.where("getbit(bits, place) = 1")
    return set_bits_df.selectExpr(
        f"shiftleft(word, 6) + place AS {quoted(id_column)}", *group_columns
    )
