"""Format conversations as training text with a loss mask over the assistant's messages."""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.batches import get_column_type
from tillroll.llm.columns import or_empty, make_struct
from tillroll.llm.templates import Template, Turn, unescape
from tillroll.operators.frames import (
    explode_range,
    with_columns,
    union_by_name,
    aggregate_by,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_running_totals
from tillroll.sources.folders import materialize

CHATML = """
{%- for message in messages -%}
    {{ '<|im_start|>' ~ message.role | escape_line ~ '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ '<|im_end|>' ~ '\\n' }}
{%- endfor -%}
{% if add_generation_prompt %}{{ '<|im_start|>assistant\\n' }}{% endif -%}
"""
_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)

_RENDERING_DDL = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_DDL = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4_096
# A turn range with more parts than this is treated as skewed and is not sorted in a single task.
_SKEW_THRESHOLD_PARTS = 16
# If a conversation has more turn ranges than this, its ranges are not sorted in a single task.
_TURN_RANGE_THRESHOLD = 1_024
# Maps each turn range size column to its (exclusive prefix sum, conversation total) output columns.
_PREFIX_SUM_COLUMNS = {
    "own_turns": ("turns_before", "length"),
    "own_parts": ("parts_before", "parts"),
}


def build_chatml_template(add_generation_prompt: bool = False) -> Template:
    """Build the ChatML template. Text is reversibly escaped so that it cannot inject a turn."""
    return Template(CHATML, add_generation_prompt=add_generation_prompt)


def format_conversations(
    turns_df: DataFrame, template: Template, turns_per_part: int = 256
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as rows of ``(conv_id, part, parts, text, loss_spans)``.

    Conversations are split at turn numbers that are multiples of ``turns_per_part``, with at most that
    many turns per part, so a long conversation is distributed across tasks. Concatenating the
    zero-indexed parts gives the full rendering. Spans are half-open code point ranges in their part's text.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as separate turns, and null ids form one conversation. Long texts are not truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    rendering_type = pa.struct(to_arrow_schema(StructType.fromDDL(_RENDERING_DDL)))

    @arrow_udf(_RENDERING_DDL)
    def render(parts: pa.Array) -> pa.Array:
        renderings = (
            template.render(Turn(**turn) for turn in part.as_py()) for part in parts
        )
        return pa.array(
            [(rendering.text, rendering.spans) for rendering in renderings],
            rendering_type,
        )

    messages_df = turns_df.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("content"),
    )
    parts_df = _group_turns_into_parts(messages_df, turns_per_part)
    return parts_df.withColumn("output", render("turns")).select(
        "key.conv_id", "part", "parts", "output.*"
    )


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered ChatML and compute digests per ``conv_id`` to verify that nothing was lost or injected.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the text under the loss mask. Single-part conversations need no shuffle.
    Hashing is sequential, so each multi-part conversation is streamed through one task in batches.
    """
    schema = StructType.fromDDL(
        f"conv_id {get_column_type(formatted_df, 'conv_id')}, {_DIGEST_DDL}"
    )
    multi_part_df = (
        formatted_df.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_df = formatted_df.where("parts = 1").union(multi_part_df)
    return ordered_df.mapInArrow(
        partial(_digest_batches, to_arrow_schema(schema)), schema
    )


def _group_turns_into_parts(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part with its ``key``, ``part``, sorted ``turns`` and the conversation's ``parts`` count.

    Turns are indexed within ranges of adjacent turn numbers. Each range's starting offset is derived
    from the range sizes, which are aggregated without the text column.
    """
    keyed_df = messages_df.withColumn(
        "key",
        make_struct(conv_id=col("conv_id"), stretch=expr(f"turn DIV {turns_per_part}")),
    )
    ranges_df = aggregate_by(
        keyed_df,
        ["key"],
        own_turns="count(*)",
        own_parts=f"ceil(count(*) / {turns_per_part})",
    )
    offsets_df = union_by_name(
        _compute_range_offsets(
            materialize(with_columns(ranges_df, conv_id="key.conv_id"))
        )
    ).drop("conv_id")
    turn = struct(
        (col("turns_before") + col("place")).alias("number"),
        "length",
        "role",
        "content",
    )
    part = expr(f"parts_before + place DIV {turns_per_part}").alias("part")
    return union_by_name(
        numbered_df.groupBy("key", part, "parts").agg(
            sort_array(collect_list(turn)).alias("turns")
        )
        for numbered_df in _number_turns(keyed_df, materialize(offsets_df))
    )


def _compute_range_offsets(ranges_df: DataFrame) -> Iterator[DataFrame]:
    """Yield turn ranges with their offsets and totals, using a distributed prefix sum for skewed conversations."""
    order = asc_nulls_last("key.stretch")
    columns = ranges_df.columns
    hashed_df = with_columns(ranges_df, tag="xxhash64(conv_id)")
    skewed_keys_df = materialize(
        hashed_df.groupBy("tag").count().where(f"count > {_TURN_RANGE_THRESHOLD}")
    )
    if not skewed_keys_df.isEmpty():
        ranges_df, skewed_df = (
            lookup_join(hashed_df, skewed_keys_df, "tag", how).select(columns)
            for how in ("left_anti", "left_semi")
        )
        for size_column, (offset_column, total_column) in _PREFIX_SUM_COLUMNS.items():
            totals_df = with_running_totals(skewed_df, "conv_id", [order], size_column)
            skewed_df = totals_df.selectExpr(
                *skewed_df.columns,
                f"running_total - {size_column} AS {offset_column}",
                f"group_total AS {total_column}",
            )
        yield skewed_df
    window = Window.partitionBy("conv_id")
    for size_column, (offset_column, total_column) in _PREFIX_SUM_COLUMNS.items():
        running_total = F.sum(size_column).over(window.orderBy(order))
        ranges_df = ranges_df.withColumns(
            {
                offset_column: running_total - col(size_column),
                total_column: F.sum(size_column).over(window),
            }
        )
    yield ranges_df


def _number_turns(keyed_df: DataFrame, offsets_df: DataFrame) -> Iterator[DataFrame]:
    """Yield turns with their index within the turn range (``place``), joined to ``offsets_df``.

    Only duplicate or null turn numbers can skew a range. In that case, identical rows are deduplicated
    with a count, ranked across multiple tasks, and then exploded to restore the duplicates.
    """
    order = [asc_nulls_last("turn"), col("role"), col("content")]
    skewed_keys_df = offsets_df.where(
        f"own_parts > {_SKEW_THRESHOLD_PARTS}"
    ).selectExpr("xxhash64(key) AS tag")
    if not skewed_keys_df.isEmpty():
        hashed_df = with_columns(keyed_df, tag="xxhash64(key)")
        keyed_df, skewed_df = (
            lookup_join(hashed_df, skewed_keys_df, "tag", how)
            for how in ("left_anti", "left_semi")
        )
        distinct_df = aggregate_by(
            skewed_df, ["key", "turn", "role", "content"], copies="count(*)"
        )
        ranked_df = with_running_totals(distinct_df, "key", order, "copies").join(
            offsets_df, "key"
        )
        yield with_columns(
            explode_range(ranked_df, "copies", "copy"), place="running_total - copy"
        )
    turn_index = row_number().over(Window.partitionBy("key").orderBy(*order)) - 1
    yield keyed_df.withColumn("place", turn_index).join(offsets_df, "key")


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"conv_id": key, **_compute_digest(group)}
        for key, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _compute_digest(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        text = part["text"]
        for role, content in _CHATML_TURN_PATTERN.findall(text):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
