"""Pack documents into fixed-capacity training sequences with few splits and little padding.

Documents are tokenised once and split only where they exceed the capacity. The histogram of piece
lengths, which has at most one entry per length, is solved as a cutting-stock problem. Each slot of
each pattern is then assigned a range of ranks among the pieces of its length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, row_number

from tillroll.llm.batches import compute_offsets
from tillroll.llm.cutting_stock import Pattern, plan_patterns
from tillroll.llm.tokenizing import ID_BYTES, tokenize
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.operators.ranking import with_running_totals
from tillroll.sources.folders import materialize
from tillroll.sources.records import create_small_df

_PIECES_PER_BUCKET = 256
_BUCKET_SKEW_THRESHOLD = 4 * _PIECES_PER_BUCKET
_SLOTS_DDL = (
    "slot_length long, first_rank long, copies long, first_address long, stride long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 2_048,
    max_padding: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each piece's document id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    Each document is encoded as its token ids followed by ``end_id``. Every token belongs to exactly one
    piece, and the pieces of a sequence are contiguous from offset 0. Patterns whose padding fraction
    would exceed ``max_padding`` are concatenated instead, and split at sequence boundaries.
    With ``max_padding=1``, documents that fit in one sequence are never split.

    Null or empty text yields only ``end_id``. Long texts are not truncated. Rows are not deduplicated,
    even if they share an id. Other columns are ignored, and empty input returns no rows.
    """
    tokens = tokenize(documents, tokenizer_json, end_id, id_column, text_column).toDF(
        "key", "ids"
    )
    numbered = with_columns(
        tokens,
        doc_tokens=f"length(ids) DIV {ID_BYTES}",
        row="monotonically_increasing_id()",
    )
    materialized = materialize(numbered, compression="zstd")
    piece_starts = with_columns(
        materialized, start=f"explode(sequence(0L, doc_tokens - 1, {capacity}))"
    )
    pieces = with_columns(
        piece_starts,
        length=f"least(doc_tokens - start, {capacity})",
        ids=_slice_token_ids("start", capacity),
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    layout = _allocate_slots(plan_patterns(histogram, capacity), capacity, max_padding)
    slots = create_small_df(documents.sparkSession, layout, _SLOTS_DDL)
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + copies"
    )
    # Safe to broadcast: the capacity bounds the number of patterns.
    joined = _rank_by_length(pieces, histogram).join(broadcast(slots), join_condition)
    addressed_pieces = with_columns(
        joined, address="first_address + (rank - first_rank) * stride"
    )
    return _split_at_sequence_boundaries(addressed_pieces, capacity).withColumnRenamed(
        "key", id_column
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, unpadded ``length`` and piece ``offsets``.

    A sequence is padded to the capacity, unless its length is a power of two.
    """
    sequences = aggregate_by(
        pieces,
        ["sequence_id"],
        length="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    size_expr = f"if(bit_count(length) = 1, length, {capacity}) * {ID_BYTES}"
    padded_expr = f"rpad({concat_expr}, int({size_expr}), X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id", padded_expr, "length", "parts.offset AS offsets"
    )


def _allocate_slots(
    plan: Mapping[Pattern, int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Assign each slot a rank range and addresses in the global token stream. Underfilled patterns come last."""
    next_rank: Counter[int] = Counter()
    address = 0
    for pattern, copies in sorted(
        plan.items(), key=lambda entry: (-sum(entry[0]), entry)
    ):
        stride = (
            capacity if sum(pattern) >= (1 - max_padding) * capacity else sum(pattern)
        )
        for length, offset in zip(
            pattern, compute_offsets(pattern).tolist(), strict=False
        ):
            yield length, next_rank[length], copies, address + offset, stride
            next_rank[length] += copies
        address += copies * stride


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, using small buckets to avoid skew on common lengths."""
    bucketed = _assign_buckets(pieces, histogram)
    totals = with_running_totals(
        bucketed.groupBy("length", "bucket").count(), "length", [col("bucket")], "count"
    )
    offsets = totals.selectExpr("length", "bucket", "running_total - count AS earlier")
    row_num = row_number().over(
        Window.partitionBy("length", "bucket").orderBy(
            "key", "start", "doc_tokens", "ids"
        )
    )
    return with_columns(
        bucketed.withColumn("place", row_num).join(offsets, ["length", "bucket"]),
        rank="earlier + place - 1",
    )


def _assign_buckets(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Hash each piece into a small ``bucket`` of pieces with the same length.

    Hashing by id makes the sequences independent of the input partitioning. If duplicate ids
    skew a bucket, fall back to hashing the materialized row numbers.
    """
    bucket_counts = [
        (length, -(-count // _PIECES_PER_BUCKET)) for length, count in histogram.items()
    ]
    joined = pieces.join(
        broadcast(
            create_small_df(
                pieces.sparkSession, bucket_counts, "length long, buckets long"
            )
        ),
        "length",
    )
    by_id, by_row = (
        with_columns(joined, bucket=f"pmod(xxhash64({name}, start), buckets)")
        for name in ("key", "row")
    )
    skewed_buckets = (
        by_id.groupBy("length", "bucket")
        .count()
        .where(f"count > {_BUCKET_SKEW_THRESHOLD}")
    )
    return by_id if skewed_buckets.isEmpty() else by_row


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Convert addresses to sequence ids and offsets. Only pieces of underfilled patterns can span two sequences."""
    sequence_id_expr = f"explode(sequence(address DIV {capacity}, (address + length - 1) DIV {capacity}))"
    segments = with_columns(
        with_columns(pieces, sequence_id=sequence_id_expr),
        first=f"greatest(address, sequence_id * {capacity})",
        end=f"least(address + length, (sequence_id + 1) * {capacity})",
    )
    return segments.selectExpr(
        "key",
        "start + first - address AS start",
        "end - first AS length",
        f"{_slice_token_ids('first - address', 'end - first')} AS ids",
        "doc_tokens",
        "sequence_id",
        f"first % {capacity} AS offset",
    )


def _slice_token_ids(start: str, length: str | int) -> str:
    return (
        f"substring(ids, int(({start}) * {ID_BYTES} + 1), int(({length}) * {ID_BYTES}))"
    )
