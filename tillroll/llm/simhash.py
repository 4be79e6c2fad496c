"""Near-duplicate detection with SimHash and pigeonring candidate pruning (Qin and Xiao, 2018).

Split two fingerprints with Hamming distance at most d into a ring of d + 1 segments. There is then
a starting segment from which every chain of n consecutive segments has at most n * d / (d + 1)
differing bits: none in the first segment, one in the first two, and so on.

The shuffle key is built from the first two segments of a chain, with one slice of the second masked
out. For d = 3 that is 28 bits, so billions of unrelated fingerprints still produce small buckets.
Buckets skewed by near duplicates are split on additional bits without losing matches. Longer chains
prune the candidate pairs within a bucket, and only the remaining pairs get the full Hamming check.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.batches import rebatch_by_key
from tillroll.llm.columns import or_empty, make_struct
from tillroll.operators.frames import with_columns, union_by_name
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import materialize

_BITS = 64
_HASH_SEED = 42
_HASHES_PER_BATCH = 2**15
_SLICES_PER_SEGMENT = 4


class SegmentLayout:
    """Bit masks of the fingerprint segments used to find matches within ``max_distance`` bits."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < _BITS // _SLICES_PER_SEGMENT:
            raise ValueError(
                f"The distance must be from 0 to {_BITS // _SLICES_PER_SEGMENT - 1} bits."
            )
        self.max_distance = max_distance
        self._segments = _split_range(0, _BITS, max_distance + 1)

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments, beginning at ``start``."""
        return sum(
            _bit_mask(*self._segments[(start + offset) % len(self._segments)])
            for offset in range(length)
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs for bucketing.

        Fingerprints whose chains from ``start`` are within the distance thresholds are equal under
        at least one of its masks.
        """
        next_segments = self._segments[1:] + self._segments[:1]
        return [
            (
                start,
                _bit_mask(*first) | (_bit_mask(*second) ^ _bit_mask(*excluded_slice)),
            )
            for start, (first, second) in enumerate(
                zip(self._segments, next_segments, strict=True)
            )
            for excluded_slice in _split_range(*second, _SLICES_PER_SEGMENT)
        ]

    def budgets(self) -> list[tuple[np.ndarray, int]]:
        """Return the masks, indexed by start segment, and the distance threshold for each chain length.

        Entries are ordered by increasing length. The last one is the full Hamming check.
        """
        num_segments = len(self._segments)
        masks = {
            n: [self.chain(start, n) for start in range(num_segments)]
            for n in range(min(2, num_segments), num_segments + 1)
        }
        return [
            (np.array(by_start, np.uint64), n * self.max_distance // num_segments)
            for n, by_start in masks.items()
        ]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a long. Only A-Z are lowercased.

    A text with fewer than ``shingle_words`` words is treated as one shingle. Null or blank text hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in texts], pa.int64()
        )

    return simhash(or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = documents.select(
        id_column, fingerprint(text_column, shingle_words)
    ).toDF("id", "fingerprint")
    return group_fingerprints(
        materialize(fingerprints_df), max_distance
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by a content hash. Deduplication
    is based on text only, so rows with equal or null ids are all kept if they are in different groups.
    """
    key = make_struct(
        lacks_id=isnull(id_column), id=col(id_column), text=xxhash64(text_column)
    )
    keyed_df = documents.select(key, struct("*")).toDF("key", "document")
    texts_df = keyed_df.select("key", col("document")[text_column].alias("text"))
    groups_df = find_near_duplicate_groups(
        texts_df, shingle_words, max_distance, id_column="key"
    )
    # Spark applies the window group limit within each task first, so heavily duplicated rows add little to the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("document").cast("string")))
    )
    deduplicated_df = keyed_df.withColumn("copy", row_number).where("copy = 1")
    return deduplicated_df.join(
        groups_df.where("key = component_id"), "key", "left_semi"
    ).select("document.*")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, bucket_rows: int = 1_024
) -> DataFrame:
    """Add ``component_id`` to materialized ``(id, fingerprint)`` rows. Equal fingerprints share one graph node."""
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    components_df = connected_components(
        _build_edges(nodes_df, SegmentLayout(max_distance), bucket_rows).distinct()
    )
    joined_df = nodes_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_df = joined_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        fingerprints_df,
        lookup_join(labelled_df, component_ids_df, "component").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def _build_edges(
    nodes_df: DataFrame, ring: SegmentLayout, bucket_rows: int
) -> DataFrame:
    """Build edges ``(a, b)`` that give the same connected components as the full set of matching pairs."""
    probes = [
        make_struct(start=lit(start), mask=lit(_to_signed(mask)).cast("long"))
        for start, mask in ring.probes()
    ]
    entries_df = nodes_df.select("fingerprint", inline(array(*probes)))
    buckets_df = union_by_name(
        _split_skewed_buckets(entries_df, ring.max_distance, bucket_rows)
    ).select("bucket", "start", "fingerprint")
    sorted_df = buckets_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return sorted_df.mapInArrow(partial(_find_edges_in_buckets, ring), "a long, b long")


def _split_skewed_buckets(
    entries_df: DataFrame, max_distance: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield entries in buckets of at most ``bucket_rows`` rows, such that every matching pair still shares a bucket.

    The unused bits of an oversized bucket are assigned round-robin to ``max_distance + 1`` groups. Two
    matching fingerprints are equal on at least one group, so the mask is extended with each group separately.
    """
    num_groups = max_distance + 1
    free_bits_expr = f"filter(sequence(0, {_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    group_bits_expr = f"filter({free_bits_expr}, (bit, n) -> n % {num_groups} = hand)"
    extended_mask_expr = (
        f"aggregate({group_bits_expr}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    split_masks_expr = f"transform(sequence(0, {num_groups - 1}), hand -> {extended_mask_expr}) AS masks"
    entries_df = with_columns(
        entries_df, bucket="xxhash64(start, mask, fingerprint & mask)"
    )
    while True:
        bucket_sizes_df = (
            entries_df.where(f"bit_count(~mask) >= {num_groups}")
            .groupBy("bucket", "mask")
            .count()
        )
        skewed_df = materialize(
            bucket_sizes_df.where(f"count > {bucket_rows}").selectExpr(
                "bucket", split_masks_expr
            )
        )
        if skewed_df.isEmpty():
            yield entries_df
            return
        yield lookup_join(entries_df, skewed_df, "bucket", "left_anti")
        split_df = with_columns(
            lookup_join(entries_df, skewed_df, "bucket"), mask="explode(masks)"
        ).drop("masks")
        entries_df = materialize(
            with_columns(split_df, bucket="xxhash64(bucket, mask, fingerprint & mask)")
        )


def _find_edges_in_buckets(
    ring: SegmentLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the subsequent rows in its bucket and emit at most one edge per row."""
    thresholds = ring.budgets()
    for batch in rebatch_by_key(batches, "bucket"):
        buckets, starts, fingerprints = (
            batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")
        )
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(fingerprints))
        rows = np.arange(len(fingerprints))
        for offset in count(1):
            rows = rows[: np.searchsorted(rows, len(fingerprints) - offset)]
            rows = rows[buckets[rows] == buckets[rows + offset]]
            if not len(rows):
                break
            candidates = rows[roots[rows] != roots[rows + offset]]
            for masks, threshold in thresholds:
                differing_bits = (bits[candidates] ^ bits[candidates + offset]) & masks[
                    starts[candidates]
                ]
                candidates = candidates[np.bitwise_count(differing_bits) <= threshold]
            roots = _union_components(roots, candidates, candidates + offset)
        non_root_rows = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"a": fingerprints[roots[non_root_rows]], "b": fingerprints[non_root_rows]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's components (union-find) and return each row's root, the smallest index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _split_range(start: int, end: int, num_parts: int) -> list[tuple[int, int]]:
    return list(
        pairwise(
            start + (end - start) * part // num_parts for part in range(num_parts + 1)
        )
    )


def _bit_mask(start: int, end: int) -> int:
    return (1 << end) - (1 << start)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)
