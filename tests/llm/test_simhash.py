"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force reference."""

import random
from collections import Counter
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_tables,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries, simhash
from tillroll.operators.frames import union_by_name
from tillroll.sources.records import create_small_df


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def compute_reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            unvisited = fingerprints.keys() - components.keys()
            neighbors = [
                candidate
                for candidate in unvisited
                if (fingerprints[candidate] ^ fingerprints[node]).bit_count()
                <= max_distance
            ]
            components |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return components


def assert_job_matches_brute_force(spark, data_dir: str) -> None:
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    components = compute_reference_components(fingerprints, 3)
    assert len(set(components.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows_of(queries.simhash_components(spark, data_dir)) == expected


def test_stored_documents_match_brute_force(spark, small):
    assert_job_matches_brute_force(spark, small)


def test_edge_case_texts_and_near_duplicates_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(5, 600)} {generate_text(n, n % 9)}" for n in range(40)),
    ]
    assert_job_matches_brute_force(
        spark,
        write_tables(
            tmp_path,
            documents=with_conflicting_columns(create_documents_df(spark, texts)),
        ),
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"),
    [(0, 2_048), (1, 2_048), (3, 2_048), (3, 16), (6, 64)],
)
def test_components_match_brute_force_with_skewed_buckets_and_long_chains(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(22) for _ in range(250)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            rng.choice(fingerprints[-5:] + fingerprints[:2]) ^ flip_mask
        )
    signed_rows = [
        (n, int.from_bytes(fingerprint.to_bytes(8), signed=True))
        for n, fingerprint in enumerate(fingerprints)
    ]
    fingerprints_df = create_small_df(spark, signed_rows, "id long, fingerprint long")
    components_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, bucket_rows
    )
    assert dict(
        rows_of(components_df.select("id", "component_id"))
    ) == compute_reference_components(dict(enumerate(fingerprints)), max_distance)


def test_splits_skewed_bucket_of_distinct_near_duplicates(spark):
    """An all-pairs comparison of these fingerprints would produce two billion pairs."""
    skewed_df = spark.range(2**16).selectExpr(
        "id AS fingerprint", "2 AS start", "shiftleft(-1L, 36) AS mask"
    )
    bucket_sizes_df = (
        union_by_name(
            simhash._split_skewed_buckets(skewed_df, max_distance=3, bucket_rows=1_024)
        )
        .groupBy("bucket")
        .count()
    )
    max_bucket_size, total_rows = bucket_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_bucket_size <= 1_024 and total_rows <= 16 * 2**16


def test_every_three_bit_difference_matches_a_probe_within_all_distance_budgets():
    layout = simhash.SegmentLayout(3)
    probes = layout.probes()
    budgets = [(masks.tolist(), max_bits) for masks, max_bits in layout.budgets()]
    assert [max_bits for _, max_bits in budgets] == [1, 2, 3]
    for diff_mask in (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)
    ):
        starts = {start for start, mask in probes if not diff_mask & mask}
        assert any(
            all(
                (diff_mask & masks[start]).bit_count() <= max_bits
                for masks, max_bits in budgets
            )
            for start in starts
        )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = generate_text(1, 2_000)
    texts = [
        long_text,
        f"{long_text} more",
        long_text.upper(),
        generate_text(2),
        generate_text(2),
        generate_text(3),
        "",
        None,
    ]
    ids = [5, 3, 4, 7, 7, None, 9, 8]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts, ids))
    )
    expected = [
        (None, generate_text(3)),
        (3, f"{long_text} more"),
        (7, generate_text(2)),
        (8, None),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert rows_of(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [
        (None, generate_text(1)),
        (None, generate_text(2)),
        (3, generate_text(3)),
        (7, generate_text(4)),
        (7, generate_text(5)),
    ]
    ids, texts = zip(
        *expected,
        *expected,
        (7, generate_text(3)),
        (None, generate_text(4)),
        strict=True,
    )
    assert Counter(
        rows_of(simhash.drop_near_duplicates(create_documents_df(spark, texts, ids)))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(simhash.find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )
