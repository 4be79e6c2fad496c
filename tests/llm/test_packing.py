"""Tests for the cutting-stock solver and lossless sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import packing, queries, tokenizing
from tillroll.llm.cutting_stock import (
    find_best_pattern,
    plan_patterns,
    solve_relaxation,
)
from tillroll.llm.packing import assemble_sequences, pack_documents
from tillroll.llm.vocabulary import read_tokenizer

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


def encode_with_reference(text: str | None, name: str = WORD_TOKENIZER_FILE) -> bytes:
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def get_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs start at 0 and there are no gaps or overlaps."""
    lengths = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["offset"] == lengths[piece["sequence_id"]]
            and len(piece["ids"]) == 4 * piece["length"] > 0
        )
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def assert_pieces_reconstruct_texts(
    pieces: list[dict], texts: dict[int, str | None]
) -> None:
    expected = {doc_id: encode_with_reference(text) for doc_id, text in texts.items()}
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert 4 * piece["start"] == len(reconstructed[piece["doc_id"]])
        assert 4 * piece["doc_tokens"] == len(expected[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += piece["ids"]
    assert reconstructed == expected


def test_knapsack_finds_optimal_pattern():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 5, 7, 11])
    patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23]
    )
    for prices in rng.normal(0.5, 0.5, (50, 4)):
        best_value, counts = find_best_pattern(sizes, prices, 23)
        assert (
            sizes @ counts <= 23
            and best_value
            == pytest.approx(prices @ counts)
            == (patterns @ prices).max()
        )


def test_lp_relaxation_matches_textbook_optimum():
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(np.array([14, 31, 36, 45]), demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    assert (
        plan_patterns({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100).total()
        == 9_000
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.sampled_from([1, 7, 300, 2_048]),
    st.dictionaries(st.integers(0, 3_000), st.integers(1, 10**11), max_size=12),
)
def test_plan_places_every_piece_exactly_once(capacity, counts):
    histogram = {length % capacity + 1: count for length, count in counts.items()}
    placed_counts = Counter()
    for pattern, copies in plan_patterns(histogram, capacity).items():
        assert 0 < sum(pattern) <= capacity and copies > 0
        placed_counts.update(
            {length: pattern.count(length) * copies for length in set(pattern)}
        )
    assert placed_counts == histogram


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        "\n",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "A",
        "Σ",
        "7",
        "!",
        "\u0301",
        "<|endoftext|>",
        "<|",
    ]
    fragments += ["<|ENDOFTEXT|>", "J\u030c", "É", " The", ". "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    tokens_df = tokenizing.tokenize(
        create_documents_df(spark, texts), read_tokenizer(name), end_id=1
    )
    assert rows_of(tokens_df) == [
        (doc_id, encode_with_reference(text, name)) for doc_id, text in enumerate(texts)
    ]


def test_selects_word_encoder_only_for_whitespace_insensitive_tokenizer():
    encoder_types = [
        type(tokenizing._select_encoder(read_tokenizer(name)))
        for name in (WORD_TOKENIZER_FILE, "byte_bpe_50k.json")
    ]
    assert encoder_types == [
        tokenizing._DistinctWordEncoder,
        tokenizing._FullTextEncoder,
    ]


def test_packs_stored_documents_losslessly_with_few_splits_and_little_padding(
    spark, medium
):
    pieces = (
        queries.pack_for_training(queries.read_table(spark, medium, "documents"))
        .toArrow()
        .to_pylist()
    )
    assert_pieces_reconstruct_texts(
        pieces,
        {row["doc_id"]: row["text"] for row in read_table_rows(medium, "documents")},
    )
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    assert np.mean(get_sequence_lengths(pieces, 2_048)) >= 0.99 * 2_048
    assert sum(piece["start"] % 2_048 > 0 for piece in pieces) <= 0.05 * len(pieces)


def test_packs_edge_case_texts_losslessly(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    pieces = (
        pack_documents(
            docs_df, read_tokenizer(WORD_TOKENIZER_FILE), end_id=1, capacity=100
        )
        .toArrow()
        .to_pylist()
    )
    assert_pieces_reconstruct_texts(pieces, dict(enumerate(EDGE_CASE_TEXTS)))
    assert np.mean(get_sequence_lengths(pieces, 100)) >= 99


@pytest.mark.parametrize(
    ("max_padding", "sequences"), [(0.02, math.ceil(900 * 11 / 20)), (1.0, 900)]
)
def test_max_padding_controls_whether_documents_are_split_or_padded(
    spark, max_padding, sequences
):
    texts = ["a " * 10] * 900
    pieces = (
        pack_documents(
            create_documents_df(spark, texts),
            read_tokenizer(WORD_TOKENIZER_FILE),
            1,
            20,
            max_padding,
        )
        .toArrow()
        .to_pylist()
    )
    assert_pieces_reconstruct_texts(pieces, dict(enumerate(texts)))
    assert len(get_sequence_lengths(pieces, 20)) == sequences


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [generate_text(1)] * 4, [3, 3, None, None]),
        read_tokenizer(WORD_TOKENIZER_FILE),
        1,
        64,
    )
    assert 4 * sum(
        get_sequence_lengths(pieces_df.toArrow().to_pylist(), 64)
    ) == 4 * len(encode_with_reference(generate_text(1)))


def test_ranking_buckets_stay_small_with_skewed_ids(spark):
    key_expr = "if(id % 3 = 0, NULL, id) AS key"
    pieces_df = spark.range(60_000).selectExpr(
        key_expr, "id AS row", "0L AS start", "5L AS length"
    )
    bucket_sizes_df = (
        packing._assign_buckets(pieces_df, {5: 60_000}).groupBy("bucket").count()
    )
    max_bucket_size, total_rows = bucket_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_bucket_size <= 512 and total_rows == 60_000


def test_packs_many_duplicate_rows_without_gaps(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a b c"] * 3_000, [7] * 3_000),
        read_tokenizer(WORD_TOKENIZER_FILE),
        1,
        20,
    )
    assert get_sequence_lengths(pieces_df.toArrow().to_pylist(), 20) == [20] * 600


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = create_documents_df(spark, ["a " * (n % 3) for n in range(1_800)])
    single_partition_rows, multi_partition_rows = (
        rows_of(
            pack_documents(
                docs_df.repartition(n), read_tokenizer(WORD_TOKENIZER_FILE), 1, 16
            )
        )
        for n in (1, 4)
    )
    assert single_partition_rows == multi_partition_rows


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a " * 7, "a " * 5, "a " * 4]),
        read_tokenizer(WORD_TOKENIZER_FILE),
        1,
        12,
        1.0,
    )
    token_id = library(WORD_TOKENIZER_FILE).token_to_id("a</w>")
    assembled_rows = rows_of(assemble_sequences(pieces_df, capacity=12, pad_id=9))
    sequences = [
        (np.frombuffer(ids, "<u4").tolist(), *rest) for _, ids, *rest in assembled_rows
    ]
    assert sequences == [
        ([token_id] * 5 + [1] + [token_id] * 4 + [1, 9], 11, [0, 6]),
        ([token_id] * 7 + [1], 8, [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(queries.pack_for_training(create_documents_df(spark, []))) == []
