"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import bpe, queries
from tillroll.llm.batches import rebatch_by_key
from tillroll.llm.vocabulary import ByteVocabulary, read_tokenizer
from tillroll.sources.records import create_small_df


@cache
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.parse(read_tokenizer("byte_bpe_50k.json"))


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))


def encode_with_reference(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(st.text("aeinstäß漢", min_size=1, max_size=60))
def test_encode_word_matches_reference(word):
    assert vocabulary().encode_word(word.encode()) == encode_with_reference(word)


@pytest.mark.parametrize("words_per_block", [50, 1_000_000])
def test_edge_case_texts_match_reference_ids_and_round_trip(spark, words_per_block):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "ll",
        "a",
        "7",
        "!",
        "é",
        "\u00a0",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, texts)),
        vocabulary(),
        words_per_block=words_per_block,
    )
    expected = [
        (doc_id, encode_with_reference(text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert rows_of(bpe.decode(encoded_df, vocabulary())) == expected


def test_pre_tokenization_matches_reference_across_unicode(spark):
    characters = [chr(code) for code in range(0x33500) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{c}1{c}!{c}" for c in characters[n : n + 2_000])
        for n in range(0, len(characters), 2_000)
    ]
    words_df = create_documents_df(spark, texts).select(
        "doc_id", bpe.split_words("text", vocabulary())
    )
    for (_, words), text in zip(rows_of(words_df), texts, strict=True):
        assert words == [
            text[start:end]
            for _, (start, end) in library().pre_tokenizer.pre_tokenize_str(text)
        ]


def test_rows_with_null_or_duplicate_ids_are_not_merged(spark):
    ids = [None, None, 4, 4]
    texts = ["one", "two", "three", "three"]
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, texts, ids).coalesce(1), vocabulary()),
        vocabulary(),
    )
    assert rows_of(decoded_df.drop("ids")) == sort_rows(zip(ids, texts, strict=True))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encodes_corpus_without_words(spark, texts):
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, texts), vocabulary()), vocabulary()
    )
    assert rows_of(decoded_df) == [(doc_id, [], "") for doc_id in range(len(texts))]


def test_decoding_arbitrary_ids_matches_reference_without_shuffle(spark):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(30)]
        for _ in range(200)
    ]
    tokens_df = create_small_df(
        spark, enumerate([*id_lists, None, [None, 64]]), "doc_id long, ids array<int>"
    )
    decoded_df = bpe.decode(tokens_df, vocabulary())
    expected = [library().decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for *_, text in rows_of(decoded_df)] == [*expected, "", "a"]
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


def test_round_trip_job_computes_digests_for_every_document(spark, small):
    def compute_digests(text: str) -> tuple:
        ids = encode_with_reference(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"] or ""))
        for row in read_table_rows(small, "documents")
    ]
    assert rows_of(queries.bpe_round_trip(spark, small)) == sort_rows(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.parse(read_tokenizer("word_bpe_49k.json"))


def test_rebatch_by_key_splits_only_at_key_boundaries():
    keys = [[1, 1], [1], [], [2, 2], [2, 3, 4], [4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4, 4],
    ]
