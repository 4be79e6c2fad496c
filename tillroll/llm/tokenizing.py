"""Tokenize text with any tokenizer from the ``tokenizers`` library.

Token ids are stored in the binary ``ids`` column as little-endian uint32, the layout that data loaders memory-map.

Many tokenizers ignore whitespace and case, and never merge a word with its trailing punctuation.
For those, a task encodes each distinct word only once, which is many times faster. A probe text
checks whether a tokenizer supports this fast path. Other tokenizers fall back to encoding full texts.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.batches import (
    concatenate_lists,
    compute_offsets,
    chunk_by_size,
    get_column_type,
)
from tillroll.llm.columns import or_empty

ID_BYTES = 4

_TEXT_BYTES_PER_CHUNK = 2**25
_WORDS_PER_CHUNK = 250_000
_WORDS_PER_CALL = 512
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_PATTERN = f"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)$"
_PROBE_TEXT = " It's  ONE\ttest,\n\nof 12 Wörter\r\n\x0b\x0c. " + " ".join(
    f"The{letter}{mark} {letter}é{mark}{mark}"
    for letter in string.ascii_letters
    for mark in _PUNCTUATION
)


def tokenize(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and token ``ids``. ``end_id`` is appended; no other special tokens are added."""
    texts_df = documents.select(id_column, or_empty(text_column)).toDF("key", "text")
    schema = f"key {get_column_type(texts_df, 'key')}, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_batches, tokenizer_json, end_id), schema
    ).toDF(id_column, "ids")


class _FullTextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        yield pa.array(
            (_encode_text(self.tokenizer, text.as_py()) for text in texts),
            pa.list_(pa.uint32()),
        )


class _DistinctWordEncoder:
    """Encodes distinct words in batches, using a newline registered as a special token to separate them."""

    def __init__(self, full_tokenizer: Tokenizer) -> None:
        self._full = full_tokenizer
        self._bare = Tokenizer(full_tokenizer.model)
        for tokenizer in (self._full, self._bare):
            tokenizer.add_special_tokens(["\n"])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        word_counts, words = _dictionary_encode_words(texts)
        _release_arrow_memory()
        word_token_ids = self._encode_words(words.dictionary)
        word_offsets = compute_offsets(word_counts)
        for start, end in chunk_by_size(word_counts, _WORDS_PER_CHUNK):
            word_indices = words.indices[word_offsets[start] : word_offsets[end]]
            yield concatenate_lists(
                word_token_ids.take(word_indices), word_counts[start:end]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Alphabetic words are first ASCII-lowercased and split from their trailing punctuation. Parts
        containing only a-z skip normalization and pre-tokenization and go directly to the model.
        """
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(words, f"[{_PUNCTUATION}]+", r" \0")
        )
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        part_counts, parts = _dictionary_encode_words(
            pc.if_else(is_plain, normalized, words)
        )
        is_ascii_alpha = pc.ascii_is_alpha(parts.dictionary)
        encoded = [
            *_encode_each(
                self._full, parts.dictionary.filter(pc.invert(is_ascii_alpha))
            ),
            *_encode_each(self._bare, parts.dictionary.filter(is_ascii_alpha)),
        ]
        inverse_permutation = pc.sort_indices(pc.sort_indices(is_ascii_alpha))
        return concatenate_lists(
            pa.concat_arrays(encoded).take(inverse_permutation.take(parts.indices)),
            part_counts,
        )


def _tokenize_batches(
    tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _select_encoder(tokenizer_json)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_CHUNK
        ):
            for ids in encoder.encode(batch["text"][start:end]):
                serialized_ids = [
                    row_ids.values.to_numpy().astype("<u4").tobytes() + end_id_bytes
                    for row_ids in ids
                ]
                yield pa.record_batch(
                    {"key": batch["key"].slice(start, len(ids)), "ids": serialized_ids}
                )
                start += len(ids)
            _release_arrow_memory()


def _select_encoder(tokenizer_json: str) -> _FullTextEncoder | _DistinctWordEncoder:
    text_encoder = _FullTextEncoder(tokenizer_json)
    added_tokens = " ".join(
        token.content
        for token in text_encoder.tokenizer.get_added_tokens_decoder().values()
    )
    probes = pa.array([_PROBE_TEXT, added_tokens, added_tokens.upper()])
    expected = list(text_encoder.encode(probes))
    word_encoder = _DistinctWordEncoder(text_encoder.tokenizer)
    return (
        word_encoder
        if list(word_encoder.encode(probes)) == expected
        else _FullTextEncoder(tokenizer_json)
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the word count of each text and a flattened, dictionary-encoded array of all words."""
    words = pc.ascii_split_whitespace(texts)
    _release_arrow_memory()
    return pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()


def _release_arrow_memory() -> None:
    """Release unused buffers, which Arrow's memory pool would otherwise retain for the lifetime of the worker."""
    pa.default_memory_pool().release_unused()


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.ListArray]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        ids = _encode_text(
            tokenizer,
            "\n".join(
                words[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            + "\n",
        )
        separator_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
        yield pa.ListArray.from_arrays(
            np.append(0, separator_indices - np.arange(len(separator_indices))),
            np.delete(ids, separator_indices),
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )
