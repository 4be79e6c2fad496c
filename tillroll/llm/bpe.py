"""Byte-level BPE encoding using a table of distinct words, and decoding using a vocabulary lookup table.

Encoding takes four steps:

1. Pre-tokenize each text into words with Spark's regular expressions.
2. Pack documents into dictionary-encoded blocks, which store each distinct word once and the texts
   as dictionary indices. Even the most frequent word is shuffled once per block, not once per occurrence.
3. Sort the dictionaries into one table of the corpus's distinct words, and encode each word once.
4. Join the token ids back to their blocks by dictionary index. The blocks are bucketed, so they are not shuffled.
"""

from collections.abc import Iterator
from functools import cache, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    split,
    when,
    zip_with,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillroll.llm.batches import (
    concatenate_lists,
    compute_offsets,
    chunk_by_size,
    find_run_boundaries,
    get_column_type,
    rebatch_by_key,
)
from tillroll.llm.columns import or_empty
from tillroll.llm.vocabulary import ByteVocabulary
from tillroll.sources.folders import materialize_bucketed

# Pre-tokenization regex used by byte-level tokenizers, with {L} for letters and {N} for numbers.
_WORD_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Unicode has no letters or numbers beyond its first four planes.
_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))
_WORDS_PER_BATCH = 250_000
# Encoded words for one source block ("home"). The content holds their dictionary indices, token counts and token ids.
_ENCODED_CHUNK_DDL = "home long, word_count long, content binary"


def encode(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    words_per_block: int = 6_000_000,
) -> DataFrame:
    """Return each row's id and token ``ids``, matching the ``tokenizers`` library without adding special tokens.

    Null or empty text produces no tokens, and long text is never truncated. Rows are encoded independently,
    even if their ids are null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    pretokenized = documents.select(
        col(id_column).alias("key"), split_words(text_column, vocabulary).alias("words")
    )
    key_type = get_column_type(pretokenized, "key")
    packed = pretokenized.mapInArrow(
        partial(_pack_blocks, words_per_block),
        f"keys array<{key_type}>, word_counts array<int>, words array<string>, positions binary",
    )
    blocks = materialize_bucketed(
        packed.withColumn("block", monotonically_increasing_id()), "block"
    )

    block_words = blocks.select("block", posexplode("words")).toDF(
        "home", "position", "word"
    )
    word_table = block_words.repartition("word").sortWithinPartitions("word")
    encoded = word_table.mapInArrow(
        partial(_encode_distinct, vocabulary), _ENCODED_CHUNK_DDL
    )
    by_block = blocks.drop("words").groupBy("block").cogroup(encoded.groupBy("home"))
    return by_block.applyInArrow(
        _assemble_token_ids, f"key {key_type}, ids array<int>"
    ).toDF(id_column, "ids")


def decode(
    tokens: DataFrame,
    vocabulary: ByteVocabulary,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id, token ``ids`` and decoded ``text``, including special tokens. No shuffle is needed.

    Each row's distinct token ids are joined to their bytes, which are then concatenated in token order.
    Null and unknown token ids add no text, a null list is treated as empty, and invalid UTF-8 is replaced
    with U+FFFD. Rows with null or duplicate ids are decoded independently. Other columns are ignored.
    """
    token_ids, token_bytes = zip(*vocabulary.pieces.items(), strict=True)
    pieces = tokens.sparkSession.createDataFrame(
        pa.table({"id": pa.array(token_ids, pa.int32()), "piece": token_bytes})
    )
    ids = col(ids_column).cast("array<int>")
    indexed = tokens.select(id_column, ids, monotonically_increasing_id()).toDF(
        "key", "ids", "row"
    )
    exploded = indexed.select(
        "*", posexplode_outer(array_distinct("ids")).alias("place", "id")
    )
    # The broadcast is bounded by the vocabulary size, and a broadcast join keeps each row's pieces adjacent and in order.
    joined = exploded.join(broadcast(pieces), "id", "left").select(
        "row", "key", "id", "piece", when(col("place") == 0, col("ids")).alias("ids")
    )
    decoded = joined.mapInArrow(
        _join_pieces,
        f"key {get_column_type(indexed, 'key')}, ids array<int>, text string",
    )
    return decoded.toDF(id_column, "ids", "text")


def split_words(text: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Split text into words without dropping any characters. Each added token becomes a separate word."""
    text = or_empty(text)
    word_pattern = lit(
        _WORD_PATTERN.format(
            L=_build_category_pattern("L"), N=_build_category_pattern("N")
        )
    )
    if not vocabulary.added:
        return regexp_extract_all(text, word_pattern, 0)
    added_tokens = sorted(
        (token.decode() for token in vocabulary.added), key=len, reverse=True
    )
    added_pattern = "|".join(
        "".join(map(_escape_code_point, token)) for token in added_tokens
    )
    segments = zip_with(
        split(text, added_pattern),
        regexp_extract_all(text, lit(added_pattern), 0),
        lambda segment, token: concat(
            regexp_extract_all(segment, word_pattern, 0), array_compact(array(token))
        ),
    )
    return when(text.rlike(added_pattern), flatten(segments)).otherwise(
        regexp_extract_all(text, word_pattern, 0)
    )


@cache
def _build_category_pattern(name: str) -> str:
    """Build a regex for a Unicode category as ``tokenizers`` defines it, including code points too new for the JVM."""
    all_characters = "".join(chr(code) for codes in _CODE_POINTS for code in codes)
    runs = Split(Regex(rf"\P{{{name}}}+"), "removed").pre_tokenize_str(all_characters)
    ranges = "".join(
        f"{_escape_code_point(run[0])}-{_escape_code_point(run[-1])}" for run, _ in runs
    )
    return rf"\p{{{name}}}[\p{{Cn}}&&[{ranges}]]"


def _escape_code_point(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"


def _pack_blocks(
    words_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Its dictionary is sorted by descending frequency, so that most indices are small."""
    for batch in batches:
        word_counts = pc.list_value_length(batch["words"])
        for start, end in chunk_by_size(word_counts.to_numpy(), words_per_block):
            encoded = batch["words"][start:end].flatten().dictionary_encode()
            indices = encoded.indices.to_numpy()
            frequency_order = np.argsort(-np.bincount(indices), kind="stable")
            columns = {
                "keys": batch["key"][start:end],
                "word_counts": word_counts[start:end],
                "words": encoded.dictionary.take(frequency_order),
            }
            block = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
            yield pa.record_batch(
                block
                | {
                    "positions": [
                        _compress(np.argsort(frequency_order).astype("<i4")[indices])
                    ]
                }
            )


def _encode_distinct(
    vocabulary: ByteVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode sorted words into one chunk per batch and block. Only a batch's last word can recur in the next batch."""
    encode_word = lru_cache(maxsize=1)(vocabulary.encode_word)
    for batch in batches:
        words = batch["word"].cast(pa.binary()).dictionary_encode()
        ids_by_word = pa.array(
            map(encode_word, words.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        block_order = pc.sort_indices(batch["home"])
        block_ids, positions = (
            batch[name].take(block_order).to_numpy() for name in ("home", "position")
        )
        ids, bounds = ids_by_word.take(
            words.indices.take(block_order)
        ), find_run_boundaries(block_ids)
        offsets, flat_ids = ids.offsets.to_numpy(), ids.values.to_numpy()
        token_counts = np.diff(offsets)
        chunks = (
            (positions[a:b], token_counts[a:b], flat_ids[offsets[a] : offsets[b]])
            for a, b in pairwise(bounds)
        )
        payloads = [_compress(np.concatenate(chunk)) for chunk in chunks]
        yield pa.record_batch(
            {
                "home": block_ids[bounds[:-1]],
                "word_count": np.diff(bounds),
                "content": payloads,
            }
        )


def _assemble_token_ids(block: pa.Table, parcels: pa.Table) -> pa.Table:
    """Rebuild a block's documents, replacing each dictionary index with that word's token ids."""
    keys = block["keys"][0].values
    word_counts = block["word_counts"][0].values.to_numpy()
    positions = _decompress(block["positions"][0].as_py())
    word_offsets = compute_offsets(word_counts)
    ids_by_word = _unpack_token_ids(parcels)
    ids = [
        concatenate_lists(
            ids_by_word.take(positions[word_offsets[start] : word_offsets[end]]),
            word_counts[start:end],
        )
        for start, end in chunk_by_size(word_counts, _WORDS_PER_BATCH)
    ]
    return pa.table({"key": keys, "ids": pa.chunked_array(ids)})


def _unpack_token_ids(parcels: pa.Table) -> pa.ListArray:
    """Unpack a block's encoded chunks into the token ids of each word, in dictionary order."""
    unpacked = [[np.empty(0, np.int32)] * 3]
    for count, payload in zip(
        parcels["word_count"].to_pylist(), parcels["content"].to_pylist(), strict=True
    ):
        unpacked.append(np.split(_decompress(payload), [count, 2 * count]))
    positions, token_counts, flat_ids = map(np.concatenate, zip(*unpacked, strict=True))
    return pa.ListArray.from_arrays(compute_offsets(token_counts), flat_ids).take(
        np.argsort(positions)
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress int32 values with zstd, splitting them into byte planes first because the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i4")


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate token bytes into text. A document has one row per distinct token, and the first holds all its ids."""
    for batch in rebatch_by_key(batches, "row"):
        document_starts = find_run_boundaries(batch["row"].to_numpy())[:-1]
        ids = batch["ids"].flatten()
        offsets = compute_offsets(
            pc.list_value_length(batch["ids"])
            .take(document_starts)
            .fill_null(0)
            .to_numpy()
        )
        pieces = batch["piece"].fill_null(b"").take(pc.index_in(ids, batch["id"]))
        contents = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        yield pa.record_batch(
            {
                "key": batch["key"].take(document_starts),
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "text": [content.decode(errors="replace") for content in contents],
            }
        )
