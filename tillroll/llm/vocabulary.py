"""Parsing of ``tokenizers`` library JSON files, and byte-level BPE encoding of single words."""

import heapq
import json
import os
from dataclasses import dataclass
from pathlib import Path

# A byte-level vocabulary maps these bytes to their own code points, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need a copy of the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary.

    ``pieces`` maps token ids to bytes, and ``byte_ids`` maps each single byte to its token id. ``merges`` maps
    a pair of ids to its merge rank and merged id. ``added`` holds the added tokens, which are never split.
    """

    pieces: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    added: dict[bytes, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "ByteVocabulary":
        """Parse tokenizer JSON, rejecting settings that would produce different ids from plain byte-level BPE."""
        tokenizer = json.loads(tokenizer_json)
        _validate_byte_level_bpe(tokenizer)
        unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + i) for i, byte in enumerate(unprintable_bytes)
        }
        codepoint_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        vocab = tokenizer["model"]["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        )
        added_tokens = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        pieces = {token_id: content for content, token_id in added_tokens.items()}
        pieces |= {
            token_id: piece.translate(codepoint_to_byte).encode("latin-1")
            for piece, token_id in vocab.items()
            if token_id not in pieces
        }
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        }
        return cls(
            pieces,
            [vocab[byte_to_char[byte]] for byte in range(256)],
            merges,
            added_tokens,
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by applying merges in rank order, leftmost first on ties. A heap keeps this fast for long words."""
        if word in self.added:
            return [self.added[word]]
        get_merge = self.merges.get
        ids: list[int | None] = [*map(self.byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        merge_heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(ids, ids[1:])))
            if merge
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            merge, pos = heapq.heappop(merge_heap)
            second_pos = next_pos[pos]
            if get_merge((ids[pos], ids[second_pos])) is not merge:
                continue
            ids[pos], ids[second_pos] = merge[1], None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if candidate := get_merge((ids[left], ids[pos])):
                heapq.heappush(merge_heap, (candidate, left))
            if candidate := get_merge((ids[pos], ids[right])):
                heapq.heappush(merge_heap, (candidate, pos))
        return [token_id for token_id in ids if token_id is not None]


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_settings = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout."
        )
