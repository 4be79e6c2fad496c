"""Detect license notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each word in the notices. Each notice is then indexed
by the few key phrase words with the highest IDF, along with their offsets. The second
pass looks up each document's words in the index. Every hit implies a start position for its notice, and a
position is a candidate if all of the notice's postings agree on it. For each candidate, the key phrases are
verified and the rest of the wording is scored.

Every match contains all key phrases, and therefore all indexed words, so the index has no false negatives.
Only the word counts are shuffled, and their number is bounded by the notice vocabulary.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.columns import or_empty
from tillroll.llm.license_notices import NOTICES, Notice

# Normalization lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()
# Allow one position of slack for every this many words in a notice.
_WORDS_PER_SLACK = 8
_POSTINGS_PER_NOTICE = 3

_SCAN_DDL = "n_words long, matches array<struct<start: long, notice: int, label: string, score: double>>"


def scan_licenses(
    documents_df: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and license ``matches`` sorted by start position.

    Each match contains the zero-based word offset where the notice starts, the ``notice`` index, its
    ``label``, and a ``score``: the IDF-weighted fraction of its words found at their expected positions.
    Words are runs of ASCII letters, digits and non-ASCII characters.

    A null or empty text has no words and no matches. Long texts are not truncated. Rows are scanned
    independently, regardless of their ids. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = documents_df.select(
        id_column, or_empty(text_column).cast("binary")
    ).toDF("key", "content")
    idf = compute_idf(
        texts_df,
        {word for notice in notices for word in _tokenize(notice.wording.encode())},
    )
    index = _InvertedIndex([_Template.of(notice, idf) for notice in notices])
    scan_type = to_arrow_type(StructType.fromDDL(_SCAN_DDL))

    @arrow_udf(_SCAN_DDL)
    def scan(contents: pa.Array) -> pa.Array:
        tokenized = (_tokenize(content.as_py()) for content in contents)
        return pa.array(
            [
                (len(words), sorted(index.matches(words, min_score)))
                for words in tokenized
            ],
            scan_type,
        )

    return texts_df.select("key", scan("content").alias("scan")).select(
        col("key").alias(id_column), "scan.*"
    )


def compute_idf(texts_df: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over the ``content`` column."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for content in (content for batch in batches for content in batch["content"]):
            counts.update([b"", *vocabulary.intersection(_tokenize(content.as_py()))])
        yield pa.record_batch(
            [list(counts), list(counts.values())],
            pa.schema({"word": pa.binary(), "n": pa.int64()}),
        )

    totals_df = (
        texts_df.select("content")
        .mapInArrow(count_doc_freqs, "word binary, n long")
        .groupBy("word")
        .sum("n")
    )
    # The empty word is a sentinel key that holds the total document count.
    doc_freqs = Counter({bytes(word): count for word, count in totals_df.collect()})
    return {
        word: 1 + math.log((1 + doc_freqs[b""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


@dataclass(frozen=True)
class _Template:
    """A tokenized notice with its IDF weights, key phrase spans and indexed word offsets (rarest first)."""

    label: str
    words: list[bytes]
    weights: list[float]
    phrases: list[range]
    posted: list[int]

    @classmethod
    def of(cls, notice: Notice, idf: Mapping[bytes, float]) -> "_Template":
        words = _tokenize(notice.wording.encode())
        weights = [idf[word] for word in words]
        phrase_spans = [
            _locate(phrase, words) for phrase in notice.key_phrases or [notice.wording]
        ]
        ranked_offsets = sorted(
            set().union(*phrase_spans), key=lambda offset: (-weights[offset], offset)
        )
        return cls(
            notice.label,
            words,
            weights,
            phrase_spans,
            ranked_offsets[:_POSTINGS_PER_NOTICE],
        )

    def around(self, position: int) -> range:
        """Return the positions within the allowed slack of ``position``. Longer notices allow more slack."""
        slack = len(self.words) // _WORDS_PER_SLACK
        return range(position - slack, position + slack + 1)

    def score_at(self, doc_words: list[bytes], start: int) -> float:
        """Return the IDF-weighted match score at word offset ``start``, or 0 if a key phrase is missing."""

        def matches_span(span: range) -> bool:
            positions = (
                [start + span.start]
                if self.posted[0] in span
                else self.around(start + span.start)
            )
            return any(
                doc_words[i : i + len(span)] == self.words[span.start : span.stop]
                for i in positions
                if i >= 0
            )

        if not all(map(matches_span, self.phrases)):
            return 0.0
        return sum(
            weight
            for i, weight in enumerate(self.weights)
            if matches_span(range(i, i + 1))
        ) / sum(self.weights)


class _InvertedIndex:
    """Map each indexed word to its postings list of (template index, word offset) pairs."""

    def __init__(self, templates: Sequence[_Template]) -> None:
        self._templates = templates
        self._rarest = {template.words[template.posted[0]] for template in templates}
        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_index, template in enumerate(templates):
            for offset in template.posted:
                self._postings.setdefault(template.words[offset], []).append(
                    (template_index, offset)
                )

    def matches(
        self, doc_words: list[bytes], min_score: float
    ) -> Iterator[tuple[int, int, str, float]]:
        """Yield the start offset, template index, label and score of each match."""
        if self._rarest.isdisjoint(doc_words):
            return
        starts_by_posting = defaultdict(set)
        for position, word in enumerate(doc_words):
            for template_index, offset in self._postings.get(word, ()):
                starts_by_posting[template_index, offset].add(position - offset)
        for template_index in {
            template_index for template_index, _ in starts_by_posting
        }:
            template = self._templates[template_index]
            anchor_starts, *other_starts = (
                starts_by_posting[template_index, offset] for offset in template.posted
            )
            for start in anchor_starts:
                is_candidate = not any(
                    starts.isdisjoint(template.around(start)) for starts in other_starts
                )
                if (
                    is_candidate
                    and (score := template.score_at(doc_words, start))
                    and score >= min_score
                ):
                    yield max(start, 0), template_index, template.label, score


def _locate(phrase: str, words: list[bytes]) -> range:
    phrase_words = _tokenize(phrase.encode())
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(f"The key phrase {phrase!r} is not part of its notice.")


def _tokenize(content: bytes) -> list[bytes]:
    return content.translate(_NORMALIZATION_TABLE).split()
