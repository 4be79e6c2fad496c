"""Detect and redact credentials using built-in Spark functions, without shuffling any text.

Known formats are matched by regex. In addition, every long token of letters and digits, or of mixed-case
letters, is a candidate. If a run matches no encoding, as with a path, its long parts are used instead.
A candidate is treated as a secret unless the tests in :mod:`tillroll.llm.randomness` show that it is not
random. Dismissing a candidate counts as a discovery, so the Benjamini-Hochberg procedure bounds the
expected fraction of real keys among dismissed candidates. It runs over the whole corpus, stratified by
encoding and length bucket, because the tests have far more power on long tokens than on short ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from tillroll.llm.columns import let, or_empty, make_struct, running_sums
from tillroll.llm.randomness import infer_encoding, p_value, randomness_scores


@dataclass(frozen=True)
class SecretPattern:
    """A Java regular expression whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match does, and no match may be empty. A span covers the group, or
    with ``whole_match`` also its prefix, such as the name to which a password is assigned.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Matches a maximal run of 20 or more characters from a class, containing a digit and a letter, or mixed-case letters.
_LONG_RUN_REGEX = "(?<!{0})(?={0}{{20}})(?:(?={0}*[0-9])(?={0}*[A-Za-z])|(?={0}*[A-Z])(?={0}*[a-z])){0}+"
_RUN_PATTERN = SecretPattern("random", _LONG_RUN_REGEX.format("[A-Za-z0-9+/_-]"))
# A key embedded in a longer run may itself contain either pair of separators, or neither.
_RUN_PART_PATTERNS = [
    SecretPattern("random", _LONG_RUN_REGEX.format(f"[A-Za-z0-9{extra}]"))
    for extra in ("+/", "_-", "")
]

# P-values are rounded up to a log scale to bound the histogram size. Level n represents 10 ** (-n / 20).
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-30


@dataclass(frozen=True)
class SecretScanner:
    """Secret patterns, plus per-stratum thresholds on the p-value level at which a candidate is dismissed."""

    patterns: Sequence[SecretPattern] = PATTERNS
    dismissal_levels: Mapping[str, int] = field(default_factory=dict)

    def spans(self, text: Column | str) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of each secret, sorted by start and then by pattern order.

        Offsets are 0-based code points, and ``end`` is exclusive. Spans of different patterns may
        overlap, and so may random tokens when it is ambiguous whether a separator is part of a key.
        A random token is included unless pattern spans fully cover it.
        """
        text = or_empty(text)
        thresholds = create_map(
            *(
                lit(part)
                for pair in {"": 0, **self.dismissal_levels}.items()
                for part in pair
            )
        )

        def is_random(candidate: Column) -> Column:
            def is_below_threshold(score: Column) -> Column:
                return coalesce(
                    score["level"] < thresholds[score["stratum"]], lit(True)
                )

            return let(_score_candidate(candidate["token"]), is_below_threshold)

        def get_candidate_spans(run: Column) -> Column:
            def to_absolute_span(part: Column) -> Column:
                start, end = (run["start"] + part[bound] for bound in ("start", "end"))
                return make_struct(
                    start=start,
                    order=run["order"],
                    kind=run["kind"],
                    end=end,
                    token=part["token"],
                )

            return transform(_extract_candidates(run["token"]), to_absolute_span)

        def add_random_spans(pattern_spans: Column) -> Column:
            candidates = flatten(
                transform(
                    _find_matches(text, _RUN_PATTERN, len(self.patterns)),
                    get_candidate_spans,
                )
            )
            random_spans = F.filter(candidates, is_random)
            return sort_array(
                concat(
                    pattern_spans,
                    let(
                        random_spans,
                        lambda spans: _filter_uncovered_spans(spans, pattern_spans),
                    ),
                )
            )

        pattern_matches = [
            _find_matches(text, pattern, order)
            for order, pattern in enumerate(self.patterns)
        ]
        all_spans = let(concat(_empty_matches(), *pattern_matches), add_random_spans)
        return transform(
            all_spans,
            lambda span: make_struct(
                kind=span["kind"], start=span["start"], end=span["end"]
            ),
        )


def fit_scanner(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    false_discovery_rate: float = 0.01,
    text_column: str = "text",
) -> SecretScanner:
    """Score all candidates and fit each stratum's threshold. Only one row per stratum is collected to the driver."""
    runs = documents.select(
        explode(regexp_extract_all(col(text_column), lit(_RUN_PATTERN.regex), 0)).alias(
            "run"
        )
    )
    scores = runs.select(
        inline(transform(_extract_candidates(col("run"))["token"], _score_candidate))
    )
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    is_discovery = (
        F.pow(10.0, -col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    discoveries = (
        scores.groupBy("stratum", "level")
        .count()
        .withColumn("holds", is_discovery)
        .where("holds")
    )
    return SecretScanner(
        patterns, dict(discoveries.groupBy("stratum").min("level").collect())
    )


def scan_secrets(
    documents: DataFrame,
    scanner: SecretScanner | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and secret ``spans``, fitting a scanner on the documents if none is given.

    Null or empty text has no spans. Long texts are not truncated. Rows are not deduplicated for fitting
    or output, even if they share an id. Other columns are ignored, and empty input returns no rows.
    """
    scanner = scanner or fit_scanner(documents, text_column=text_column)
    return documents.select(id_column, scanner.spans(text_column).alias("spans"))


def redact(text: Column | str, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each contiguous range covered by ``spans`` with ``marker``. Null text stays null."""

    def apply_mask(mask: Column) -> Column:
        def redact_character(character: Column, position: Column) -> Column:
            replacement = when(get(mask, position - 1), "").otherwise(marker)
            return when(get(mask, position), replacement).otherwise(character)

        return array_join(transform(split(text, ""), redact_character), "")

    text = coalesce(text)
    return let(
        spans,
        lambda matches: when(
            size(matches) > 0, let(_build_coverage_mask(matches), apply_mask)
        ).otherwise(text),
    )


def _extract_candidates(run: Column) -> Column:
    """Return the candidate spans in a run: the whole run if it matches an encoding, else each long part that does."""

    # Deduplicate by comparing adjacent elements, because array_distinct is quadratic on structs.
    def deduplicate(sorted_parts: Column) -> Column:
        return F.filter(
            sorted_parts, lambda part, i: ~part.eqNullSafe(get(sorted_parts, i - 1))
        )

    full_span = make_struct(
        start=lit(0),
        order=lit(0),
        kind=lit(_RUN_PATTERN.kind),
        end=length(run),
        token=run,
    )
    parts = let(
        sort_array(
            concat(*(_find_matches(run, pattern, 0) for pattern in _RUN_PART_PATTERNS))
        ),
        deduplicate,
    )
    return when(infer_encoding(run).isNotNull(), array(full_span)).otherwise(parts)


def _score_candidate(token: Column) -> Column:
    """Return a candidate's ``stratum`` and p-value ``level``."""

    def compute_score(encoding: Column) -> Column:
        clamped_p_value = greatest(
            p_value(randomness_scores(token, encoding)), lit(_MIN_P_VALUE)
        )
        stratum = concat(encoding, lit(":"), floor(log2(length(token))))
        return make_struct(
            stratum=stratum, level=floor(-log10(clamped_p_value) * _LEVELS_PER_DECADE)
        )

    return let(infer_encoding(token), compute_score)


def _find_matches(text: Column, pattern: SecretPattern, order: int) -> Column:
    """Find a pattern's spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def build_span(token: Column, end: Column) -> Column:
        return make_struct(
            start=end - length(token),
            order=lit(order),
            kind=lit(pattern.kind),
            end=end,
            token=token,
        )

    matches, tokens = (
        regexp_extract_all(text, lit(pattern.regex), group)
        for group in (0, pattern.group)
    )
    lengths = zip_with(
        split(text, pattern.regex),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    spans = zip_with(
        matches if pattern.whole_match else tokens,
        running_sums(array_compact(lengths)),
        build_span,
    )
    valid_spans = zip_with(
        spans,
        tokens,
        lambda span, token: when(length(token) >= pattern.min_length, span),
    )
    return when(text.rlike(pattern.regex), array_compact(valid_spans)).otherwise(
        _empty_matches()
    )


def _empty_matches() -> Column:
    return array().cast(
        "array<struct<start: int, order: int, kind: string, end: int, token: string>>"
    )


def _filter_uncovered_spans(spans: Column, covering_spans: Column) -> Column:
    """Return the spans that are not fully covered by ``covering_spans``."""

    def filter_by_mask(mask: Column) -> Column:
        def is_uncovered(position: Column) -> Column:
            return ~get(mask, position).eqNullSafe(True)

        return F.filter(
            spans,
            lambda span: exists(sequence(span["start"], span["end"] - 1), is_uncovered),
        )

    return when(
        size(spans) > 0, let(_build_coverage_mask(covering_spans), filter_by_mask)
    ).otherwise(spans)


def _build_coverage_mask(spans: Column) -> Column:
    """Build a boolean mask of the positions covered by any span, up to the last end offset.

    Sorting starts and ends independently changes their pairing but preserves coverage. Each span
    then only needs to be compared with the previous end.
    """

    def build_mask(bounds: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            previous_end = coalesce(get(bounds["ends"], i - 1), lit(0))
            gap_length = start - previous_end
            covered_length = bounds["ends"][i] - greatest(start, previous_end)
            return concat(
                array_repeat(lit(False), gap_length),
                array_repeat(lit(True), covered_length),
            )

        return flatten(transform(bounds["starts"], build_segment))

    return let(
        make_struct(starts=sort_array(spans["start"]), ends=sort_array(spans["end"])),
        build_mask,
    )
