"""Quality rules as a short-circuit cascade, using built-in Spark functions and no shuffle.

A document is dropped by the first rule that rejects it and later rules are skipped, so the rules
with the highest rejection rate per unit cost should run first. Both are measured on a sample. Rule
order affects runtime and which rule is reported, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.columns import expand_struct, let, or_empty, make_struct, total
from tillroll.sources.folders import pinned

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8
# Timings below this fraction of a baseline scan of the sample are noise.
_MIN_COST = 0.1

Measures = Mapping[str, Column]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts exit early because all their n-gram hashes differ."""
    ngram_count = size(words) - (_WINDOW_WORDS - 1)
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        return total(
            transform(
                dup_starts,
                lambda start, i: least(
                    start - get(dup_starts, i - 1), lit(_WINDOW_WORDS)
                ),
            )
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: make_struct(
            window=concat_ws(" ", *get_ngram(start)), start=start
        ),
    )
    all_distinct = (ngram_count < 2) | (size(array_distinct(hashes)) == ngram_count)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


# Measures available to rules, each computed from a document's text and words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit(_SYMBOL_PATTERN)),
    "n_lines": lambda text, words: regexp_count(text, lit(rf"{_WORD_PATTERN}[^\n]*")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, words: size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ),
}


@dataclass(frozen=True)
class Rule:
    """A named predicate over a document's measures. A null result does not reject the document."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("symbol_heavy", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 40 * m["n_words"]),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its runtime in ``seconds`` on the sample and its rejection rate on the documents that reach it."""

    rule: Rule
    seconds: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order, and the measures that are ``reported`` for every document."""

    steps: Sequence[CascadeStep]
    reported: Sequence[str] = ()

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the reported measures, ``rejected_by`` (null if all rules pass) and ``kept``."""

        def apply_rules(document: Column) -> Column:
            measures = _get_measures(document, self.reported)
            rejections = [
                when(step.rule.rejects(measures), step.rule.name) for step in self.steps
            ]
            report = {name: measures[name] for name in self.reported}
            first_rejection = coalesce(*rejections, lit(None).cast("string"))
            return let(
                first_rejection,
                lambda name: make_struct(
                    **report, rejected_by=name, kept=name.isNull()
                ),
            )

        return let(_prepare_document(text, self.reported), apply_rules)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = 2_000,
) -> Cascade:
    """Profile every rule on about ``sample_rows`` documents, and order the rules by rejection rate per unit cost.

    The ``reported`` measures are always computed, so rules that use them add little cost.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sampled_texts = documents.select(text_column).sample(fraction, seed=0)
    with pinned(
        documents.sparkSession,
        sampled_texts.select(
            _prepare_document(text_column, reported).alias("document")
        ),
    ) as sample:
        measures = _get_measures(col("document"), reported)
        predicates = [coalesce(rule.rejects(measures), lit(False)) for rule in rules]
        outcomes = (
            sample.groupBy(array(*predicates).alias("rejected")).count().collect()
        )
        baseline = min(
            _benchmark_rule(sample, size("document.words") < 0) for _ in range(2)
        )
        costs = [
            max(_benchmark_rule(sample, predicate) - baseline, _MIN_COST * baseline)
            for predicate in predicates
        ]
    return Cascade(order_rules(rules, costs, outcomes), reported)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Greedily order the rules by rejection rate per unit cost on the remaining documents.

    ``outcomes`` holds the document count for each combination of rule results. Using only the
    remaining documents avoids crediting a rule with those an earlier rule already rejected.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        remaining_count = sum(count for _, count in outcomes)
        rates = {
            i: sum(count for rejected, count in outcomes if rejected[i])
            / max(remaining_count, 1)
            for i in pending
        }
        best = max(pending, key=lambda i: (rates[i] / costs[i], -costs[i]))
        steps.append(CascadeStep(rules[best], costs[best], rates[best]))
        pending.remove(best)
        outcomes = [
            (rejected, count) for rejected, count in outcomes if not rejected[best]
        ]
    return steps


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    reported: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with its ``reported`` measures, ``rejected_by`` and ``kept``.

    Null text is treated as empty: all its measures are 0, and it is too short. Long texts are not truncated.
    Rows are evaluated independently, regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    cascade = plan_cascade(documents, rules, reported, text_column)
    return documents.select(id_column, expand_struct(cascade.verdict(text_column)))


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return documents.where(
        plan_cascade(documents, rules, (), text_column).verdict(text_column)["kept"]
    )


def _prepare_document(text: Column | str, reported: Sequence[str]) -> Column:
    """Build the struct computed for every document: its text, words and reported measures."""
    text = or_empty(text)

    def build_struct(words: Column) -> Column:
        return make_struct(
            text=text,
            words=words,
            **{name: MEASURES[name](text, words) for name in reported},
        )

    return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_struct)


def _get_measures(document: Column, reported: Sequence[str]) -> Measures:
    """Return the measures of a prepared document. Unreported measures are evaluated only when a rule needs them."""
    return {
        name: (
            document[name]
            if name in reported
            else measure(document["text"], document["words"])
        ).cast("long")
        for name, measure in MEASURES.items()
    }


def _benchmark_rule(sample: DataFrame, predicate: Column) -> float:
    writer = (
        sample.select(predicate.alias("rejected"))
        .write.format("noop")
        .mode("overwrite")
    )
    start = time.perf_counter()
    writer.save()
    return time.perf_counter() - start
