"""Statistical randomness tests for short tokens, as column expressions.

Each test returns a score that is approximately standard normal if the token's characters were drawn
uniformly and independently from its alphabet. The sum of the four squared scores gives one p-value.
"""

import string
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    cbrt,
    coalesce,
    create_map,
    exp,
    get,
    instr,
    length,
    lit,
    octet_length,
    replace,
    split,
    sqrt,
    transform,
    when,
)

from tillroll.llm.columns import let, make_struct, total

# Common key encodings and their character classes, smallest alphabet first.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.ascii_uppercase, string.ascii_lowercase, string.digits),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "_-"),
}
# A mixed-case key that happens to have no digits is uniform over the rest of its alphabet.
# To distinguish it from identifiers made of words, the most frequent letters get their own class.
_LETTER_CLASSES = (string.ascii_uppercase, "bcfgjkmpqvwxyz", "adehilnorstu")
_DIGITLESS_ENCODINGS = {
    "base62_letters": _LETTER_CLASSES,
    "base64_letters": (*_LETTER_CLASSES, "+/"),
    "base64url_letters": (*_LETTER_CLASSES, "_-"),
}
_ALPHABETS = dict(
    sorted(
        (ENCODINGS | _DIGITLESS_ENCODINGS).items(),
        key=lambda item: len("".join(item[1])),
    )
)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that contains all of the token's characters, or null if none does."""
    matches = (
        when(~token.rlike(f"[^{''.join(classes)}]"), name)
        for name, classes in _ALPHABETS.items()
    )
    return coalesce(*matches)


def randomness_scores(token: Column, encoding: Column) -> Column:
    """Return a struct of ``symbols``, ``classes``, ``runs`` and ``serial`` scores for a token of length 2 or more."""
    class_map = create_map(
        *(
            lit(part)
            for name, classes in _ALPHABETS.items()
            for part in (name, list(classes))
        )
    )

    def score_token(classes: Column) -> Column:
        return let(
            array_join(classes, ""),
            lambda alphabet: _compute_scores(token, classes, alphabet),
        )

    return let(class_map[encoding], score_token)


def p_value(scores: Column) -> Column:
    """Return the p-value under the null hypothesis of a random token (chi-squared, four degrees of freedom)."""

    def compute_tail_probability(z_scores: Column) -> Column:
        half_statistic = (
            reduce(
                add,
                (
                    z_scores[test] ** 2
                    for test in ("symbols", "classes", "runs", "serial")
                ),
            )
            / 2
        )
        return exp(-half_statistic) * (1 + half_statistic)

    return let(scores, compute_tail_probability)


def _compute_scores(token: Column, classes: Column, alphabet: Column) -> Column:
    def apply_tests(values: Column) -> Column:
        return make_struct(
            symbols=_uniformity_score(token, split(alphabet, ""), alphabet),
            classes=_uniformity_score(token, classes, alphabet),
            runs=_runs_test_score(values),
            serial=_serial_correlation(values, length(alphabet)),
        )

    midpoint = (length(alphabet) + 1) / 2
    return let(
        transform(
            split(token, ""), lambda character: instr(alphabet, character) - midpoint
        ),
        apply_tests,
    )


def _uniformity_score(token: Column, bins: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared over alphabet bins, as a z-score via the Wilson-Hilferty transformation."""

    def compute_term(bin_chars: Column) -> Column:
        expected = length(token) / length(alphabet) * length(bin_chars)
        return (_count_occurrences(token, bin_chars) - expected) ** 2 / expected

    dof = F.size(bins) - 1
    variance = 2 / (9 * dof)
    return (cbrt(total(transform(bins, compute_term)) / dof) - 1 + variance) / sqrt(
        variance
    )


def _count_occurrences(token: Column, symbols: Column) -> Column:
    size = octet_length(token)
    return total(
        transform(
            split(symbols, ""),
            lambda symbol: size - octet_length(replace(token, symbol)),
        )
    )


def _runs_test_score(values: Column) -> Column:
    """Score runs in the lower and upper half of the alphabet. Random adjacent pairs switch halves 50% of the time."""
    pair_count = F.size(values) - 1
    sign_changes = F.size(
        F.filter(values, lambda value, i: value * get(values, i - 1) < 0)
    )
    return (2 * sign_changes - pair_count) / sqrt(pair_count)


def _serial_correlation(values: Column, alphabet_size: Column) -> Column:
    """Compute the lag-1 autocorrelation of the centred values, as a z-score."""
    products = transform(
        values, lambda value, i: value * coalesce(get(values, i - 1), lit(0.0))
    )
    return total(products) / ((alphabet_size**2 - 1) / 12) / sqrt(F.size(values) - 1)
