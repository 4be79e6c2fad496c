"""Tests for secret scanning. All keys and passwords are fake, and most come from a seeded generator."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    write_tables,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries, secrets
from tillroll.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    p_value,
    randomness_scores,
)
from tillroll.sources.records import create_small_df

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def generate_key(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, regex, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def verify_and_get_extra_spans(spark, data_dir: str) -> list[str]:
    """Check the job's pattern spans against the reference regexes and return its random-token spans."""
    results_by_id = index_by_key(queries.secret_spans(spark, data_dir))
    extra_spans = []
    for document in read_table_rows(data_dir, "documents"):
        row, expected = results_by_id[document["doc_id"]], find_reference_spans(
            document["text"] or ""
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in REFERENCE_PATTERNS
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected
        extra_spans += re.findall(r"random:\d+:\d+", row["spans"])
    return extra_spans


def test_stored_documents_match_brute_force_with_few_false_positives(spark, medium):
    assert len(verify_and_get_extra_spans(spark, medium)) <= 10


def test_edge_case_and_secret_dense_texts_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    secret_dense_text = "é ".join(
        f"token={generate_key(n, 24, '0123456789abcdef')}" for n in range(3_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        secret_dense_text,
        "secret=token: abcdefgh",
        "passwd=AKIA" + "A" * 16,
        generate_key(0, 100_000),
    ]
    assert verify_and_get_extra_spans(
        spark,
        write_tables(
            tmp_path,
            documents=with_conflicting_columns(create_documents_df(spark, texts)),
        ),
    )


def test_reports_full_assignment_but_length_checks_and_redacts_only_value(
    spark, tmp_path
):
    # Fake credentials.
    docs_df = create_documents_df(
        spark, ["😀 Password = 'hunter22'", "password=short", "token:AKIA" + "A" * 16]
    )
    spans_df = queries.secret_spans(spark, write_tables(tmp_path, documents=docs_df))
    assert dict(rows_of(spans_df.select("doc_id", "spans"))) == {
        0: "assign:2:22",
        1: "",
        2: "assign:0:26,access:6:26",
    }
    redacted_df = docs_df.select(
        "doc_id", secrets.redact("text", secrets.SecretScanner().spans("text"), "#")
    )
    assert [text for _, text in rows_of(redacted_df)] == [
        "😀 Password = '#'",
        "password=short",
        "token:#",
    ]


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    keys = [
        f"7{generate_key(n, 24 + n % 40, ''.join(ENCODINGS[encoding]))}"
        for encoding in list(ENCODINGS)[1:]
        for n in range(40)
    ]
    non_random_tokens = [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "a1" * 16,
        "X" * 30 + "1",
        "my_very_long_variable_name_version_2",
        "org/downloads/release/archive/2024/notes",
        "AbstractSingletonProxyFactoryBeanConfiguration2",
    ]
    scanned_rows = rows_of(
        secrets.scan_secrets(
            create_documents_df(
                spark, [f"é {token}." for token in [*non_random_tokens, *keys]]
            )
        )
    )
    full_token_spans = [
        [{"kind": "random", "start": 2, "end": 2 + len(token)}]
        for token in [*non_random_tokens, *keys]
    ]
    detected = [spans == full_token_spans[doc_id] for doc_id, spans in scanned_rows]
    assert not any(detected[: len(non_random_tokens)]) and sum(detected) >= 0.98 * len(
        keys
    )


def test_detects_and_redacts_full_keys_in_strings_matching_no_encoding(spark):
    # Fake URLs and keys.
    cases = [
        ("😀 https://host.example/my-team/", generate_key(1), ""),
        (
            "https://host.example/",
            f"{generate_key(2, 12)}-{generate_key(3, 12)}_{generate_key(4, 12)}",
            "/edit",
        ),
        (
            "backup_",
            f"{generate_key(5, 12)}/{generate_key(6, 12)}+{generate_key(7, 12)}",
            "-old",
        ),
        (
            "org/downloads/release/archive/notes/" * 3,
            generate_key(8),
            "-a-very-long-title-of-a-page" * 3,
        ),
    ]
    benign_url = "https://host.example/downloads/release/archive/2024/my-very-long-variable-name-version-2"
    docs_df = create_documents_df(spark, [*map("".join, cases), benign_url])
    spans_col = secrets.fit_scanner(docs_df).spans("text")
    *secret_rows, benign_row = rows_of(
        docs_df.select("doc_id", spans_col, secrets.redact("text", spans_col, "#"))
    )
    for (prefix, token, _), (_, detected_spans, redacted_text) in zip(
        cases, secret_rows, strict=True
    ):
        assert {
            "kind": "random",
            "start": len(prefix),
            "end": len(prefix + token),
        } in detected_spans
        assert token[:6] not in redacted_text and token[-6:] not in redacted_text
        assert len(detected_spans) == len(
            {(span["start"], span["end"]) for span in detected_spans}
        )
    assert benign_row == (len(cases), [], benign_url)


def test_detects_keys_without_digits_and_ignores_ordinary_names(spark):
    # Fake keys.
    keys = [
        generate_key(n, 20, string.ascii_letters + extra_chars)
        for extra_chars in ("", "+/", "_-")
        for n in range(300)
    ]
    names = [
        "AbstractSingletonProxyFactoryBean",
        "Natural_language_processing",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    detected = [
        bool(spans)
        for _, spans in rows_of(
            secrets.scan_secrets(create_documents_df(spark, [*names, *keys]))
        )
    ]
    assert not any(detected[: len(names)]) and sum(detected) >= 0.98 * len(keys)


def test_scores_are_standard_normal_for_random_tokens_and_detect_each_bias(spark):
    hex_digits = "0123456789abcdef"
    biased_tokens = {
        "symbols": generate_key(0, 64, "05af"),
        "classes": generate_key(0, 64, "abcdef"),
        "runs": "081a2b3c4d5e6f79" * 4,
        "serial": hex_digits * 4,
    }
    tokens_df = create_documents_df(
        spark,
        [
            *biased_tokens.values(),
            *(generate_key(n, 64, hex_digits) for n in range(1_000)),
        ],
    )
    scores_col = randomness_scores(col("text"), infer_encoding(col("text")))
    rows = rows_of(tokens_df.select("doc_id", scores_col, p_value(scores_col)))
    assert all(
        abs(rows[doc_id][1][score_name]) > 4
        for doc_id, score_name in enumerate(biased_tokens)
    )
    random_token_scores = np.array(
        [list(scores.values()) for _, scores, _ in rows[len(biased_tokens) :]]
    )
    assert random_token_scores.mean(axis=0) == pytest.approx(
        0, abs=0.15
    ) and random_token_scores.std(axis=0) == pytest.approx(1, abs=0.15)
    assert np.mean([p < 0.05 for *_, p in rows[len(biased_tokens) :]]) == pytest.approx(
        0.05, abs=0.03
    )


def test_thresholds_match_benjamini_hochberg_per_length_bucket(spark):
    tokens = [
        f"1a{generate_key(n, length, '0123456789abcdef'[: 16 - n % 8])}"
        for length in (24, 70)
        for n in range(160)
    ]
    docs_df = create_documents_df(spark, tokens)
    p_value_rows = rows_of(
        docs_df.select("doc_id", p_value(randomness_scores(col("text"), lit("hex"))))
    )
    levels = np.floor(-20 * np.log10([max(p, 1e-30) for _, p in p_value_rows])).reshape(
        2, 160
    )
    expected = [
        min(
            level
            for rank, level in enumerate(sorted(bucket_levels)[::-1], start=1)
            if 10 ** (-level / 20) <= 0.01 * rank / 160
        )
        for bucket_levels in levels
    ]
    assert secrets.fit_scanner(docs_df).dismissal_levels == dict(
        zip(["hex:4", "hex:6"], expected, strict=True)
    )


def test_redaction_merges_overlapping_nested_and_adjacent_spans(spark):
    span_cases = [[(1, 9), (2, 3), (5, 6)], [(0, 2), (2, 4), (3, 5), (9, 10)], []]
    rows = [(n, "😀123456789", spans) for n, spans in enumerate(span_cases)] + [
        (3, None, [])
    ]
    texts_df = create_small_df(
        spark, rows, "n int, text string, spans array<struct<start: int, end: int>>"
    )
    redacted_df = texts_df.select("n", secrets.redact("text", col("spans"), "#"))
    assert [text for _, text in rows_of(redacted_df)] == [
        "😀#9",
        "#5678#",
        "😀123456789",
        None,
    ]


def test_scan_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    spans_df = secrets.scan_secrets(
        create_documents_df(spark, ["token=abcdef"] * 3, [1, 1, None])
    )
    assert rows_of(spans_df.select("doc_id", "spans.start")) == [
        (None, [6]),
        (1, [6]),
        (1, [6]),
    ]
    assert rows_of(secrets.scan_secrets(create_documents_df(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, small):
    plan = get_physical_plan(queries.secret_spans(spark, small))
    assert "Python" not in plan and "Exchange" not in plan
