"""Tests for license scanning. The notices here are synthetic test data and do not grant any license."""

import math
import random

import pytest

from tests.compare import assert_matches_sql, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    write_tables,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.license_notices import NOTICES, Notice
from tillroll.llm.licenses import compute_idf, scan_licenses

PERMISSION_GRANT_TEXT = next(
    notice.wording
    for notice in NOTICES
    if notice.wording.startswith("Permission is hereby")
)


def test_phrases_in_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC ",
        "by-",
        "By\n",
        "all_rights ",
        "reserved",
        "General  Public\x00",
        "LICENSE.",
        "é",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by " * 5_000,
        *("".join(rng.choices(fragments, k=15)) for _ in range(300)),
    ]
    folder = write_tables(
        tmp_path, documents=with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert_matches_sql(
        queries.license_labels(spark, folder).drop("labels", "score"),
        folder,
        "license_phrases",
    )


def test_job_matches_reference_sql_and_extends_base_labels(spark, medium):
    labels_df = queries.license_labels(spark, medium)
    assert_matches_sql(labels_df.drop("labels", "score"), medium, "license_phrases")
    rows = index_by_key(labels_df).values()
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])
        for row in rows
    )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row["labels"] for row in rows
    }


def test_detects_every_notice_at_end_of_long_text(spark):
    results = index_by_key(
        scan_licenses(
            create_documents_df(
                spark,
                [f"{generate_text(1, 3_000)} {notice.wording}" for notice in NOTICES],
            )
        )
    )
    for index, notice in enumerate(NOTICES):
        assert {
            "start": 3_000,
            "notice": index,
            "label": notice.label,
            "score": 1.0,
        } in results[index]["matches"]


def test_fuzzy_match_requires_key_phrases_and_word_alignment(spark):
    reworded = PERMISSION_GRANT_TEXT.replace("any person", "anyone").replace(
        "files", "pages"
    )
    without_key_phrase = PERMISSION_GRANT_TEXT.replace("free of charge", "for a charge")
    key_phrases_only = f"Permission is hereby granted, free of charge, {generate_text(2, 20)} without restriction"
    with_long_gap = PERMISSION_GRANT_TEXT.replace(
        "charge,", f"charge, {generate_text(3, 30)}"
    )
    results = rows_of(
        scan_licenses(
            create_documents_df(
                spark, [reworded, without_key_phrase, key_phrases_only, with_long_gap]
            )
        )
    )
    assert [[match["label"] for match in matches] for *_, matches in results] == [
        ["mit"],
        [],
        [],
        [],
    ]
    assert 0.7 < results[0][2][0]["score"] < 1


def test_idf_counts_each_word_once_per_document(spark):
    content_df = create_documents_df(
        spark, ["The the rare", "THE", "the", ""]
    ).selectExpr("binary(text) AS content")
    expected = {
        b"the": 1 + math.log(5 / 4),
        b"rare": 1 + math.log(5 / 2),
        b"unseen": 1 + math.log(5),
    }
    assert compute_idf(content_df, set(expected)) == pytest.approx(expected)


def test_rows_with_null_or_duplicate_ids_are_not_merged(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, ["cc by", "cc by", None], [1, 1, None])
    )
    assert rows_of(scanned_df.select("doc_id", "matches.label")) == [
        (None, []),
        (1, ["cc-by"]),
        (1, ["cc-by"]),
    ]


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_documents_df(spark, ["x"]),
            [Notice("own", "use it freely", ("sell it",))],
        )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(scan_licenses(create_documents_df(spark, []))) == []
