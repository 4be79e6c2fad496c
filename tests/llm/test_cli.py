"""Tests for the CLI that runs the training-data jobs."""

import pytest

from tests.llm.corpus import write_tables, read_table_rows
from tillroll.llm.cli import JOBS, main
from tillroll.sources.records import create_small_df


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__, "--help"])
    assert capsys.readouterr().out.count("usage:") == len(JOBS)


def test_writes_result_to_output_path(spark, small, tmp_path):
    main(
        [
            "formatted_conversations",
            "--tables",
            small,
            "--output",
            f"{tmp_path}/formatted.parquet",
        ],
        spark,
    )
    num_turns = sum(
        row["text"].count("<|im_start|>")
        for row in read_table_rows(str(tmp_path), "formatted")
    )
    assert num_turns == len(read_table_rows(small, "conversations"))


def test_url_verdicts_uses_custom_rules_table(spark, tmp_path):
    # The URLs are fictitious.
    pages_df = create_small_df(
        spark,
        [(1, "http://a.example/x"), (2, "http://b.example/x")],
        "page_id long, url string",
    )
    rules_df = create_small_df(
        spark, [("block", "b.example", "")], "verdict string, host string, path string"
    )
    folder = write_tables(tmp_path, pages=pages_df, rules=rules_df)
    options = [
        "--tables",
        folder,
        "--rules",
        f"{folder}/rules.parquet",
        "--output",
        f"{folder}/judged.parquet",
    ]
    main(["url_verdicts", *options], spark)
    assert {
        row["page_id"]: row["verdict"] for row in read_table_rows(folder, "judged")
    } == {1: "allow", 2: "block"}
