"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillroll
from tests import made_up
from tillroll.cli import main
from tillroll.jobs import JOBS


def test_every_job_prints_help(capsys):
    for args in (["--help"], *([job.__name__, "--help"] for job in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(args)
    assert "--prod-schema" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, tidy, tmp_path):
    assert (
        main(
            [
                "top_products",
                "--sources",
                tidy,
                "--top",
                "0",
                "--output",
                f"{tmp_path}/none",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(["top_products", "--sources", tidy, "--output", f"{tmp_path}/ten"], spark)
        == 0
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("none", "ten")
    ] == [0, 3]


def test_follow_command_streams_files_from_inbox(spark, tmp_path):
    made_up.write_parquet_file(
        tmp_path / "raw_orders" / "first.parquet",
        "raw_orders",
        made_up.make_clean_tables()["raw_orders"],
    )
    path_args = ["--inbox", str(tmp_path), "--folder", f"{tmp_path}/job"]
    assert main(["follow", "stream_current_orders", *path_args], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/job/current_orders").count() == 7
