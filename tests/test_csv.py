"""Tests for CSV extracts and deliveries. All file contents, valid or malformed, are synthetic."""

import csv
import random
import re

import pytest

from tests import made_up
from tests.compare import sort_rows, get_physical_plan, rows_of
from tillroll.model import BRANDS, CUSTOMERS, RETURNS
from tillroll.plans.loading import load_landed_files
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.feeds import Feeds
from tillroll.sources.records import create_small_df
from tillroll.sources.warehouse import Warehouse

HEADER = "brand_id,brand_code,brand_name\n"


def read_brands(spark, folder, *file_contents):
    for file_index, text in enumerate(file_contents):
        (folder / f"{file_index}.csv").write_bytes(text.encode())
    return read_csv(spark, BRANDS, str(folder)).drop("loaded_at")


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "é",
        "😀",
        "\0",
        "null",
        "NA",
        "\\N",
        "none",
    ]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    rows = [
        *((n, generate_text(), generate_text()) for n in range(2000)),
        (None, None, None),
        (-(2**63), "x" * 100_000, None),
    ]
    brands_df = create_small_df(
        spark, rows, "brand_id bigint, brand_code string, brand_name string"
    )
    write_csv(brands_df, BRANDS, f"{tmp_path}/out")
    assert rows_of(
        read_csv(spark, BRANDS, f"{tmp_path}/out").drop("loaded_at")
    ) == sort_rows(rows)


def test_parses_plain_and_quoted_records_without_interpreted_lambdas(spark, tmp_path):
    brands_df = read_brands(
        spark, tmp_path, HEADER + '1,A,a\n"2","","b ""x"""\n3,""",""",c\n"4",",",\n'
    )
    assert sorted(brands_df.collect()) == [
        (1, "A", "a"),
        (2, None, 'b "x"'),
        (3, '","', "c"),
        (4, ",", None),
    ]
    assert "lambdafunction" not in get_physical_plan(brands_df)


@pytest.mark.parametrize("source", [CUSTOMERS, RETURNS], ids=lambda source: source.name)
def test_wide_source_parser_stays_under_jit_method_size_limit(spark, tmp_path, source):
    (tmp_path / "rows.csv").write_text(
        f"{','.join(source.columns)}\n{','.join('1' for _ in source.columns)}\n"
    )
    df = read_csv(spark, source, str(tmp_path))
    assert len(df.collect()) == 1
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


def test_columns_are_resolved_by_name(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}brand_name,sent_by,brand_id,brand_code\r\nNorth,till,007,\r\n"
    assert rows_of(read_brands(spark, tmp_path, text)) == [(7, None, "North")]


@pytest.mark.parametrize(
    "header", ["brand_id,brand_code", "brand_id,brand_code,brand_name,brand_name"]
)
def test_rejects_header_with_missing_or_duplicate_column(spark, tmp_path, header):
    with pytest.raises(ValueError, match="brand_name"):
        read_brands(spark, tmp_path, f"{header}\n")


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ([HEADER + "1,NOR\n"], "line 2 has a ragged record"),
        ([HEADER + "1,NOR,North,extra\n"], "line 2 has a ragged record"),
        ([HEADER + "one,NOR,North\n"], "line 2 has an id that is no number"),
        (
            [HEADER + "1,NOR,North\n", "brand_id,brand_name,brand_code\n2,South,SOU\n"],
            "line 1 has another header",
        ),
        ([HEADER + '1,NOR,"North"ern\n'], "line 2 has a misplaced quote"),
        (
            [HEADER + '1,NOR,North\n2,SOU,"South\n'],
            "line 3 has a stray or unclosed quote",
        ),
        (
            [HEADER + '1,NOR,5" nail\n2,SOU,6" nail\n'],
            "line 2 has a stray or unclosed quote",
        ),
    ],
)
def test_malformed_extract_fails_entire_read(spark, tmp_path, files, complaint):
    with pytest.raises(Exception, match=complaint):
        read_brands(spark, tmp_path, *files).count()


def test_file_with_multiline_records_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_500,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    rng = random.Random(6)
    names = [
        "".join(rng.choices(["\n", "\r\n", '"', "x", "7,a,b"], k=rng.randint(1, 6)))
        for _ in range(1_000)
    ]
    rows = [
        (n, "CODE", name)
        for n, name in enumerate([*names, "looks,like,records\n" * 400])
    ]
    with (tmp_path / "brands.csv").open("w", newline="") as file:
        csv.writer(file).writerows([BRANDS.columns, *rows])
    loaded_df = (
        Feeds(spark, tmp_path)
        .raw(BRANDS)
        .selectExpr(*BRANDS.columns, "spark_partition_id()")
    )
    actual = rows_of(loaded_df)
    assert [row[:3] for row in actual] == rows and len(
        {partition_id for *_, partition_id in actual}
    ) > 10


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}\r" for line_no in range(1, 202)
    ]
    (tmp_path / "deliveries").mkdir()
    for name in ("order_items_2026-01-08.csv", "orders.csv"):
        (tmp_path / "deliveries" / name).write_bytes("\n".join(lines).encode())
    landed_df = (
        Feeds(spark, tmp_path)
        .landed_lines()
        .select("source_name", "line_no", "line_text")
    )
    numbered_lines = list(enumerate(lines, start=1))
    assert rows_of(landed_df) == [
        (name, *line) for name in ("order_items", "orders") for line in numbered_lines
    ]


def test_landed_file_load_rejects_bad_lines_and_is_idempotent(spark, tmp_path, schema):
    landed_lines = [
        *made_up.make_landed_lines(
            "a.csv",
            "brands",
            "brand_name,brand_id,brand_code",
            '"A, ""B""", 007 ,',
            "C,1e3,c",
            "D,4",
        ),
        *made_up.make_landed_lines("b.csv", "suppliers", "supplier_id", "1"),
    ]
    folder = made_up.write(tmp_path, {"landed_lines": landed_lines})
    for _ in range(2):
        load_landed_files(spark, folder, schema)

    warehouse = Warehouse(spark, schema)
    assert rows_of(warehouse["raw_brands"]) == [(7, None, 'A, "B"', made_up.NEW_YEAR)]
    assert rows_of(
        warehouse["rejected_lines"].select(
            "file_name", "line_no", "reason", "line_text"
        )
    ) == [
        ("a.csv", 3, "bad_id", "C,1e3,c"),
        ("a.csv", 4, "malformed", "D,4"),
        ("b.csv", 2, "bad_header", "1"),
    ]


def test_landed_file_load_does_not_overwrite_non_landing_schema(spark, tidy, schema):
    Feeds(spark, tidy).load_into(Warehouse.open(spark, schema), BRANDS)
    with pytest.raises(ValueError, match="not a landing schema"):
        load_landed_files(spark, tidy, schema)
    assert Warehouse(spark, schema)["raw_brands"].count() == 2
