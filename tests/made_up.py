"""Input tables for the tests. All names, addresses and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.model import (
    ALLOWED_VALUES,
    LANDED_LINES,
    SHELF_LOG,
    SHELF_SALES,
    SOURCES,
    VALUE_TYPES,
    Source,
    is_id,
)

Tables = Mapping[str, Sequence[tuple]]

NEW_YEAR = datetime(2024, 1, 1)

_SCHEMAS = {
    source.raw_name: pa.schema(
        {
            **{name: "int64" if is_id(name) else "string" for name in source.columns},
            "loaded_at": "timestamp[us]",
        }
    )
    for source in (*SOURCES, SHELF_LOG, SHELF_SALES)
}
_SCHEMAS[LANDED_LINES] = pa.schema(
    {
        "file_name": "string",
        "line_no": "int64",
        "source_name": "string",
        "line_text": "string",
        "loaded_at": "timestamp[us]",
    }
)

CLEAN_CSV = {
    "brands": ["1,NOR,North", "2,SOU,South"],
    "stores": [
        "10,North Mall,1,physical,Alpha,AA,CA,2020-01-01",
        "11,North Web,1,online,Alpha,AA,CA,2020-01-01",
        "20,South Mall,2,physical,Beta,BB,CA,2021-01-01",
        "21,South Web,2,online,Beta,BB,CA,2021-01-01",
    ],
    "products": [
        "100,1,N-1,Shirt,Tops,10.00,4.00",
        "101,1,N-2,Scarf,Accessories,1.00,0.50",
        "102,1,N-3,Coat,Outerwear,80.00,30.00",
        "200,2,S-1,Skirt,Bottoms,20.00,8.00",
        "201,2,S-2,Gown,Dresses,50.00,20.00",
    ],
    "customers": [
        "1,1,Ash,One,one@example.com,Alpha,AA,none,2022-01-01",
        "2,2,Bo,Two,two@example.com,Beta,BB,gold,2022-02-01",
    ],
    "orders": [
        "1,1,10,store,2024-05-01,completed",
        "2,1,10,store,2024-05-01,returned",
        "3,1,11,ecommerce,2024-05-01,completed",
        "4,1,11,mobile,2024-05-02,completed",
        "5,2,20,store,2024-05-01,completed",
        "6,2,21,ecommerce,2024-05-02,cancelled",
        "7,2,20,store,2024-05-03,completed",
    ],
    "order_items": [
        "1,1,100,2,10.00,0.00",
        "2,1,101,1,1.00,1.00",
        "3,2,100,1,9.00,0.50",
        "4,3,101,1,1.00,0.00",
        "5,4,101,1,1.01,0.00",
        "6,5,200,800,20.00,100.00",
        "7,6,201,1,50.00,0.00",
    ],
    "returns": [
        "1,2,3,100,2024-05-04,1,8.50,size",
        "2,5,6,200,2024-05-05,50,900.00,defect",
        "3,5,6,200,2024-05-06,7,130.00,other",
        "4,6,7,201,2024-05-07,1,50.00,changed_mind",
    ],
    "inventory": [
        "1,10,100,5,2,2024-05-31",
        "2,10,101,3,3,2024-05-31",
        "3,10,200,4,0,2024-05-31",
        "4,10,100,6,1,2024-06-30",
    ],
}

_EDGE_CASE_VALUES = {
    "whole": [
        "0",
        "-1",
        "+2",
        " 3 ",
        "007",
        "",
        " ",
        "two",
        "2.0",
        "1e2",
        "1\n",
        "\t1",
        "٣",
        "1" * 19,
        "9" * 12,
    ],
    "money": "0|-4.50|+3| 2.50 |1.005|-1.005||.5|5.|1e2|19,90|99999999.994|99999999.995".split(
        "|"
    ),
    "date": " 2025-03-09 |1970-01-01|2024-02-29|2025-02-29|0000-01-01|2025-1-5|2025||2025-01-05T00".split(
        "|"
    ),
}
_TEXT_VALUES = (
    'Ana| ana |ANA|Zoë|Zoë|Li|O"Hara, Jr.|back\\slash|two\nlines||  |n/a'.split("|")
)
_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 12, 1),
    datetime(2025, 12, 16),
]
_ID_COUNTS = {
    "brand_id": 5,
    "store_id": 14,
    "product_id": 40,
    "customer_id": 150,
    "order_id": 700,
    "order_item_id": 3000,
    "return_id": 500,
    "inventory_id": 1500,
}


def write(folder: Path, tables: Tables) -> str:
    """Write all tables as Parquet files. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = _SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def parse(source: Source, *lines: str, at: datetime = NEW_YEAR) -> list[tuple]:
    """Parse unquoted CSV lines into raw rows. Empty fields become null."""

    def parse_field(column: str, text: str) -> object:
        return (int(text) if is_id(column) else text) if text else None

    return [(*map(parse_field, source.columns, line.split(",")), at) for line in lines]


def make_landed_lines(
    file_name: str, source_name: str, *lines: str, at: datetime = NEW_YEAR
) -> list[tuple]:
    """Build the ``landed_lines`` rows for one file."""
    return [
        (file_name, line_no, source_name, line, at)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_clean_tables(**extra_lines: Sequence[str]) -> dict[str, list[tuple]]:
    """Build the clean raw tables, appending any extra CSV lines passed by source name."""
    return {
        s.raw_name: parse(s, *CLEAN_CSV[s.name], *extra_lines.get(s.name, ()))
        for s in SOURCES
    }


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables from low-cardinality values, so that ties, duplicates and collisions are common."""
    rng = random.Random(seed)
    tables = {source.raw_name: _generate_messy_rows(rng, source) for source in SOURCES}
    tables["raw_returns"] = [
        _align_return_with_order_line(rng, row, tables["raw_order_items"])
        for row in tables["raw_returns"]
    ]
    files = [
        _generate_messy_file(rng, source, file_index)
        for source in SOURCES
        for file_index in range(5)
    ]
    return {**tables, LANDED_LINES: [line for lines in files for line in lines]}


def _generate_messy_rows(rng: random.Random, source: Source) -> list[tuple]:
    id_count = _ID_COUNTS[source.id]
    rows = [
        (row_id, *_generate_messy_row(rng, source)[1:]) for row_id in range(id_count)
    ]
    for _ in range(id_count // 5):
        existing_row, new_row = rng.choice(rows), _generate_messy_row(rng, source)
        rows.append(
            tuple(
                new if rng.random() < 0.2 else old
                for old, new in zip(existing_row, new_row, strict=True)
            )
        )
    if id_count > 100:
        rows += [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _generate_messy_row(rng: random.Random, source: Source) -> tuple:
    return (
        *(_generate_messy_value(rng, column) for column in source.columns),
        _generate_arrival_time(rng),
    )


def _align_return_with_order_line(
    rng: random.Random, return_row: tuple, order_lines: Sequence[tuple]
) -> tuple:
    """Copy a random order line's order, line and product IDs into the return, with 60% probability."""
    line_id, order_id, product_id, *_ = rng.choice(order_lines)
    return (
        (return_row[0], order_id, line_id, product_id, *return_row[4:])
        if rng.random() < 0.6
        else return_row
    )


def _generate_arrival_time(rng: random.Random) -> datetime:
    """Generate a timestamp near a DST transition or load cutoff, often exactly one day from another arrival."""
    boundary = rng.choice(_BOUNDARY_TIMESTAMPS)
    return boundary + timedelta(
        hours=rng.choice([-24, 0, 0.25, 12, 24, 48]), microseconds=rng.choice([0, 0, 1])
    )


def _generate_messy_value(rng: random.Random, column: str) -> object:
    if rng.random() < 0.03:
        return None
    is_edge_case = rng.random() < 0.07
    if is_id(column):
        return int((_ID_COUNTS[column] + 1) * rng.random() ** 2)
    if column in ALLOWED_VALUES:
        value = rng.choice(ALLOWED_VALUES[column])
        return rng.choice([value.upper(), f"{value} ", ""]) if is_edge_case else value
    if column not in VALUE_TYPES:
        use_sample_text = rng.random() < 0.6 and column != "sku"
        return (
            rng.choice(_TEXT_VALUES)
            if use_sample_text
            else f"{column} {rng.randrange(90)}"
        )
    if is_edge_case:
        return rng.choice(_EDGE_CASE_VALUES[VALUE_TYPES[column]])
    if VALUE_TYPES[column] == "date":
        start = (
            date(2023, 11, 1)
            if column == "opened_date"
            else rng.choice([date(2024, 6, 1), date(2025, 5, 31)])
        )
        return str(start + timedelta(rng.randrange(75)))
    if VALUE_TYPES[column] == "whole":
        return str(rng.randrange(3) + (column != "quantity_reserved"))
    return f"{rng.randrange(300 if column == 'discount_amount' else 5000) / 100:.2f}"


def _generate_messy_file(
    rng: random.Random, source: Source, file_index: int
) -> list[tuple]:
    """Generate the landed lines of one CSV file. File 3 has a duplicate column, and file 4 has no header."""
    header = rng.sample(
        [*source.columns, source.id if file_index == 3 else "sent_by"],
        len(source.columns) + 1,
    )
    records = [
        [
            str(_generate_messy_value(rng, column) or "").replace("\n", " ")
            for column in header
        ]
        for _ in range(40)
    ]
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if file_index == 1 else csv.QUOTE_MINIMAL
    csv.writer(
        buffer, quoting=quoting, lineterminator="\r\n" if file_index == 2 else "\n"
    ).writerows([header, *records])
    header_line, *lines = buffer.getvalue().split("\n")
    bad_lines = [
        f'"{lines[0]}',
        f"{lines[1]},",
        f'x"y{lines[2]}',
        lines[3].replace("1", "1e"),
        "\r",
        header_line,
        lines[4],
    ]
    bom = "\N{BYTE ORDER MARK}" if file_index == 2 else ""
    loaded_at = rng.choice([datetime(2025, 12, 1), datetime(2025, 12, 16)])
    landed_lines = make_landed_lines(
        f"{source.name}_{file_index}.csv",
        source.name,
        bom + header_line,
        *lines,
        *bad_lines,
        at=loaded_at,
    )
    return landed_lines[1:] if file_index == 4 else landed_lines
