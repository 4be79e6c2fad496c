"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.sources.records import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "row",
    "words",
    "ids",
    "block",
    "document",
    "version",
    "fingerprint",
    "component_id",
    "kept",
    "score",
    "spans",
    "content",
    "language",
    "label",
    "shard",
    "vector",
    "host",
    "path",
    "shape",
    "start",
    "length",
    "part",
    "count",
    "dotted.name",
)


def generate_text(
    seed: int, num_words: int = 80, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "Two  WORDS",
    "It's 12,345.67 -- isn't it?!  \n\n  'Tis.  ",
    "nul\x00inside, no-break\u00a0space, next\u0085line, separators\x1c\u2028\u3000\u180e\u200b\ufeff",
    "ÀÉÎ e\u0301 İıſK ΟΔΟΣ 漢字かな 😀👩\u200d👩\u200d👧 ½ Ⅷ ٣",
    "recent letters: a\U0001e290\U00011f04\U00031350\U0002ebf0\U000105c0b 1\U00011f50",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> !<|endoftext|>!<|startoftext|><|endoftext",
    "a" * 30_000,
    "la " * 20_000,
    generate_text(0, 40_000),
    generate_text(1),
    generate_text(1),
]


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Ids are sequential from 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts keyed by column name."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def index_by_key(df: DataFrame) -> dict:
    """Collect rows as dicts indexed by the first column, which must be unique."""
    records = df.toArrow().to_pylist()
    records_by_key = {record[df.columns[0]]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key
