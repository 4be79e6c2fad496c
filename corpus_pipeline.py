"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last returns documents with their input columns preserved. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm import language, quality, queries, secrets, simhash, stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop texts that are null, have no letters or match no labelled language."""
    return language.drop_unidentified(docs, queries.fit_on_training_split(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``. Keeps all rows; null texts stay null."""
    redacted = secrets.redact("text", secrets.fit_scanner(docs).spans("text"))
    return docs.withColumn("text", redacted).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    By default, outputs go to the shared directory and are deleted once no longer needed. If
    ``checkpoint_dir`` is set, they are all retained there and an interrupted run resumes where it stopped.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    if checkpoint_dir:
        return stages.resume_stages(docs, STAGES, sf_dir, checkpoint_dir)
    return stages.run_stages(docs, STAGES, sf_dir)
