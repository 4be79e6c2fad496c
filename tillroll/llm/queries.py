"""Jobs that run each operator with its production settings on a folder of Parquet tables.

Most jobs return compact summaries, such as counts and digests. Call the operators directly
for the full ids, texts and spans.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

from tillroll.llm import (
    bpe,
    chat,
    language,
    licenses,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    urls,
)
from tillroll.llm.columns import expand_struct, let, make_struct
from tillroll.llm.license_notices import FAMILY_PHRASES, NOTICES
from tillroll.llm.url_rules import ALLOW, BLOCK, Rules, UrlRule
from tillroll.llm.vocabulary import ByteVocabulary, read_tokenizer
from tillroll.operators.frames import aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import exists

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
_REPORTED_QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = ByteVocabulary.parse(
        read_tokenizer("byte_bpe_50k.json", tokenizer_folder)
    )
    decoded = bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated = quality.evaluate_quality(
        read_table(spark, folder, "documents"), reported=_REPORTED_QUALITY_MEASURES
    )
    base_failed = quality.TOO_SHORT.rejects(
        evaluated
    ) | quality.REPEATED_PASSAGES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *_REPORTED_QUALITY_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), neighbours.SearchConfig(k=20)
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as ChatML, with its assistant spans. Very long conversations are split into parts."""
    return chat.format_conversations(
        read_table(spark, folder, "conversations"), chat.build_chatml_template()
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels, best score, and first and last licence-family match positions."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"), NOTICES)
    family_matches = F.filter(
        "matches",
        lambda match: match["notice"].isin(*map(NOTICES.index, FAMILY_PHRASES)),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its probability. The 20% marked ``held_out`` is excluded from training."""
    documents = read_table(spark, folder, "documents")
    predictions = language.identify_languages(
        documents, fit_on_training_split(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession, folder: str, rules: Rules = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to its path template.

    If no rule matches and the last number in a page's path is the id of a labelled document, the
    page inherits that document's label: bad if it is toxic or low quality. The labels table is optional.
    """
    if not exists(spark, f"{folder}/labels.parquet"):
        return urls.filter_urls(read_table(spark, folder, "pages"), rules)
    _, path = urls.split_url("url")
    last_number = try_element_at(
        regexp_extract_all(path, lit("[0-9]+"), 0), lit(-1)
    ).try_cast("long")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", last_number.alias("doc_id")
    )
    labels = aggregate_by(
        read_table(spark, folder, "labels"),
        ["doc_id"],
        is_bad="any(quality = 0 OR toxic = 1)",
    )
    return urls.filter_urls(
        lookup_join(pages, labels, "doc_id", "left"), rules, "is_bad"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches.

    A pattern's span covers its whole match, so an assignment's span includes the assigned name.
    """
    patterns = [replace(pattern, whole_match=True) for pattern in secrets.PATTERNS]
    kinds = [pattern.kind for pattern in patterns]

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def summarize_spans(spans: Column) -> Column:
        def filter_by_kind(*selected_kinds: str) -> Column:
            return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

        counts = {
            f"n_{kind}": size(filter_by_kind(kind)).cast("long") for kind in kinds
        }
        return make_struct(
            **counts,
            base_sha256=sha2(format_spans(filter_by_kind(*kinds)), 256),
            spans=format_spans(spans),
        )

    documents = read_table(spark, folder, "documents")
    scanned = secrets.scan_secrets(documents, secrets.fit_scanner(documents, patterns))
    return scanned.select("doc_id", expand_struct(let(col("spans"), summarize_spans)))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences, with a checksum of its ids."""
    return pack_for_training(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("ids")


def pack_for_training(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its ``ids`` and their CRC-32."""
    tokenizer = read_tokenizer("word_bpe_49k.json", tokenizer_folder)
    return packing.pack_documents(
        documents, tokenizer, end_id=1, capacity=2_048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_on_training_split(documents: DataFrame) -> language.LanguageModel:
    """Fit a language model on an 80% training split, selected by a checksum of the document id."""
    return language.fit_language_model(documents.where(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
