"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    write_tables,
    with_conflicting_columns,
)
from tillroll.sources.folders import materialize

STAGES = dict(corpus_pipeline.STAGES)


def create_corpus_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    metadata_exprs = [
        "if(doc_id % 7 = 0, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return with_conflicting_columns(
        create_documents_df(spark, texts, ids).selectExpr("*", *metadata_exprs)
    )


def test_each_stage_removes_only_targeted_documents(spark):
    clean_texts = [generate_text(seed, 1_500) for seed in range(12)]
    # The password is fake.
    dirty_texts = [
        "12 34 " * 40,
        "too short",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(99)} password: hunter22",
    ]
    docs_df = create_corpus_df(spark, [*clean_texts, *dirty_texts])
    expected_dtypes, remaining_ids = docs_df.dtypes, set(range(17))
    for stage, removed_ids in zip(
        STAGES.values(), [{12}, {13}, {14, 15}, set()], strict=False
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, "")),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and index_by_key(docs_df).keys() == remaining_ids
        )
    docs_by_id = index_by_key(docs_df)
    redacted_text = f"{generate_text(99)} password: [REDACTED]"
    assert [
        (docs_by_id[doc_id]["text"], docs_by_id[doc_id]["n_chars"])
        for doc_id in sorted(remaining_ids)
    ] == [(text, len(text)) for text in [*clean_texts, redacted_text]]


def test_pipeline_packs_documents_that_pass_filters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=create_corpus_df(
            spark, [generate_text(1), generate_text(2), generate_text(1), None, "short"]
        ),
    )
    assert rows_of(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "sequence_id")
    ) == [(0, 0), (1, 0)]


def test_pipeline_writes_each_stage_output_to_results_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=create_corpus_df(
            spark, [generate_text(1), generate_text(2), generate_text(1), None, "short"]
        ),
    )
    corpus_pipeline.run(spark, data_dir, f"{tmp_path}/results")
    assert [
        spark.read.parquet(f"{tmp_path}/results/{name}").count() for name in STAGES
    ] == [4, 3, 2, 2, 2]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_texts_and_null_or_duplicate_ids(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(7), generate_text(8), generate_text(8)]
    result_df = STAGES[name](
        spark,
        create_corpus_df(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, 99, 99]),
        "",
    )
    assert {None, 99} <= {doc_id for doc_id, *_ in rows_of(result_df)}


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name):
    assert rows_of(STAGES[name](spark, create_corpus_df(spark, []), "")) == []
