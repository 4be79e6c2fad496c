"""Tests for cleaning up intermediate stage outputs and resuming interrupted runs."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tests.compare import rows_of
from tests.llm.corpus import create_documents_df, write_tables
from tillroll.llm.queries import read_table
from tillroll.llm.stages import Stage, resume_stages, run_stages
from tillroll.sources.folders import exists, materialize


def make_tagging_stage(name: str, files_read: list[str]) -> Stage:
    """Build a stage that materializes its input, records the files it reads and appends its name to each text."""

    def append_tag(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        materialized_df = materialize(docs)
        files_read.extend([*docs.inputFiles(), *materialized_df.inputFiles()])
        return materialized_df.withColumn("text", concat("text", lit(name)))

    return name, append_tag


def failing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return docs.where("assert_true(doc_id < 0, 'task failed') IS NULL")


def test_deletes_intermediate_files_and_keeps_input_and_final_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=create_documents_df(spark, ["x"]))
    files_read = []
    docs_df = read_table(spark, data_dir, "documents")
    assert rows_of(
        run_stages(
            docs_df, [make_tagging_stage(name, files_read) for name in "abc"], data_dir
        )
    ) == [(0, "xabc")]
    assert (
        len(files_read) == 6
        and [path for path in files_read if exists(spark, path)] == docs_df.inputFiles()
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=create_documents_df(spark, ["x"]))
    results_dir = f"{tmp_path}/results"
    docs_df = read_table(spark, data_dir, "documents")
    with pytest.raises(Exception, match="task failed"):
        resume_stages(
            docs_df,
            [make_tagging_stage("a", []), ("b", failing), make_tagging_stage("c", [])],
            data_dir,
            results_dir,
        )
    result_df = resume_stages(
        docs_df,
        [("a", failing), make_tagging_stage("b", []), make_tagging_stage("c", [])],
        data_dir,
        results_dir,
    )
    assert rows_of(result_df) == [(0, "xabc")]
    assert rows_of(spark.read.parquet(f"{results_dir}/b")) == [(0, "xab")]


def test_resume_rejects_results_from_different_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=create_documents_df(spark, []))
    results_dir = f"{tmp_path}/results"
    assert (
        rows_of(
            resume_stages(
                read_table(spark, data_dir, "documents"),
                [make_tagging_stage("a", [])],
                data_dir,
                results_dir,
            )
        )
        == []
    )
    write_tables(tmp_path, documents=create_documents_df(spark, ["new"]))
    with pytest.raises(ValueError, match="other documents"):
        resume_stages(
            read_table(spark, data_dir, "documents"),
            [make_tagging_stage("a", [])],
            data_dir,
            results_dir,
        )
