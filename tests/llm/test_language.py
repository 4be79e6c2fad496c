"""Tests for language identification, evaluated on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    write_tables,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.language import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillroll.llm.softmax import Ftrl, fit_temperature, log_softmax
from tillroll.sources.records import create_small_df

# Synthetic languages with overlapping alphabets.
LANGUAGE_ALPHABETS = {"north": "aeiklmnst", "south": "aeobdgrst", "east": "aiuжкшчst"}


def create_labelled_df(spark: SparkSession, **counts: int) -> DataFrame:
    rows = [
        (generate_text(n, 40, LANGUAGE_ALPHABETS[lang]), lang)
        for lang, count in counts.items()
        for n in range(count)
    ]
    return create_small_df(
        spark,
        [*rows, (None, "north"), ("12 34", "west"), ("text", None)],
        "text string, lang string",
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium):
    predictions = index_by_key(queries.language_predictions(spark, medium))
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium, "documents")
    }
    held_out = [row for row in predictions.values() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    accuracy = np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out])
    assert accuracy >= 0.97 and np.mean(
        [row["score"] for row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, small, tmp_path
):
    reordered_df = queries.read_table(spark, small, "documents").orderBy(desc("text"))
    mislabelled_df = reordered_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    folders = (small, write_tables(tmp_path, documents=mislabelled_df))
    baseline, perturbed = (
        index_by_key(queries.language_predictions(spark, folder)) for folder in folders
    )
    assert baseline == perturbed


def test_small_sample_includes_rare_language_and_prediction_uses_full_text(spark):
    model = fit_language_model(
        with_conflicting_columns(
            create_labelled_df(spark, north=900, south=90, east=6)
        ),
        TrainingConfig(40),
    )
    texts = [generate_text(-1, 40, letters) for letters in LANGUAGE_ALPHABETS.values()]
    texts.append(
        f"{generate_text(1, 300, LANGUAGE_ALPHABETS['north'])} {generate_text(2, 30_000, LANGUAGE_ALPHABETS['south'])}"
    )
    predictions = rows_of(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        )
    )
    assert model.languages == ("east", "north", "south")
    assert [lang for _, lang, _ in predictions] == [*LANGUAGE_ALPHABETS, "south"]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_dropped(
    spark,
):
    model = fit_language_model(create_labelled_df(spark, north=40, south=40, east=40))
    for doc_id, lang, score in rows_of(
        identify_languages(create_documents_df(spark, EDGE_CASE_TEXTS), model)
    ):
        assert (
            (lang, score) == ("und", 0)
            if doc_id < 3
            else lang in LANGUAGE_ALPHABETS and 0 < score <= 1
        )
    known_text = generate_text(-1, 40, LANGUAGE_ALPHABETS["east"])
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [known_text] * 3 + [None, "1 2", "漢字かな" * 50],
            [1, 1, None, 2, 3, 4],
        )
    )
    assert rows_of(drop_unidentified(docs_df, model)) == rows_of(
        docs_df.where(col("text") == known_text)
    )


def test_model_trained_on_single_example_predicts_its_language(spark):
    model = fit_language_model(create_labelled_df(spark, north=1))
    assert rows_of(identify_languages(create_documents_df(spark, ["any"]), model)) == [
        (0, "north", 1.0)
    ]


def test_model_without_training_data_predicts_undetermined_and_keeps_texts_with_letters(
    spark,
):
    model = fit_language_model(create_labelled_df(spark))
    docs_df = create_documents_df(spark, ["words", "1"])
    assert rows_of(identify_languages(docs_df, model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert rows_of(drop_unidentified(docs_df, model)) == [(0, "words")]
    assert rows_of(identify_languages(create_documents_df(spark, []), model)) == []


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(l1=2.0)
    state = np.zeros((2, 200, 2))
    for label in rng.integers(2, size=500):
        optimizer.learn(
            state, np.array([label, rng.integers(2, 200)]), np.ones(2), label
        )
    weights = optimizer.weights(state)
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (3_000, 3))
    labels = np.array([rng.choice(3, p=np.exp(row)) for row in log_softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
