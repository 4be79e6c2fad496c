"""Tests for quality metrics, filter rules and cascade ordering."""

import random

from pyspark.sql.functions import assert_true

from tests.compare import assert_matches_sql, get_physical_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    write_tables,
    read_table_rows,
    with_conflicting_columns,
)
from tillroll.llm import quality, queries
from tillroll.llm.quality import RULES, Cascade, Rule, CascadeStep

# Synthetic texts keyed by the single rule they violate. The None entry passes every rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": generate_text(2, 30).replace("\n", " ") * 2,
    "symbol_heavy": generate_text(3).replace(" ", "# "),
    "repeated_lines": "\n".join(
        random.Random(0).choices([f"line{n}" for n in range(12)], k=60)
    ),
    "shouting": generate_text(4).upper(),
    "odd_word_length": generate_text(5, 400).replace(" ", ""),
    "few_letters": generate_text(6, letters="0123456789"),
    None: generate_text(7, 20),
}


def test_metrics_match_reference_sql_for_edge_case_and_repetitive_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "b \n\n"], k=size))
        for size in range(120)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=create_documents_df(spark, [*EDGE_CASE_TEXTS, *repetitive_texts]),
    )
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir).drop("kept"),
        data_dir,
        "text_measures",
    )


def test_job_matches_reference_sql_and_quality_labels(spark, medium):
    verdicts_df = queries.quality_verdicts(spark, medium)
    assert_matches_sql(verdicts_df.drop("kept"), medium, "text_measures")
    verdicts_by_id = index_by_key(verdicts_df)
    assert not any(
        row["kept"] and row["base_failed"] for row in verdicts_by_id.values()
    )
    labelled_rows = [
        (label["quality"], verdicts_by_id[label["doc_id"]])
        for label in read_table_rows(medium, "labels")
    ]
    good_kept_flags = [
        row["kept"]
        for is_good, row in labelled_rows
        if is_good and not row["base_failed"]
    ]
    bad_kept_flags = [row["kept"] for is_good, row in labelled_rows if not is_good]
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.1 * len(bad_kept_flags)


def test_each_rule_rejects_text_that_violates_it(spark):
    verdicts_df = quality.evaluate_quality(
        create_documents_df(spark, LOW_QUALITY_TEXTS.values())
    )
    assert rows_of(verdicts_df) == [
        (doc_id, rule, rule is None) for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
    ]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    broad, overlapping, other, expensive = (
        Rule(name, None) for name in ("broad", "overlapping", "other", "dear")
    )
    outcomes = [
        ((1, 1, 1, 0), 40),
        ((1, 0, 1, 0), 10),
        ((1, 0, 0, 1), 20),
        ((1, 0, 0, 0), 20),
        ((0, 0, 0, 0), 10),
    ]
    steps = quality.order_rules(
        [expensive, overlapping, broad, other], [100, 1, 1, 1], outcomes
    )
    assert [step.rule for step in steps] == [broad, other, expensive, overlapping]
    assert [step.rejection for step in steps] == [0.5, 0.4, 2 / 3, 0]


def test_rule_with_no_rejections_in_sample_is_ordered_last(spark):
    cascade = quality.plan_cascade(
        create_documents_df(spark, ["short"] * 9),
        [quality.REPEATED_PASSAGES, quality.TOO_SHORT],
    )
    assert [step.rule.name for step in cascade.steps] == [
        "too_short",
        "repeated_passages",
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 20).isNotNull()
    )
    verdict = Cascade(
        [CascadeStep(quality.TOO_SHORT, 1, 1), CascadeStep(raising_rule, 1, 0)]
    ).verdict("text")
    assert rows_of(
        create_documents_df(spark, ["short", generate_text(1)]).select(
            "doc_id", verdict["kept"]
        )
    ) == [(0, False), (1, True)]


def test_filter_result_is_independent_of_rule_order(spark):
    steps = [CascadeStep(rule, 1, 0) for rule in RULES]
    kept_cols = [
        Cascade(ordered_steps).verdict("text")["kept"]
        for ordered_steps in (steps, steps[::-1])
    ]
    assert (
        create_documents_df(spark, [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()])
        .where(kept_cols[0] != kept_cols[1])
        .isEmpty()
    )


def test_filter_preserves_columns_duplicates_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [generate_text(1), generate_text(1), generate_text(2), None],
            [7, 7, None, 8],
        )
    )
    assert rows_of(quality.drop_low_quality(docs_df)) == rows_of(
        docs_df.where("text IS NOT NULL")
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(quality.evaluate_quality(create_documents_df(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle_and_splits_words_once(spark, small):
    plan = get_physical_plan(queries.quality_verdicts(spark, small).where("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"), [^\x20\x09-\x0D]+, 0)") == 1
