"""Tests for URL rules and path templates. All URLs are synthetic."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_matches_sql, get_physical_plan, rows_of
from tests.llm.corpus import generate_text, write_tables, with_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.url_rules import UrlRule, with_longest_match
from tillroll.llm.urls import TreeSettings, filter_urls
from tillroll.sources.records import create_small_df

EDGE_CASE_URLS = {
    None: "allow",
    "": "allow",
    "example.org/es/1": "allow",
    "http://EXAMPLE.org/es/1?a=/b#c": "block",
    "http://a.b.example.org/en/17": "block",
    "http://example.org/en/27": "allow",
    "http://example.org/ES/1": "allow",
    "http://notexample.org/es/1": "allow",
    "http://example.org": "allow",
    "http://example.com:80/de/1": "allow",
    "://com/de/": "block",
    "x?next=http://É.example.com/de/\n#://org/": "block",
    "http://example.net" + "/a" * 20_000: "allow",
    "http://example.net/" + "f" * 50_000 + "z" + "/" * 50_000: "allow",
}


def create_pages_df(
    spark: SparkSession, rows: list[tuple[str | None, bool | None]]
) -> DataFrame:
    return create_small_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, is_bad boolean",
    )


def create_rules_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "verdict string, host string, path string")


def generate_pages_under_prefix(
    prefix: str, num_bad: int, num_good: int, num_unlabelled: int = 3
) -> list[tuple[str, bool | None]]:
    """Generate (url, label) pairs under a common prefix, each with a unique page name."""
    labels = [True] * num_bad + [False] * num_good + [None] * num_unlabelled
    return [
        (f"http://{prefix}/{generate_text(n, 2).replace(' ', '_')}", label)
        for n, label in enumerate(labels)
    ]


def collect_templates(verdicts_df: DataFrame) -> list[tuple]:
    return rows_of(verdicts_df.select("template", "verdict").distinct())


def compute_reference_templates(
    prefix: str, rows: list[tuple], settings: TreeSettings
) -> list[tuple[int, str]]:
    """Return the template for each (page_id, segments, label) row, recursing one path segment at a time."""
    branches = defaultdict(list)
    children = defaultdict(list)
    for page_id, segments, label in rows:
        if segments:
            branches[segments[0]].append((page_id, segments[1:], label))
    pooled_labels = [
        label for _, segments, label in rows if segments and label is not None
    ]
    for segment, branch_rows in branches.items():
        branch_labels = [label for *_, label in branch_rows if label is not None]
        should_merge = (
            len(branch_rows) < settings.min_support
            and len(branches) >= settings.min_siblings
        )
        if (
            min(len(branch_labels), len(pooled_labels) - len(branch_labels))
            >= settings.min_labels
        ):
            bad_rate = sum(pooled_labels) / len(pooled_labels)
            std_error = math.sqrt(
                len(branch_labels)
                * bad_rate
                * (1 - bad_rate)
                * (1 - len(branch_labels) / len(pooled_labels))
            )
            should_merge = (
                not std_error
                or abs(sum(branch_labels) - len(branch_labels) * bad_rate) / std_error
                < settings.significance
            )
        children["*" if should_merge else segment] += branch_rows
    child_templates = [
        assignment
        for segment, child_rows in children.items()
        for assignment in compute_reference_templates(
            f"{prefix}/{segment}", child_rows, settings
        )
    ]
    return sorted(
        child_templates
        + [(page_id, prefix) for page_id, segments, _ in rows if not segments]
    )


def test_job_matches_reference_sql_without_python_udfs(spark, medium):
    verdicts_df = queries.url_verdicts(spark, medium)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"), medium, "url_rule_fits"
    )
    matched_rules_df = (
        verdicts_df.where("rule IS NOT NULL").select("rule", "verdict").distinct()
    )
    assert rows_of(matched_rules_df) == sorted(
        (str(rule), rule.verdict) for rule in queries.URL_RULES
    )
    assert "Python" not in get_physical_plan(verdicts_df)


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    labels_df = create_small_df(
        spark,
        [(1, None, None), (1, 1, 0), (None, 0, 1)],
        "doc_id long, quality int, toxic int",
    )
    data_dir = write_tables(
        tmp_path,
        pages=create_pages_df(spark, [(url, None) for url in EDGE_CASE_URLS]),
        labels=labels_df,
    )
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"), data_dir, "url_rule_fits"
    )
    assert rows_of(verdicts_df.select("page_id", "verdict")) == list(
        enumerate(EDGE_CASE_URLS.values())
    )


def test_blocked_template_covers_unlabelled_pages_on_same_host_only(spark):
    rows = (
        generate_pages_under_prefix("a.example/ads", 30, 0)
        + generate_pages_under_prefix("a.example/news", 2, 40)
        + generate_pages_under_prefix("b.example/ads", 0, 0, 10)
    )
    expected = [
        ("a.example/ads/*", "block"),
        ("a.example/news/*", "allow"),
        ("b.example/ads/*", "allow"),
    ]
    assert (
        collect_templates(
            filter_urls(
                with_conflicting_columns(create_pages_df(spark, rows)), is_bad="is_bad"
            )
        )
        == expected
    )


@pytest.mark.parametrize("depth", [5, 6, 2_000])
def test_distinguishes_bad_and_clean_prefixes_at_any_depth(spark, depth):
    parent = "a.example" + "/w" * (depth - 1)
    rows = generate_pages_under_prefix(
        f"{parent}/ads", 30, 0
    ) + generate_pages_under_prefix(f"{parent}/news", 2, 40)
    counts_df = (
        filter_urls(create_pages_df(spark, rows), is_bad="is_bad")
        .groupBy("template", "verdict")
        .count()
    )
    assert rows_of(counts_df) == [
        (f"{parent}/ads/*", "block", 33),
        (f"{parent}/news/*", "allow", 45),
    ]


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(min_siblings=3), TreeSettings(min_siblings=1)],
)
def test_deep_trees_with_and_without_labels_match_brute_force(spark, settings):
    rng, rows, expected = random.Random(0), [], []
    for host, labelled_fraction in (("a.example", 0.7), ("b.example", 0)):
        paths = [
            rng.choices("abcdefghij", [60, 15, *[1] * 8], k=rng.randint(0, 9))
            for _ in range(1_500)
        ]
        labels = [
            path.count("b") > 1 if rng.random() < labelled_fraction else None
            for path in paths
        ]
        host_rows = [
            (page_id, *row)
            for page_id, row in enumerate(
                zip(paths, labels, strict=True), start=len(rows)
            )
        ]
        rows += [
            (f"http://{host}/{'/'.join(path)}", label) for _, path, label in host_rows
        ]
        expected += compute_reference_templates(host, host_rows, settings)
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), is_bad="is_bad", settings=settings
    )
    assert rows_of(verdicts_df.select("page_id", "template")) == expected


def test_each_level_of_deeply_nested_path_gets_distinct_template(spark):
    templates = ["a.example" + "/loop" * depth for depth in range(1_000)]
    verdicts_df = filter_urls(
        create_pages_df(spark, [(f"http://{template}", None) for template in templates])
    )
    assert rows_of(verdicts_df.select("page_id", "template")) == list(
        enumerate(templates)
    )


def test_merges_similar_branches_and_pools_labels_to_reach_block_threshold(spark):
    other_pages = generate_pages_under_prefix(
        "a.example/news", 0, 300
    ) + generate_pages_under_prefix("b.example/red", 10, 0)
    similar_pages = [
        page
        for colour in ("red", "green", "blue")
        for page in generate_pages_under_prefix(f"c.example/{colour}", 10, 0)
    ]
    expected = [
        ("a.example/news/*", "allow"),
        ("b.example/red/*", "allow"),
        ("c.example/*/*", "block"),
    ]
    assert (
        collect_templates(
            filter_urls(
                create_pages_df(spark, other_pages + similar_pages), is_bad="is_bad"
            )
        )
        == expected
    )


def test_normalizes_numbers_and_ids_to_placeholders(spark):
    paths = [
        "item/12.html",
        "item//345.html/",
        "file/0f8fad5b-d9cb-469f-a165-70867728950e",
        "file/*",
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, [(f"http://a.example/{path}", None) for path in paths])
    )
    expected = ["a.example/file/%2A", "a.example/file/{id}", "a.example/item/{n}.html"]
    assert [template for template, _ in collect_templates(verdicts_df)] == expected


def test_rule_overrides_template_verdict_and_duplicates_are_preserved(spark):
    ads_df = create_pages_df(
        spark, [(f"http://a.example/ads/{n}", True) for n in range(40)]
    )
    pages_df = ads_df.selectExpr("bigint(NULL) AS page_id", "url", "is_bad")
    verdicts_df = filter_urls(
        pages_df.union(pages_df), [UrlRule("allow", "a.example", "/ads/7")], "is_bad"
    )
    assert rows_of(verdicts_df.groupBy("rule", "verdict").count()) == [
        (None, "block", 78),
        ("a.example/ads/7", "allow", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(filter_urls(create_pages_df(spark, []), queries.URL_RULES, "is_bad"))
        == []
    )


def test_job_runs_without_labels_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=create_pages_df(spark, [(url, None) for url in EDGE_CASE_URLS])
    )
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert rows_of(verdicts_df.select("page_id", "verdict")) == list(
        enumerate(EDGE_CASE_URLS.values())
    )


def test_rules_table_and_rules_list_give_same_verdicts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pages=create_pages_df(
            spark,
            [(url, None) for url in [*EDGE_CASE_URLS, f"://{'a.' * 50_000}com/de/"]],
        ),
    )
    rules_df = create_rules_df(
        spark, [(rule.verdict, rule.host, rule.path) for rule in queries.URL_RULES]
    )
    assert rows_of(queries.url_verdicts(spark, data_dir, rules_df)) == rows_of(
        queries.url_verdicts(spark, data_dir)
    )


def test_table_with_conflicting_and_invalid_rules_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 4)))

    def find_longest_match(host: str, path: str) -> tuple[str | None, str | None]:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, None)

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_string("aé../"),
            generate_string("//x😀") or "/x",
        )
        for _ in range(300)
    ]
    rules += [
        ("allow", "a", ""),
        ("allow", "é", "/"),
        ("block", "é", "/"),
        ("allow", "é", "/"),
    ]
    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "a", None),
        ("maybe", "a.a", "/"),
    ]
    rules_df = create_rules_df(spark, rules + invalid_rules).selectExpr(
        "*", "1 AS rule", "2 AS domain"
    )
    urls = [
        (n, generate_string("aé."), rng.choice(["", f"/{generate_string('/x😀')}"]))
        for n in range(2_000)
    ]
    matched_df = with_longest_match(
        create_small_df(spark, urls, "n long, host string, path string"), rules_df
    )
    assert rows_of(matched_df.select("n", "fit.*")) == [
        (n, *find_longest_match(host, path)) for n, host, path in urls
    ]


def test_handles_many_rules_and_urls_on_single_host(spark):
    ids_df = spark.range(200_000)
    rules_df = ids_df.selectExpr(
        "'block' AS verdict",
        "'a.example' AS host",
        "concat('/user/', 2 * id, '/') AS path",
    )
    urls_df = ids_df.selectExpr(
        "id % 2 AS odd",
        "'www.a.example' AS host",
        "concat('/user/', id, '/posts') AS path",
    )
    counts_df = (
        with_longest_match(urls_df, rules_df).groupBy("odd", "fit.verdict").count()
    )
    assert rows_of(counts_df) == [(0, "block", 100_000), (1, None, 100_000)]


def test_empty_rules_table_matches_nothing(spark):
    verdicts_df = filter_urls(
        create_pages_df(spark, [("http://a.example/", None)]),
        create_rules_df(spark, []),
    )
    assert rows_of(verdicts_df.select("rule", "verdict")) == [(None, "allow")]
