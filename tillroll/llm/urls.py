"""URL filtering with explicit rules and a per-host tree of path templates, using built-in Spark functions.

The tree is built iteratively, one branch point at a time, until every path is consumed. It uses counts
per distinct normalized path ("shape") rather than individual URLs, so even very large hosts are
distributed across tasks. At each node:

* numbers and long identifiers have already been replaced with wildcards;
* rare segments with many siblings are treated as variable and become ``*``;
* branches with a label distribution similar to their siblings' are also merged into ``*``;
* a branch whose rate of bad labels differs significantly keeps its literal segment.

A template is rejected if its rate of bad labels, smoothed towards the global rate, reaches a threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from tillroll.llm.columns import or_empty
from tillroll.llm.url_rules import ALLOW, BLOCK, Rules, with_longest_match
from tillroll.operators.frames import with_columns, union_by_name, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+(?![0-9A-Za-z])"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_AGGREGATES = {name: f"sum({name})" for name in ("urls", "labelled", "bad")}


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalising or merging branches and for rejecting templates.

    A segment is variable if it has fewer than ``min_support`` URLs and its parent has at least
    ``min_siblings`` branches. A branch with at least ``min_labels`` labels is merged unless it differs
    from its siblings by ``significance`` standard errors or more. The global rate of bad labels acts
    as a prior worth ``prior_weight`` pseudo-counts for each template.
    """

    min_support: int = 5
    min_siblings: int = 8
    min_labels: int = 10
    significance: float = 2.58
    prior_weight: float = 4.0
    min_purity: float = 0.8


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def filter_urls(
    pages_df: DataFrame,
    rules: Rules = (),
    is_bad: Column | str | None = None,
    settings: TreeSettings = TreeSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and template ``purity``.

    ``rules`` is a short list or a DataFrame of any size. The longest matching rule sets the verdict
    (see :func:`with_longest_match`), and unmatched URLs fall back to their template's verdict. The tree
    is trained on rule verdicts and, for unmatched pages, on ``is_bad``, which is null if unlabelled.

    Null or malformed URLs get an empty host and path and are classified like any other. Long URLs
    are not truncated. Duplicate rows are all counted and preserved, regardless of id. Other columns
    are ignored, and empty input produces empty output.
    """
    label = coalesce(lit(None) if is_bad is None else is_bad).cast("boolean")
    urls_df = pages_df.select(id_column, *split_url(url_column), label).toDF(
        "key", "host", "path", "is_bad"
    )
    with_rules_df = with_longest_match(urls_df, rules).withColumn(
        "shape", concat("host", _normalize_path(col("path")))
    )
    labelled_df = with_columns(
        with_rules_df, is_bad=f"coalesce(fit.verdict = '{BLOCK}', is_bad)"
    )
    shapes_df = aggregate_by(
        labelled_df,
        ["shape"],
        urls="count(*)",
        labelled="count(is_bad)",
        bad="count_if(is_bad)",
    )
    template_verdict = when(col("is_rejected"), BLOCK).otherwise(ALLOW)
    return lookup_join(
        with_rules_df, infer_path_templates(shapes_df, settings), "shape"
    ).select(
        col("key").alias(id_column),
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def infer_path_templates(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Infer ``template``, ``purity`` and ``is_rejected`` for each ``shape``.

    The input holds the ``urls``, ``labelled`` and ``bad`` counts per shape. A shape is a host followed
    by zero or more slash-prefixed segments. Each iteration processes only shapes with remaining segments.
    """
    roots_df = with_columns(
        shapes_df,
        template="substring_index(shape, '/', 1)",
        rest="regexp_extract_all(shape, '/[^/]*', 0)",
    )
    level_dfs = [materialize(roots_df)]
    (global_bad_rate,) = (
        level_dfs[0].selectExpr("try_divide(sum(bad), sum(labelled))").first()
    )
    while not (pending_df := level_dfs[-1].where("size(rest) > 0")).isEmpty():
        level_dfs.append(materialize(_extend_templates(pending_df, settings)))
    nodes_df = union_by_name(level_dfs).where("size(rest) = 0")

    smoothed_rate_expr = f"try_divide(bad + {settings.prior_weight * (global_bad_rate or 0)}D, labelled + {settings.prior_weight}D)"
    leaves_df = with_columns(
        aggregate_by(nodes_df, ["template"], **_COUNT_AGGREGATES),
        purity=smoothed_rate_expr,
    )
    classified_df = leaves_df.selectExpr(
        "template",
        "purity",
        f"bad > 0 AND purity >= {settings.min_purity} AS is_rejected",
    )
    return materialize(
        lookup_join(nodes_df.select("shape", "template"), classified_df, "template")
    )


def _extend_templates(nodes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template from ``rest``: one segment as ``*``, or all literal segments up to the next branch point."""
    keyed_df = with_columns(nodes_df, branch="concat(template, get(rest, 0))")
    branches_df = aggregate_by(
        keyed_df,
        ["template", "branch"],
        **_COUNT_AGGREGATES,
        stride=_literal_segment_count_expr(settings),
    )
    parent_stats_df = aggregate_by(
        branches_df,
        ["template"],
        siblings="count(*)",
        all_labelled="sum(labelled)",
        all_bad="sum(bad)",
    )
    branch_stats_df = with_columns(
        lookup_join(branches_df, parent_stats_df, "template"),
        share="try_divide(all_bad, all_labelled)",
    )
    # Two-proportion z-test of each branch against its siblings.
    variance_expr = (
        "labelled * share * (1 - share) * (1 - try_divide(labelled, all_labelled))"
    )
    is_significant = f"try_divide(abs(bad - labelled * share), sqrt({variance_expr})) >= {settings.significance}"
    has_enough_labels = (
        f"least(labelled, all_labelled - labelled) >= {settings.min_labels}"
    )
    is_variable = (
        f"urls < {settings.min_support} AND siblings >= {settings.min_siblings}"
    )
    flagged_df = with_columns(
        branch_stats_df,
        is_merged=f"if({has_enough_labels}, ({is_significant}) IS NOT TRUE, {is_variable})",
    )
    strides_df = flagged_df.selectExpr(
        "branch", "is_merged", "if(is_merged, 1, stride) AS stride"
    )
    extended_df = with_columns(
        lookup_join(keyed_df, strides_df, "branch"),
        template="concat(template, if(is_merged, '/*', array_join(slice(rest, 1, stride), '')))",
        rest="slice(rest, stride + 1, size(rest))",
    )
    return extended_df.select(*nodes_df.columns)


def _literal_segment_count_expr(settings: TreeSettings) -> str:
    """Build a SQL aggregate that counts the leading segments that stay literal in an unmerged branch.

    A segment without siblings stays literal unless the settings require no siblings or no labels.
    The first branch point is where the minimum and maximum paths diverge. A sentinel that sorts
    after every segment prevents a path that is only a prefix of another from being the minimum.
    """
    if settings.min_siblings <= 1 or settings.min_labels <= 0:
        return "1"
    segment_matches_expr = "zip_with(min(array_append(rest, 'end')), max(rest), (low, high) -> low <=> high)"
    return f"int(array_position({segment_matches_expr}, false)) - 1"


def _normalize_path(path: Column) -> Column:
    """Drop empty segments, replace identifiers and numbers with wildcards, and percent-encode any literal ``*``."""
    for pattern, replacement in (
        (r"/(?=/|\z)", ""),
        (_IDENTIFIER_PATTERN, "{id}"),
        ("[0-9]+", "{n}"),
        (r"\*", "%2A"),
    ):
        path = regexp_replace(path, pattern, replacement)
    return path
