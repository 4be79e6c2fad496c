"""Allow and block rules for URL hosts and paths, implemented with built-in Spark functions.

A small rule set is passed as a list and compiled into one expression that needs no shuffle. A
blocklist with millions of rules is passed as a DataFrame and matched using only equi-joins. This
avoids a cross product for hosts with many URLs and many rules: each URL looks up one path prefix
per distinct rule path length in the domain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillroll.llm.columns import make_struct
from tillroll.operators.frames import with_columns, aggregate_by
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


Rules = Sequence[UrlRule] | DataFrame


def with_longest_match(urls_df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``fit`` struct with the longest ``rule`` matching each row's ``host`` and ``path``, and its ``verdict``.

    ``fit`` is null if no rule matches. For a list, ties are broken by list order. A DataFrame of
    rules has the columns of :class:`UrlRule` and is unordered, so ties prefer the longer host, then
    block over allow. Rule rows with a null, or with a verdict other than allow or block, are ignored.
    """
    if not isinstance(rules, DataFrame):
        return urls_df.withColumn("fit", _match_rule_list(rules))
    matches_df = _match_rule_table(
        urls_df.select("host", "path").distinct(),
        materialize(_deduplicate_rules(rules)),
    )
    return lookup_join(
        with_columns(urls_df, address="concat(host, path)"),
        matches_df,
        "address",
        "left",
    ).drop("address")


def _match_rule_list(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        in_domain = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        match_struct = make_struct(rule=lit(str(rule)), verdict=lit(rule.verdict))
        return when(in_domain & col("path").startswith(rule.path), match_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path, preferring block over allow.

    A valid rule's path starts at the first slash, so the concatenated ``rule`` column is a unique key.
    """
    well_formed_df = rules_df.where(
        "NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    valid_df = well_formed_df.where(col("verdict").isin(ALLOW, BLOCK))
    verdict_expr = f"if(any(verdict = '{BLOCK}'), '{BLOCK}', '{ALLOW}')"
    return aggregate_by(valid_df, ["host", "path"], verdict=verdict_expr).selectExpr(
        "host AS domain",
        "length(path) AS path_length",
        "concat(host, path) AS rule",
        "verdict",
    )


def _match_rule_table(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each matched ``address`` (host plus path) with its longest matching rule as ``fit``."""
    (max_labels,) = rules_df.selectExpr(
        f"coalesce(max({_host_label_count_expr('domain')}), 1)"
    ).first()
    depths_expr = f"sequence(1, least({_host_label_count_expr('host')}, {max_labels}))"
    domains_df = with_columns(
        addresses_df,
        domain=f"explode(transform({depths_expr}, n -> substring_index(host, '.', -n)))",
    )
    # The size of each domain's collected set is bounded by the length of its longest rule.
    path_lengths_df = aggregate_by(
        rules_df, ["domain"], lengths="collect_set(path_length)"
    )
    prefixes_expr = "transform(filter(lengths, n -> n <= length(path)), n -> concat(domain, left(path, n)))"
    candidates_df = with_columns(
        lookup_join(domains_df, path_lengths_df, "domain"),
        rule=f"explode({prefixes_expr})",
    )
    longest_match_expr = (
        "max_by(struct(rule, verdict), struct(length(rule), length(domain)))"
    )
    return aggregate_by(
        lookup_join(candidates_df, rules_df.select("rule", "verdict"), "rule"),
        ["host || path AS address"],
        fit=longest_match_expr,
    )


def _host_label_count_expr(host_column: str) -> str:
    return f"regexp_count({host_column}, '[.]') + 1"
