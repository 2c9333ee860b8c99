"""Classify URLs with manual rules and a learned tree of path templates, using only Spark expressions.

Each host's paths form a tree. Numbers and ids are first replaced with wildcards, so ``/de/4033.html``
becomes ``/de/{n}.html``. Then, level by level, a branch keeps its segment only if its bad-label rate
differs significantly from its siblings'. The others merge into ``*`` together with their subtrees, so
``/en/tag`` and ``/de/tag`` pool their label counts under ``/*/tag``. A template is rejected if its
bad-label rate, smoothed towards the corpus-wide rate, reaches the threshold.

Pages are pre-aggregated by normalised path, so high-volume hosts do not cause data skew.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split_part,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from marketlake.llm.expressions import bind, null_to_empty
from marketlake.operators.joins import join_lookup
from marketlake.scratch import stored

# Words typical of gambling, drug, loan and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b(?=\d*+[a-fA-F])\p{XDigit}{16,}+\b"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
_RULE_SCHEMA = "struct<rule: string, verdict: string>"


@dataclass(frozen=True)
class Rule:
    """Allow or block the paths that begin with ``path``, on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning and classifying path templates.

    A branch stays unmerged if it has at least ``fewest_labels`` labels and differs from its siblings by
    more than ``z`` standard errors. Segments deeper than ``depth`` collapse into ``**``. Smoothing adds
    ``prior_labels`` pseudo-counts at the corpus-wide rate to each template. A template with enough labels
    is rejected if its smoothed bad-label rate reaches ``purity``.
    """

    depth: int = 6
    fewest_labels: int = 5
    z: float = 3.0
    prior_labels: float = 4.0
    purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify pages given their ``page_id``, ``url`` and ``is_bad`` (null for unlabelled pages).

    Every row, including duplicates, gets its ``host``, ``path``, longest matching ``rule``, ``verdict``,
    ``template`` and that template's ``purity``. Rules override the tree, and block takes precedence among
    rules of equal length. A URL that is null or lacks ``://`` has an empty host and path.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = stored(
        pages.select("page_id", host.alias("host"), path.alias("path"), "is_bad")
    )
    normalised = parsed.withColumn("shape", normalise_path("path", config.depth))

    matched_rule = _longest_matching_rule(rules)
    verdict = coalesce(
        matched_rule["verdict"], when(col("rejected"), "block").otherwise("allow")
    )
    with_templates = join_lookup(
        normalised, _learn_templates(normalised, config), ["host", "shape"]
    )
    classified = with_templates.withColumns(
        {"rule": matched_rule["rule"], "verdict": verdict}
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def normalise_path(path: Column | str, depth: int) -> Column:
    """Drop empty segments, collapse those beyond ``depth`` into ``**``, and replace ids and numbers with wildcards."""
    cleaned = regexp_replace(path, r"/(?=/|\z)", "")
    truncated = regexp_replace(cleaned, rf"(?s)^((?:/[^/]++){{{depth}}}).+", "$1/**")
    return regexp_replace(regexp_replace(truncated, _ID_PATTERN, "{id}"), r"\d+", "{n}")


def is_junk_page(
    html: Column | str,
    symbol_ratio_threshold: float = 0.02,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> Column:
    """Flag pages whose visible text is blank, symbol-heavy or spam, as a fallback for missing manual labels.

    This heuristic may mislabel individual pages. A template is rejected only if most of its pages are flagged.
    """
    visible_text = regexp_replace(html, _MARKUP_PATTERN, " ")
    spam_pattern = (
        r"(?i)\b(?:" + ("|".join(map(re.escape, spam_words)) or "(?!)") + r")\b"
    )

    def is_junk(text: Column) -> Column:
        return (
            regexp_count(text, lit("[#*$%&|<>!]"))
            >= symbol_ratio_threshold * length(text)
        ) | text.rlike(spam_pattern)

    return bind(btrim(visible_text, lit(string.whitespace)), is_junk)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host = rule.host.lower()
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(host + rule.path), lit(rule.verdict)).cast(_RULE_SCHEMA),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(*map(match_rule, sorted_rules), lit(None).cast(_RULE_SCHEMA))


def _learn_templates(pages: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``template``, ``purity`` and ``rejected`` flag for each ``host`` and ``shape``."""
    label_counts = count("is_bad").alias("labels"), count_if("is_bad").alias("bad")
    leaves = stored(
        pages.groupBy("host", "shape")
        .agg(*label_counts)
        .withColumn("template", lit(""))
    )
    depth, prior = leaves.agg(
        F.max(regexp_count("shape", lit("/"))),
        (F.sum("bad") + 1) / (F.sum("labels") + 2),
    ).first()
    for level in range(1, (depth or 0) + 1):
        leaves = stored(_merge_level(leaves, level, config))

    purity = (col("bad") + config.prior_labels * (prior or 0.5)) / (
        col("labels") + config.prior_labels
    )
    is_rejected = (purity >= config.purity) & (col("labels") >= config.fewest_labels)
    templates = _sum_label_counts(leaves, "host", "template").withColumns(
        {"purity": purity, "rejected": is_rejected}
    )
    return join_lookup(leaves, templates, ["host", "template"]).select(
        "host", "shape", "template", "purity", "rejected"
    )


def _merge_level(
    leaves: DataFrame, level: int, config: TemplateTreeConfig
) -> DataFrame:
    """Append each leaf's segment at ``level`` to its template, or ``*`` if the branch is not significant."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    segments = leaves.withColumn(
        "segment", split_part("shape", lit("/"), lit(level + 1))
    )
    branches = _sum_label_counts(segments.filter(col("segment") != ""), *branch_keys)
    parents = _sum_label_counts(branches, *parent_keys).toDF(
        *parent_keys, "all_labels", "all_bad"
    )

    # Two-proportion z-test of a branch against its siblings, rearranged to avoid dividing by their label count.
    n_labels = col("labels")
    pooled_rate = try_divide("all_bad", "all_labels")
    variance = (
        n_labels
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide(n_labels, "all_labels"))
    )
    is_significant = (
        F.abs(col("bad") - n_labels * pooled_rate) > config.z * sqrt(variance) + 0.5
    )
    candidates = join_lookup(
        branches.filter(n_labels >= config.fewest_labels), parents, parent_keys
    )
    significant = candidates.filter(is_significant).select(
        *branch_keys, col("segment").alias("name")
    )

    suffix = when(
        col("segment") != "", concat(lit("/"), coalesce("name", lit("*")))
    ).otherwise("")
    extended = join_lookup(segments, significant, branch_keys, "left").withColumn(
        "template", concat("template", suffix)
    )
    return extended.select(leaves.columns)


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
