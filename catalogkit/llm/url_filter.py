"""Classify URLs by allow/block rules, falling back to the labels of pages with the same path template.

Each host has a tree of templates that covers full paths of any depth and is built one split at a time:

1. Variable segments become wildcards: identifiers ``{id}``, digit sequences ``{n}``, and rare segments ``*``.
2. A branch whose bad-page rate is not significantly different from its siblings' is merged into ``*``, and the
   subtrees of merged branches are pooled.
3. A node's ``purity``, its bad-page rate, is smoothed towards its parent's, and a host's towards the global rate.
   A node that holds all of its parent's labelled pages adds no evidence, so it inherits the parent's purity. A
   template is rejected if its purity reaches a threshold, so a few bad pages are not enough to block it.

A null URL, or one without ``://``, gets an empty host and path and is classified like any other. Unlabelled pages
are classified but do not affect purity; if there are no labels, only rules can block. Every row gets a verdict,
including duplicates and rows with a null page_id. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.documents import LookupTable, ascii_lower, find_all
from catalogkit.operators.frames import union_all
from catalogkit.operators.joins import lookup_join, with_group_aggregates
from catalogkit.scratch import spool, spool_result

ALLOW, BLOCK = "allow", "block"

WILDCARD = "*"

# Matches hex digests, UUIDs and long alphanumeric strings that contain both a letter and a digit.
IDENTIFIER_PATTERN = r"\A(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])(?:[0-9A-Fa-f-]{8,}+|[0-9A-Za-z]{16,}+)\z"

COUNTS = ("n_urls", "n_labelled", "n_bad")
NODE_KEY = ("host", "template")
BRANCH_KEY = (*NODE_KEY, "level", "segment")


class Rule(NamedTuple):
    """An allow/block rule that matches a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning templates.

    A segment gets its own branch if it occurs in at least ``min_urls`` URLs and a two-proportion z-test against its
    siblings reaches ``min_z``. The parent's purity is a prior with the weight of ``smoothing`` labelled pages.
    """

    min_urls: int = 5
    min_z: float = 3.0
    smoothing: float = 5.0
    reject_at: float = 0.7


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``, excluding the query and fragment."""
    host, path = (
        regexp_extract(string_or_empty(url), r"://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return (rule, verdict) for the longest rule matching ``host`` and ``path``, or null. Block rules win ties."""
    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    cases = [
        when(
            ((col("host") == host) | col("host").endswith(f".{host}"))
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in by_priority
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _segments(path: Column | str) -> Column:
    return find_all(string_or_empty(path), "[^/]+")


def path_shape(path: Column) -> Column:
    """Normalize a path to slash-separated segments, replacing identifiers and digit sequences with wildcards.

    Literal asterisks are percent-encoded so that they are not mistaken for wildcards.
    """
    generalized = transform(
        _segments(path),
        lambda segment: when(segment.rlike(IDENTIFIER_PATTERN), "{id}").otherwise(
            regexp_replace(segment, "[0-9]+", "{n}")
        ),
    )
    return replace(array_join(generalized, "/"), lit(WILDCARD), lit("%2A"))


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in COUNTS]


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    bad_rate = try_divide(
        F.sum("n_bad") + settings.smoothing * prior,
        F.sum("n_labelled") + settings.smoothing,
    )
    return coalesce(bad_rate, prior)


def _differs_from_siblings(settings: TreeSettings) -> Column:
    n = col("n_labelled").cast("double")
    bad = col("n_bad").cast("double")
    n_all = col("all_n_labelled").cast("double")
    bad_all = col("all_n_bad").cast("double")
    z_squared = try_divide(
        n_all * (bad * n_all - bad_all * n) ** 2,
        n * (n_all - n) * bad_all * (n_all - bad_all),
    )
    return (col("n_urls") >= settings.min_urls) & (z_squared >= settings.min_z**2)


def _find_significant_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Materialize each node's (host, template, level, segment) branches that differ significantly from their siblings.

    All branches above a node's first split are merged. The siblings at any level down to that split are therefore
    all of the node's segments at that level, so every level can be tested in one pass.
    """
    branches = spool(
        shapes.select(
            *NODE_KEY,
            *COUNTS,
            "depth",
            posexplode(_segments("shape")).alias("n_above", "segment"),
        )
        .filter("n_above >= depth")
        .groupBy(*NODE_KEY, (col("n_above") + 1).alias("level"), "segment")
        .agg(*_sum_counts())
    )
    with_totals = with_group_aggregates(
        branches, [*NODE_KEY, "level"], *_sum_counts("all_")
    )
    return spool(
        with_totals.filter(_differs_from_siblings(settings)).select(*BRANCH_KEY)
    )


def _descend(shapes: DataFrame, branches: DataFrame) -> DataFrame:
    """Route each shape through its node's first split, or to the leaf for its path length if it reaches no split."""
    first_splits = spool(branches.groupBy(*NODE_KEY).agg(F.min("level").alias("level")))
    with_split = lookup_join(shapes, first_splits, NODE_KEY, "left")
    with_split = with_split.withColumn(
        "segment", try_element_at(_segments("shape"), "level")
    )
    depth = least("level", size(_segments("shape")))
    n_merged = depth - col("depth") - isnotnull("child").cast("int")
    template = concat_ws(
        "/", concat("template", repeat(lit(f"/{WILDCARD}"), n_merged)), "child"
    )
    return lookup_join(
        with_split, branches.withColumn("child", col("segment")), BRANCH_KEY, "left"
    ).select(
        "host",
        "shape",
        *COUNTS,
        template.alias("template"),
        depth.alias("depth"),
        isnull("segment").alias("is_leaf"),
        col("purity").alias("parent_purity"),
        col("evidence").alias("parent_evidence"),
    )


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each node's ``purity`` and labelled page count (``evidence``) to the materialized shapes."""
    prior = F.max("parent_purity")
    n_labelled = F.sum("n_labelled")
    purity = when(n_labelled == F.max("parent_evidence"), prior).otherwise(
        _smoothed_purity(prior, settings)
    )
    return with_group_aggregates(
        shapes,
        [*NODE_KEY, "is_leaf"],
        purity.alias("purity"),
        n_labelled.alias("evidence"),
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn (host, shape, template, purity) from materialized (host, shape, is_bad) rows.

    The trees for all hosts are built together from counts per distinct shape. This takes one pass per nested split
    rather than per segment, and shapes that have reached a leaf are excluded from later passes. Each step is an
    aggregation or a salted join, so no host has to fit in a single task.
    """

    def build_templates() -> DataFrame:
        counts = (count("*"), count("is_bad"), count_if("is_bad"))
        shapes = spool(
            urls.groupBy("host", "shape").agg(*counts).toDF("host", "shape", *COUNTS)
        )
        global_bad_rate = (
            shapes.agg(try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0]
            or 0.0
        )
        # Cap the prior so that a host is rejected only on its own labels, however bad the other hosts are.
        purity = _smoothed_purity(
            lit(min(global_bad_rate, settings.reject_at / 2)), settings
        ).alias("purity")
        roots = with_group_aggregates(
            shapes, ["host"], purity, F.sum("n_labelled").alias("evidence")
        )
        frontier = roots.withColumns({"template": lit(""), "depth": lit(0)})
        leaves = []
        while not leaves or not frontier.isEmpty():
            routed = spool(
                _descend(frontier, _find_significant_branches(frontier, settings))
            )
            scored = spool(_with_purity(routed, settings))
            leaves.append(scored.filter("is_leaf"))
            frontier = scored.filter("not is_leaf")
        template = expr("coalesce(nullif(template, ''), '/') as template")
        return union_all(leaves).select("host", "shape", template, "purity")

    return spool_result(urls.sparkSession, build_templates)


def is_low_quality(
    html: Column | str, min_letters: int = 100, max_symbol_ratio: float = 0.1
) -> Column:
    """Heuristically label unrated pages: true if the visible text has few letters or many symbols. Null stays null."""
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", ""
    )
    n_letters = length(regexp_replace(visible_text, r"\P{L}++", ""))
    n_symbols = regexp_count(visible_text, lit(r"[#$%&*|!=~^@+]"))
    return (n_letters < min_letters) | (n_symbols > max_symbol_ratio * n_letters)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return one row per page with page_id, host, path, rule, verdict, template and purity.

    ``pages`` must have page_id and url columns. ``is_bad`` is the page's label, or null if unlabelled. The longest
    matching rule sets the verdict; without a match, it is ``block`` for a rejected template and ``allow`` otherwise.
    """
    parsed = pages.select(
        "page_id", *extract_host_and_path("url"), is_bad.cast("boolean").alias("is_bad")
    )
    urls = spool(parsed.withColumn("shape", path_shape(col("path"))))
    template_verdict = when(col("purity") >= settings.reject_at, BLOCK).otherwise(ALLOW)
    return (
        LookupTable(learn_templates(urls, settings))
        .join_to(urls, ["host", "shape"])
        .withColumn("ruling", longest_matching_rule(rules))
        .withColumn("verdict", coalesce("ruling.verdict", template_verdict))
        .select(
            "page_id", "host", "path", "ruling.rule", "verdict", "template", "purity"
        )
    )
