"""URL filtering by rules and learned per-host path templates, using only native Spark expressions.

Each host's paths form a tree. Segments that vary from page to page become wildcards, and sibling branches
whose labels do not differ significantly are merged. Each path from the root is then a template, which is
blocked if its labelled URLs are mostly bad. This propagates a few labels to many URLs.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from ebbwatch.llm.frames import column, nest_columns, unnest_columns
from ebbwatch.operators.joins import lookup_join
from ebbwatch.session import stored

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Keywords found in the URLs of gambling, pharmacy spam, adult and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Anything beyond this depth is left unsplit in the last path segment.
_MAX_PATH_DEPTH = 16
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    # A segment becomes a wildcard if fewer than this many of the host's URLs have it at the same depth.
    min_support: int = 3
    # A branch is not merged if its bad-label rate is at least this many standard errors from its siblings' rate.
    significance: float = 2.0
    # Pseudo-count that shrinks a template's bad-label rate towards its host's, and the host's towards `prior`.
    smoothing: float = 4.0
    prior: float = 0.2
    # A template is blocked if its smoothed bad-label rate is at or above this threshold.
    reject_from: float = 0.7


def has_word(url: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return whether the URL contains any of `words` with no adjacent letter, ignoring case."""
    return (
        url.rlike(f"(?i)(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])")
        if words
        else lit(False)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` (the template's smoothed bad-label rate).

    The longest matching rule determines the verdict, with ties broken by list order. If none matches, the template
    is used. `is_bad` labels rows known to be good or bad; null labels fall back to the matching rule's verdict.

    A URL that is null or lacks `://` has an empty host and path. Long URLs are not truncated, and
    duplicate rows are counted individually and preserved. A host without labels is allowed. Empty input
    gives empty output, and existing output columns are overwritten.
    """
    host, path = (
        coalesce(regexp_extract(column(url_col), _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    normalised_path = regexp_replace(
        regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    parsed = nest_columns(pages, host=host, path=path, bad=is_bad.cast("boolean"))
    parsed = parsed.withColumns(
        {"shape": normalised_path, "fitting": _match_longest_rule(rules)}
    )

    label = coalesce("bad", col("fitting.verdict") == BLOCK)
    count_exprs = (
        count("*").alias("urls"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    path_counts = stored(parsed.groupBy("host", "shape").agg(*count_exprs))
    templates = _score_templates(
        _merge_similar_branches(_mask_rare_segments(path_counts, settings), settings),
        settings,
    )

    classified = lookup_join(parsed, templates, ["host", "shape"])
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    classified = classified.withColumns(
        {
            "rule": col("fitting.name"),
            "verdict": coalesce("fitting.verdict", template_verdict),
        }
    )
    return unnest_columns(
        classified, ["host", "path", "rule", "verdict", "template", "purity"]
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def _mask_rare_segments(path_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    segments = path_counts.select(
        "*", posexplode(split("shape", "/", _MAX_PATH_DEPTH)).alias("depth", "segment")
    )
    segment_keys = ["host", "depth", "segment"]
    frequent_segments = (
        segments.groupBy(*segment_keys)
        .agg(F.sum("urls").alias("support"))
        .filter(col("support") >= settings.min_support)
    )
    # Placeholder segments are already generic, so leave them unmasked to preserve any file extension.
    is_generic = col("segment").rlike(r"^(\{(n|id)\}(\.\w+)?)?$")
    return _reassemble_paths(
        lookup_join(segments, stored(frequent_segments), segment_keys),
        col("support").isNotNull() | is_generic,
    )


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    segments = paths.select("*", posexplode("segments").alias("depth", "segment"))
    segments = segments.withColumn(
        "parent", expr("array_join(slice(segments, 1, depth), '/')")
    ).drop("segments")
    parent_keys = ["host", "depth", "parent"]
    branch_stats = stored(
        segments.groupBy(*parent_keys, "segment").agg(*_label_totals())
    )
    parent_stats = stored(
        branch_stats.groupBy(*parent_keys).agg(
            count("*").alias("branches"), *_label_totals("fork_")
        )
    )

    # Two-proportion z-test of each branch against its siblings; null when either side has no labels.
    pooled_rate = try_divide("fork_bad", "fork_labelled")
    variance = (
        col("labelled")
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide("labelled", "fork_labelled"))
    )
    z_score = try_divide(
        F.abs(col("bad") - col("labelled") * pooled_rate), sqrt(variance)
    )
    unmerged = lookup_join(branch_stats, parent_stats, parent_keys).filter(
        (col("branches") == 1) | (z_score >= settings.significance)
    )
    unmerged = stored(
        unmerged.select(*parent_keys, "segment", lit(True).alias("apart"))
    )
    return _reassemble_paths(
        lookup_join(segments, unmerged, [*parent_keys, "segment"]), col("apart")
    )


def _reassemble_paths(segments: DataFrame, keep_condition: Column) -> DataFrame:
    """Collect segments into one row per host and normalised path, with wildcards where `keep_condition` is not met."""
    segment_struct = struct(
        "depth",
        when(keep_condition, col("segment")).otherwise(WILDCARD).alias("segment"),
    )
    ordered_segments = sort_array(collect_list(segment_struct))["segment"].alias(
        "segments"
    )
    return stored(
        segments.groupBy("host", "shape", "labelled", "bad").agg(ordered_segments)
    )


def _score_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smoothed_bad_rate(prior: Column | float) -> Column:
        return try_divide(
            col("bad") + settings.smoothing * prior,
            col("labelled") + settings.smoothing,
        )

    paths = paths.withColumn("template", array_join("segments", "/"))
    host_rates = stored(
        paths.groupBy("host")
        .agg(*_label_totals())
        .select("host", smoothed_bad_rate(settings.prior).alias("usual"))
    )
    templates = lookup_join(
        paths.groupBy("host", "template").agg(*_label_totals()), host_rates, ["host"]
    )
    template_rates = stored(
        templates.select(
            "host", "template", smoothed_bad_rate(col("usual")).alias("purity")
        )
    )
    return stored(
        lookup_join(
            paths.select("host", "shape", "template"),
            template_rates,
            ["host", "template"],
        )
    )


def _label_totals(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("labelled", "bad")]
