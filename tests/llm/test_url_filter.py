"""Tests for URL filter rules and path templates on synthetic URLs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from ebbwatch.llm.queries import URL_RULES, url_verdicts
from ebbwatch.llm.queries_sql import URL_RULE_MATCHES
from ebbwatch.llm.url_filter import has_word, classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, physical_plan, records

URL_SCHEMA = "url string, bad boolean"


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    slugs = [generate_text(seed, 3).replace(" ", "-") for seed in range(40)]

    def make_url_rows(url_template, is_bad, num_labelled=30):
        return [
            (url_template.format(n=n, slug=slug), is_bad if n < num_labelled else None)
            for n, slug in enumerate(slugs)
        ]

    rows = make_url_rows("http://a.test/tag/{slug}", True) + make_url_rows(
        "http://a.test/news/{n}.html", False
    )
    rows += make_url_rows("http://b.test/tag/{slug}", False) + make_url_rows(
        "http://c.test/tag/{slug}", True, num_labelled=1
    )
    for language, num_labelled in {"en": 5, "fr": 5, "de": 0}.items():
        rows += make_url_rows(f"http://d.test/{language}/{{n}}", True, num_labelled)
    predictions = (
        classify_urls(table(spark, rows, URL_SCHEMA), col("bad"))
        .where("bad IS NULL")
        .collect()
    )
    assert {(row.host, row.template, row.verdict) for row in predictions} == {
        ("a.test", "/tag/*", "block"),
        ("a.test", "/news/{n}.html", "allow"),
        ("b.test", "/tag/*", "allow"),
        ("c.test", "/tag/*", "allow"),
        ("d.test", "/*/{n}", "block"),
    }
    assert next(
        row.purity for row in predictions if row.host == "d.test"
    ) == pytest.approx((10 + 4 * 10.8 / 14) / 14)


def test_applies_rules_and_handles_edge_case_urls(spark, as_if_large):
    deep_path = "/x" * 20_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
        "HTTP://WWW.Éx.EXAMPLE.org/es/a#b": (
            "www.Éx.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/\n": ("example.org", "/ES/\n", "org/", "allow"),
        "http://example.org/en/19?x": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        f"http://a.com:80{deep_path}": ("a.com:80", deep_path, None, "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(url, None) for url in expected] * 2, URL_SCHEMA), "host", "shape"
    )
    actual = records(
        classify_urls(pages_df, when(has_word(col("url")), True), URL_RULES)
    )
    result_counts = Counter(
        (row["url"], (row["host"], row["path"], row["rule"], row["verdict"]))
        for row in actual
    )
    assert result_counts == dict.fromkeys(expected.items(), 2)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [], URL_SCHEMA), col("bad")).collect() == []


def test_query_applies_rules_without_python_udfs(spark, data_dir):
    result_df = url_verdicts(spark, data_dir)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_matches_sql(
        result_df,
        URL_RULE_MATCHES,
        data_dir,
        unstated=["verdict", "template", "purity"],
    )
    blocked_by_template = (
        result_df.where("rule IS NULL AND verdict = 'block'")
        .select(has_word(col("host")))
        .collect()
    )
    assert blocked_by_template and all(row[0] for row in blocked_by_template)
