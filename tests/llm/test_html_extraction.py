"""Tests for main text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter

import pytest

from ebbwatch.llm.html_blocks import read_blocks
from ebbwatch.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ebbwatch.llm.queries import page_main_texts, read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import records

PAGE_SCHEMA = "page_id long, html string"


@pytest.fixture(scope="module")
def field(spark, data_dir):
    return train_extractor(label_by_markup(read_table(spark, data_dir, "pages")))


def main_text(model, page):
    blocks = read_blocks(page)
    return " ".join(
        block.text
        for block, is_content in zip(blocks, model.labels([blocks])[0])
        if is_content
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b>c<br>d</p><p> e \n f&nbsp;&amp;lt;&#233;",
            ["abc d", "e f &lt;é"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><ul><li>d<li>e</ul>",
            ["b", "d", "e"],
        ),
        ("<P title='a>b'>1 < 2</div></P><![weird]>x<a href='cut", ["1 < 2", "x"]),
        ("a<script>never closed", ["a"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
    ],
)
def test_read_blocks_returns_leaf_block_text(page, blocks):
    assert [block.text for block in read_blocks(page)] == blocks


@pytest.mark.parametrize(
    "layout",
    [
        "<header>{x}</header><article><p>{a}</p><div class='ad'><p>{x}</p></div><p>{b}</p></article><aside>{x}</aside>",
        "<article><p>{a}<p>{b}<section id='comments'><article><p>{x}</p></article></section></article><p>{x}",
        "<div class='cookieNotice'><p>{x}</div><div class='post has-sidebar'>{a}<br>{b}</div><form><p>{x}</form>",
        "<form><main><table><tr><td>{a}<td>{b}</table></main></form><div role='contentinfo'>{x}</div>",
        "<div><ul><li><a>One</a><li><a>Two</a></ul></div><div><p>{a}</p><p>{b}</p></div><div>&copy; Nobody</div>",
    ],
)
def test_extracts_main_text_from_unseen_layouts(field, layout):
    texts = {name: generate_text(name, 40) for name in "abx"}
    assert main_text(field, layout.format(**texts)) == "{a} {b}".format(**texts)


def test_training_learns_patterns_not_covered_by_prior(spark):
    def make_labelled_page(seed):
        """Return a page and its labels, where only blockquote tags distinguish content from boilerplate."""
        rng = random.Random(seed)
        labels = (
            [False] * rng.randint(1, 5)
            + [True] * rng.randint(1, 8)
            + [False] * rng.randint(1, 5)
        )
        paragraphs = (
            f"<p>{generate_text(rng.random(), rng.randint(5, 60))}</p>" for _ in labels
        )
        blocks = (
            f"<blockquote>{text}</blockquote>" if is_content else text
            for text, is_content in zip(paragraphs, labels)
        )
        return "".join(blocks), labels

    invalid_rows = [(None, None), ("<p>a", [True, True]), ("<p>a", [None])]
    model = train_extractor(
        table(
            spark,
            [*map(make_labelled_page, range(40)), *invalid_rows],
            "html string, labels array<boolean>",
        )
    )
    pages, labels = zip(*map(make_labelled_page, range(40, 70)))
    assert [
        predicted.tolist() for predicted in model.labels(list(map(read_blocks, pages)))
    ] == list(labels)
    assert model.switch_penalty > 0


def test_handles_edge_case_pages(spark, field):
    long_text = generate_text(1, 50_000)
    expected_texts = {
        None: "",
        "": "",
        "<nav>only</nav>": "",
        f"<article>{long_text}": long_text,
        "<main>" + "<div>" * 9000 + "é😀": "é😀",
    }
    rows = [(None, page) for page in expected_texts] * 2
    actual = records(
        extract_main_text(
            with_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text"), field
        )
    )
    assert Counter((row["html"], row["text"], row["n_chars"]) for row in actual) == {
        (page, text, len(text)): 2 for page, text in expected_texts.items()
    }
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    model = train_extractor(label_by_markup(pages_df))
    assert model.weights == PRIOR_WEIGHTS
    assert extract_main_text(pages_df, model).collect() == []


def test_query_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_main_texts(spark, data_dir).collect()
    } == expected
