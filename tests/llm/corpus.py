"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string

from pyspark.sql.functions import count_if

from ebbwatch.operators.columns import create_summary_table

DOCUMENT_SCHEMA = "doc_id long, text string"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "digest",
    "node",
    "pool",
    "place",
    "serial",
    "_part",
    "_salt",
    "a.b",
    "x`y",
)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_summary_table(spark, list(rows), schema)


def with_conflicting_columns(df, *output_columns):
    """Add a map column, plus CONFLICTING_COLUMNS and `output_columns` with their own names as values."""
    exprs = (
        f"'{name}' AS `{name.replace('`', '``')}`"
        for name in (*CONFLICTING_COLUMNS, *output_columns)
    )
    return df.selectExpr("*", "map('k', 1) AS extra", *exprs)


def assert_conflicting_columns_preserved(result):
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(
    seed,
    num_words,
    syllables=(
        "ta",
        "ren",
        "ol",
        "mi",
        "sun",
        "ke",
        "dor",
        "a",
        "li",
        "pon",
        "es",
        "vu",
    ),
):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words, at_boundary = [], True
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if at_boundary else word
        at_boundary = rng.random() < 0.1 or i == num_words - 1
        words.append(word + "." * at_boundary)
    return " ".join(words)


def edge_case_documents():
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, many-word and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "12 34 !!"),
        (904, generate_text(904, 60_000)),
        (905, "x" * 200_000),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(907, 40)),
        (None, generate_text(908, 40)),
        (None, None),
    ]


def brute_force_components(ids, has_edge):
    """For each node, return the minimum ID in its connected component and its degree."""
    adjacency = [
        [j for j in range(len(ids)) if i != j and has_edge(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for start in range(len(ids)):
        visited, frontier = {start}, {start}
        while frontier := {j for i in frontier for j in adjacency[i]} - visited:
            visited |= frontier
        results.append(
            (
                min((ids[i] for i in visited if ids[i] is not None), default=None),
                len(adjacency[start]),
            )
        )
    return results


def spy_on(monkeypatch, module, name):
    """Patch a module's function to record its return values, and return the list that collects them."""
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def count_comparisons(tiles, *keys):
    """Count the (`home`, `partner`) candidate pairs, summed over all tiles."""
    pair_count = count_if("home") * count_if("partner")
    return sum(
        row.pairs
        for row in tiles.groupBy(*keys, "tile").agg(pair_count.alias("pairs")).collect()
    )
