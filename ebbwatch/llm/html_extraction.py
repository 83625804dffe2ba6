"""Extract the main text of web pages using a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled as article or non-article. Its article score is the sum of the weights of its ancestor and
text features, and each label change along the page incurs a learned penalty. With two labels, this penalty and the
first- and last-block features can express any transition weights. Viterbi decoding finds the best label sequence.

If no labelled data is available, `label_by_markup` derives weak labels from pages with explicit article markers.
Training also includes a copy of each page with those markers masked, so the model generalizes to unmarked pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, xxhash64

from ebbwatch.llm.arrays import lengths_to_offsets, run_start_mask, segment_reduce
from ebbwatch.llm.chains import TimeMajorOrder, forward_backward, viterbi
from ebbwatch.llm.descent import nesterov_descent
from ebbwatch.llm.frames import (
    add_text_columns,
    column,
    in_hash_sample,
    map_batches,
    text_column,
)
from ebbwatch.llm.html_blocks import UNMARKED, Block, read_blocks

# Weights are regularized towards these priors (0 if unlisted), which also cover markup not seen in training.
PRIOR_WEIGHTS = {
    "zone:article": 12.0,
    "zone:outside": -10.0,
    "zone:furniture": -16.0,
    "links:most": -3.0,
    "links:none": 0.5,
    "ends:sentence": 0.5,
    "copyright": -2.0,
}
PRIOR_SWITCH_PENALTY = 0.5

_SECTION_TAGS = frozenset("article aside footer form header main nav section".split())
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# The strongest marker covering at least this fraction of marked text identifies the article; smaller ones are teasers.
_ARTICLE_SHARE = 0.2
# Maximum blocks per training chain. Pages are split so that a very large page cannot stall training.
_BLOCKS_PER_CHAIN = 64
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class BlockCRF:
    weights: Mapping[str, float]
    switch_penalty: float

    def labels(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Predict a boolean mask of article blocks for each page."""
        get_weight = self.weights.get
        scores = np.array(
            [
                sum(map(get_weight, names, repeat(0.0)))
                for page in pages
                for names in extract_block_features(page)
            ]
        )
        offsets = lengths_to_offsets(np.array([len(page) for page in pages], int))
        order = TimeMajorOrder(offsets)
        best_path = viterbi(
            order,
            np.stack([np.zeros(len(scores)), scores[order.position]]),
            self.switch_penalty,
        )
        return np.split(best_path == 1, offsets[1:])[:-1]


def classify_zones(blocks: Sequence[Block]) -> list[str]:
    """Classify blocks by markup as "furniture" (boilerplate), "article", "outside" or "unmarked" (no article found)."""
    chars_by_level = Counter()
    for block in blocks:
        if block.setting.article != UNMARKED and not block.setting.furniture:
            chars_by_level[block.setting.article] += len(block.text)
    article_level = max(
        (
            level
            for level, size in chars_by_level.items()
            if size >= _ARTICLE_SHARE * chars_by_level.total()
        ),
        default=UNMARKED,
    )

    def classify_block(block: Block) -> str:
        if block.setting.furniture:
            return "furniture"
        if article_level == UNMARKED:
            return "unmarked"
        return "article" if block.setting.article >= article_level else "outside"

    return [classify_block(block) for block in blocks]


def extract_block_features(
    blocks: Sequence[Block], hide_marks: bool = False
) -> list[list[str]]:
    """Return each block's feature names. With `hide_marks`, treat all section elements as plain `div` elements."""
    features = []
    for block, zone in zip(blocks, classify_zones(blocks)):
        parent, ancestors = block.setting.parent, block.setting.ancestors
        if hide_marks:
            zone = "unmarked"
            parent = "div" if parent in _SECTION_TAGS else parent
            ancestors = ancestors - _SECTION_TAGS | {"div"}
        names = [
            "bias",
            f"zone:{zone}",
            f"parent:{parent}",
            f"length:{min(len(block.text).bit_length(), 10)}",
            f"links:{'none' if not block.link_share else 'some' if block.link_share < 0.5 else 'most'}",
            f"ends:{'sentence' if block.text.endswith(_SENTENCE_ENDS) else 'open'}",
            *(f"in:{tag}" for tag in sorted(ancestors)),
        ]
        features.append([*names, "copyright"] if "©" in block.text else names)
    if features:
        features[0].append("first")
        features[-1].append("last")
    return features


def label_by_markup(
    pages: DataFrame, html: str = "html", max_pages: int = 1000
) -> DataFrame:
    """Hash-sample up to about `max_pages` pages and return (html, per-block labels) for those with article markers."""

    def label_blocks(html_docs: pa.Array) -> list:
        return [
            [
                [zone == "article" for zone in classify_zones(read_blocks(page))]
                for page in html_docs.to_pylist()
            ]
        ]

    sample = pages.filter(
        in_hash_sample(pages, max_pages / max(pages.count(), 1))
    ).select(column(html).alias("html"))
    return add_text_columns(
        sample, "html", "labels array<boolean>", label_blocks
    ).filter(array_contains("labels", True))


def train_extractor(labelled_pages: DataFrame, max_chains: int = 2000) -> BlockCRF:
    """Train the CRF on (html, labels) rows, where `labels` flags the article blocks in `read_blocks(html)`.

    Pages are split into chains of blocks, which are deduplicated and sampled by hash down to `max_chains`.
    Pages without exactly one label per block are skipped. If no training data remains, the prior weights are used.
    """
    pages = labelled_pages.select(text_column("html").alias("html"), "labels")
    chains = map_batches(
        pages,
        "features array<array<string>>, labels array<boolean>",
        _build_training_chains,
    ).distinct()
    chains = chains.orderBy(xxhash64("features", "labels")).limit(max_chains).toArrow()
    if not len(chains):
        return BlockCRF(PRIOR_WEIGHTS, PRIOR_SWITCH_PENALTY)

    block_features = pc.list_flatten(chains["features"]).combine_chunks()
    encoded = block_features.flatten().dictionary_encode()
    feature_names = encoded.dictionary.to_pylist()
    feature_ids = encoded.indices.to_numpy().astype(np.intp)
    feature_counts = pc.list_value_length(block_features).to_numpy()
    labels = pc.list_flatten(chains["labels"]).to_numpy()
    chain_offsets = lengths_to_offsets(
        pc.list_value_length(chains["labels"]).to_numpy()
    )
    feature_offsets = lengths_to_offsets(feature_counts)
    order = TimeMajorOrder(chain_offsets)
    num_switches = np.count_nonzero(run_start_mask(labels, chain_offsets)) - len(chains)
    prior = np.array(
        [
            *(PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names),
            PRIOR_SWITCH_PENALTY,
        ]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        """Return the per-block negative log-likelihood gradient (expected minus observed counts) plus the L2 term."""
        scores = segment_reduce(weights.take(feature_ids), feature_offsets)[
            order.position
        ]
        transitions = np.exp(-weights[-1] * (1 - np.eye(2)))
        marginals, transition_counts = forward_backward(
            order, np.exp(np.outer(scores, [-0.5, 0.5])), np.ones(2), transitions
        )
        errors = order.restore(marginals[:, 1]) - labels
        feature_gradient = np.bincount(
            feature_ids, np.repeat(errors, feature_counts), len(feature_names)
        )
        return np.append(
            feature_gradient,
            num_switches - transition_counts[0, 1] - transition_counts[1, 0],
        ) / len(labels) + _L2_PENALTY * (weights - prior)

    *weights, switch_penalty = nesterov_descent(
        compute_gradient, prior, rate=0.5, steps=80
    ).tolist()
    return BlockCRF(
        PRIOR_WEIGHTS | dict(zip(feature_names, weights)), max(switch_penalty, 0.0)
    )


def extract_main_text(
    pages: DataFrame, model: BlockCRF, html: str = "html"
) -> DataFrame:
    """Add `text` (the article blocks joined by single spaces) and `n_chars` (its length in code points).

    Pages that are null, empty or have no article get an empty string. There is no limit on page size or nesting
    depth, and malformed HTML is parsed on a best-effort basis. On a tie, a block takes the next block's label, or
    is excluded if it is the last. Duplicate rows are preserved, empty input produces empty output, and existing
    columns with the same names as the outputs are replaced.
    """

    def extract_batch(html_docs: pa.Array) -> tuple:
        page_blocks = [read_blocks(page) for page in html_docs.to_pylist()]
        articles = map(compress, page_blocks, model.labels(page_blocks))
        texts = [" ".join(block.text for block in article) for article in articles]
        return texts, [len(text) for text in texts]

    return add_text_columns(pages, html, "text string, n_chars long", extract_batch)


def _build_training_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for page in chain.from_iterable(batch.to_pylist() for batch in batches):
        blocks, labels = read_blocks(page["html"]), page["labels"] or []
        if len(labels) == len(blocks) and None not in labels:
            spans = [
                slice(start, start + _BLOCKS_PER_CHAIN)
                for start in range(0, len(blocks), _BLOCKS_PER_CHAIN)
            ]
            variants = extract_block_features(blocks), extract_block_features(
                blocks, hide_marks=True
            )
            yield [features[span] for features in variants for span in spans], [
                labels[span] for span in spans
            ] * len(variants)
