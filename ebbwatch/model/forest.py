"""A random forest stored as a node table and broadcast to executors for inference."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from ebbwatch import schema
from ebbwatch.functions.quoting import literal
from ebbwatch.model import tree_walk
from ebbwatch.operators.columns import project, passthrough_columns
from ebbwatch.operators.features import feature_array
from ebbwatch.session import materialize

# Pickle tree_walk by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(tree_walk)

# About 100 MB in each Python worker.
MAX_BROADCAST_NODES = 2_000_000

_CHURN_PROBABILITY_SQL = "class_1_count / (class_0_count + class_1_count)"
_NUM_FEATURES = len(schema.FEATURES)

log = logging.getLogger(__name__)


class Forest:
    """An ensemble of decision trees whose nodes reference model features by name.

    A row takes the left branch when its feature value is at most the threshold. Its churn probability
    is the mean leaf churn rate across all trees. Trees are broadcast to avoid shuffling the input.
    A forest with more than `max_broadcast_nodes` nodes is evaluated in multiple passes,
    one group of whole trees at a time.
    """

    def __init__(
        self, nodes_df: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ):
        self.nodes = nodes_df
        known_features_sql = ", ".join(map(literal, schema.FEATURES))
        tree_stats = nodes_df.groupBy("tree_id").agg(
            expr("count(*) AS size"),
            expr("count_if(node_depth = 0) AS roots"),
            expr(
                f"max({_CHURN_PROBABILITY_SQL}) FILTER (WHERE node_depth = 0) AS root_share"
            ),
            expr(
                f"bool_or(feature_name NOT IN ({known_features_sql})) AS has_unknown_feature"
            ),
        )
        tree_stats = sorted(tree_stats.collect())
        if not tree_stats:
            raise ValueError("The model has no trees")
        for tree in tree_stats:
            if tree.has_unknown_feature:
                raise ValueError(
                    f"Tree {tree.tree_id} splits on a feature that the feature table does not have"
                )
            if tree.roots != 1:
                raise ValueError(f"Tree {tree.tree_id} has {tree.roots} roots")
            if tree.size > max_broadcast_nodes:
                raise ValueError(
                    f"Tree {tree.tree_id} has {tree.size} nodes; raise max_broadcast_nodes"
                )
        self.tree_count = len(tree_stats)
        self.base_probability = sum(tree.root_share for tree in tree_stats) / len(
            tree_stats
        )
        self._tree_ids = [tree.tree_id for tree in tree_stats]
        self._groups = _group_by_size_limit(
            [tree.size for tree in tree_stats], max_broadcast_nodes
        )
        self._whole: Broadcast | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted class and the probability of each class."""
        churn_expr = "_probabilities[0]"
        score_exprs = {
            schema.PREDICTION: f"CAST({churn_expr} > 0.5 AS INT)",
            schema.STAY_PROBABILITY: f"1 - {churn_expr}",
            schema.CHURN_PROBABILITY: churn_expr,
        }
        return project(
            self.score_by_size(df, [self.tree_count], "_probabilities"),
            passthrough_columns(df.columns) | score_exprs,
        )

    def score_by_size(
        self, df: DataFrame, sizes: Sequence[int], output_column: str
    ) -> DataFrame:
        """Add an array of churn probabilities from the first n trees, for each n in `sizes` (must be ascending)."""
        summed_df = self._sum_over_trees(
            df, partial(tree_walk.vote_sums, sizes=list(sizes))
        )
        means_sql = ", ".join(
            f"_sums[{index}] / {size}" for index, size in enumerate(sizes)
        )
        return summed_df.withColumn(output_column, expr(f"array({means_sql})")).drop(
            "_sums"
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the churn probability and the features with the highest and lowest contributions.

        Along each decision path, the change in churn rate from parent to child is attributed to the
        split feature. `base_probability` and the 42 `contributions` sum to the churn probability.
        """
        contributions_sql = ", ".join(
            f"_sums[{index}] / {self.tree_count}" for index in range(_NUM_FEATURES)
        )
        explanation_exprs = {
            "base_probability": literal(self.base_probability),
            schema.CHURN_PROBABILITY: f"_sums[{_NUM_FEATURES}] / {self.tree_count}",
            "contributions": f"array({contributions_sql})",
        }
        contributions_df = project(
            self._sum_over_trees(df, tree_walk.credit_sums),
            passthrough_columns(df.columns) | explanation_exprs,
        )
        feature_names_sql = f"array({', '.join(map(literal, schema.FEATURES))})"
        top_feature_exprs = {}
        for direction, contribution_expr in (
            ("raising", "array_max(contributions)"),
            ("lowering", "array_min(contributions)"),
        ):
            top_feature_exprs[f"{direction}_feature"] = (
                f"{feature_names_sql}[array_position(contributions, {contribution_expr}) - 1]"
            )
            top_feature_exprs[f"{direction}_contribution"] = contribution_expr
        return project(
            contributions_df,
            passthrough_columns(contributions_df.columns) | top_feature_exprs,
        )

    def recount(self, labeled_df: DataFrame) -> DataFrame:
        """Return the nodes with class counts recomputed from labeled data, plus `saved_share` and `new_share`.

        Counts are pre-aggregated per partition, so only the partial counts are shuffled.
        """
        examples_df = labeled_df.selectExpr(feature_array(), schema.LABEL)
        count_dfs = []
        for trees_bc in self._broadcasts():
            partial_counts_df = examples_df.mapInArrow(
                lambda batches, trees_bc=trees_bc: tree_walk.count_classes_per_node(
                    trees_bc.value, batches, _NUM_FEATURES
                ),
                "node_id long, class_0_count long, class_1_count long",
            )
            totals_df = partial_counts_df.groupBy("node_id").agg(
                F.sum("class_0_count").alias("stayers"),
                F.sum("class_1_count").alias("churners"),
            )
            count_dfs.append(
                totals_df if len(self._groups) == 1 else materialize(totals_df)
            )
        update_exprs = {
            "class_0_count": "coalesce(stayers, 0)",
            "class_1_count": "coalesce(churners, 0)",
            "saved_share": _CHURN_PROBABILITY_SQL,
            "new_share": f"coalesce(churners / (stayers + churners), {_CHURN_PROBABILITY_SQL})",
        }
        joined_df = self.nodes.join(
            reduce(DataFrame.union, count_dfs), "node_id", "left"
        )
        return project(
            joined_df, passthrough_columns(schema.NODE_SCHEMA.names) | update_exprs
        )

    def _sum_over_trees(
        self, df: DataFrame, traverse_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Add the `_sums` array column: the element-wise sum of `traverse_fn` results across tree groups."""
        missing_features = [name for name in schema.FEATURES if name not in df.columns]
        if missing_features:
            raise ValueError(
                f"The rows lack the features {', '.join(missing_features)}"
            )
        for index, trees_bc in enumerate(self._broadcasts()):
            df = df.withColumn(
                "_latest", _as_udf(traverse_fn, trees_bc)(expr(feature_array()))
            )
            sum_expr = (
                "zip_with(_sums, _latest, (so_far, more) -> so_far + more)"
                if index
                else "_latest"
            )
            df = df.withColumn("_sums", expr(sum_expr)).drop("_latest")
            if len(self._groups) > 1:
                df = materialize(df)
        return df

    def _broadcasts(self) -> Iterator[Broadcast]:
        """Yield one broadcast per tree group. With multiple groups, each is destroyed when the iterator advances."""
        if len(self._groups) == 1:
            self._whole = self._whole or self._broadcast(self._groups[0])
            yield self._whole
            return
        for group in self._groups:
            trees_bc = self._broadcast(group)
            yield trees_bc
            trees_bc.destroy()

    def _broadcast(self, group: range) -> Broadcast:
        nodes_df = self.nodes.filter(
            f"tree_id BETWEEN {self._tree_ids[group[0]]} AND {self._tree_ids[group[-1]]}"
        )
        return self.nodes.sparkSession.sparkContext.broadcast(
            _flatten_nodes(nodes_df.toArrow(), group.start)
        )


def _group_by_size_limit(sizes: Sequence[int], limit: int) -> list[range]:
    """Split the indices of `sizes` into contiguous ranges, each with a total size of at most `limit`."""
    groups, start, group_size = [], 0, 0
    for index, size in enumerate(sizes):
        if group_size + size > limit:
            groups.append(range(start, index))
            start, group_size = index, 0
        group_size += size
    return [*groups, range(start, len(sizes))]


def _as_udf(traverse_fn: Callable[..., np.ndarray], trees_bc: Broadcast) -> Callable:
    @arrow_udf("array<double>")
    def walk_trees(features: pa.Array) -> pa.Array:
        sums = traverse_fn(trees_bc.value, tree_walk.as_matrix(features, _NUM_FEATURES))
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a filter on its result.
    return walk_trees.asNondeterministic()


def _flatten_nodes(nodes: pa.Table, first_tree_index: int) -> SimpleNamespace:
    """Convert a node table to the flat arrays used by `tree_walk`."""
    nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
    node_ids = nodes["node_id"].combine_chunks()
    split_fields = np.column_stack(
        [
            pc.index_in(nodes["feature_name"], pa.array(schema.FEATURES)).to_numpy(),
            nodes["threshold"].to_numpy(),
            pc.index_in(nodes["left_id"], node_ids).to_numpy(),
            pc.index_in(nodes["right_id"], node_ids).to_numpy(),
        ]
    )
    is_present = ~np.isnan(split_fields)
    is_internal = is_present.all(axis=1)
    if malformed_count := np.count_nonzero(is_present.any(axis=1) & ~is_internal):
        log.warning(
            "%d nodes lack part of their split; they are taken as leaves with their own counts",
            malformed_count,
        )

    children = np.where(
        is_internal[:, None], split_fields[:, 2:], np.arange(len(nodes))[:, None]
    ).astype(np.intp)
    roots = np.flatnonzero(nodes["node_depth"].to_numpy() == 0)
    tree_indices = np.unique(nodes["tree_id"].to_numpy(), return_inverse=True)[1]
    depths = np.zeros(len(roots), int)
    for depth, parents in enumerate(tree_walk.iter_internal_levels(children, roots), 1):
        depths[tree_indices[parents]] = depth
    retained_counts = nodes["class_0_count"].to_numpy()
    churned_counts = nodes["class_1_count"].to_numpy()
    unique_splits, split_indices = np.unique(
        np.where(is_internal[:, None], split_fields[:, :2], 0),
        axis=0,
        return_inverse=True,
    )
    return SimpleNamespace(
        node_ids=node_ids.to_numpy(),
        features=unique_splits[:, 0].astype(np.intp),
        thresholds=unique_splits[:, 1],
        test_of=split_indices,
        children=children,
        share=churned_counts / (retained_counts + churned_counts),
        roots=roots,
        depths=depths,
        leaves=np.split(
            np.flatnonzero(~is_internal),
            np.bincount(tree_indices[~is_internal]).cumsum()[:-1],
        ),
        spans=[
            range(*bounds)
            for bounds in pairwise([0, *np.bincount(tree_indices).cumsum()])
        ],
        first_position=first_tree_index,
    )
