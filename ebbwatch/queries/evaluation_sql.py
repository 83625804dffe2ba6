"""DuckDB reference SQL for the expected results of the `evaluation` queries."""

from ebbwatch import schema
from ebbwatch.queries import shared_sql as sql

_SCORED_PREDICTIONS = f"SELECT *, churn_probability_class_1 AS score FROM event_predictions WHERE {sql.SCORE} IS NOT NULL"
_SEGMENT_ROWS = f"""
SELECT 'all' AS segment, score, customer_status FROM scored
UNION ALL {sql.union_all("SELECT '@', score, customer_status FROM scored WHERE @ = 1", schema.FLAGS)}
"""

SEGMENT_AUCS = f"""
WITH scored AS MATERIALIZED ({_SCORED_PREDICTIONS})
SELECT segment, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT unnest({["all", *schema.FLAGS]}) AS segment) LEFT JOIN ({sql.auc(_SEGMENT_ROWS, "segment")}) USING (segment)
"""

ROC_POINTS = f"""
SELECT row_number() OVER (ORDER BY score DESC) AS point_no, score AS threshold, true_positives, false_positives,
    true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_rate
FROM (
    SELECT DISTINCT score, count(*) FILTER (customer_status = 1) OVER (ORDER BY score DESC) AS true_positives,
        count(*) FILTER (customer_status = 0) OVER (ORDER BY score DESC) AS false_positives
    FROM ({_SCORED_PREDICTIONS})
)
"""

_DAY = f"{sql.to_date('uploaded_date')} AS event_date"

DAILY_CONFUSION = f"""
SELECT {_DAY},
    count(*) FILTER (churn_prediction = 1 AND customer_status = 1) AS true_positives,
    count(*) FILTER (churn_prediction = 1 AND customer_status = 0) AS false_positives,
    count(*) FILTER (churn_prediction = 0 AND customer_status = 1) AS false_negatives,
    count(*) FILTER (churn_prediction = 0 AND customer_status = 0) AS true_negatives,
    count({sql.SCORE}) AS scored_rows
FROM event_predictions GROUP BY 1
"""

# Exact baseline for the approximate daily AUC.
EXACT_DAILY_AUCS = f"SELECT event_date, auc FROM ({sql.auc(f'SELECT *, {_DAY} FROM ({_SCORED_PREDICTIONS})', 'event_date')})"

DECILE_LIFT = f"""
SELECT *, churners / row_count AS churn_rate,
    churners / row_count / nullif(sum(churners) OVER () / sum(row_count) OVER (), 0) AS lift,
    sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS captured_share
FROM (
    SELECT decile, count(*) AS row_count, count(*) FILTER (customer_status = 1) AS churners,
        avg(score) AS mean_probability
    FROM (SELECT *, CAST(ntile(10) OVER (ORDER BY score DESC, row_id) AS INTEGER) AS decile FROM ({_SCORED_PREDICTIONS}))
    GROUP BY decile
)
"""

_SCORES_BY_SIZE = sql.with_tree_traversal(
    "SELECT * FROM event_features",
    """
    SELECT n_trees, customer_status, round(avg(share), 9) AS score
    FROM walk JOIN nodes USING (node_id) JOIN input USING (input_no) JOIN trees USING (tree_id)
        JOIN sizes ON place <= n_trees
    WHERE is_leaf GROUP BY n_trees, input_no, customer_status""",
)

QUALITY_BY_FOREST_SIZE = f"""
WITH trees AS (
    SELECT DISTINCT tree_id, CAST(dense_rank() OVER (ORDER BY tree_id) AS INTEGER) AS place FROM forest_nodes
),
sizes AS (SELECT place AS n_trees FROM trees WHERE place IN (1, 2, 5, 10, 20, 50, (SELECT max(place) FROM trees))),
scores AS MATERIALIZED ({_SCORES_BY_SIZE})
SELECT n_trees, auc, avg(pow(score - customer_status, 2)) AS brier_score,
    count(*) FILTER (score > 0.5) AS predicted_churners,
    count(*) FILTER (CAST(score > 0.5 AS INTEGER) = customer_status) AS correct_rows
FROM sizes LEFT JOIN scores USING (n_trees) LEFT JOIN ({sql.auc("SELECT * FROM scores", "n_trees")}) USING (n_trees)
GROUP BY n_trees, auc
"""

_STORED_PREDICTIONS = f"""
SELECT {sql.FEATURES}, customer_status, churn_prediction AS old_prediction, {sql.SCORE} AS old_probability
FROM event_predictions
"""

PREDICTION_CHANGES = f"""
SELECT old_prediction, churn_prediction AS new_prediction, count(*) AS row_count,
    count(*) FILTER (customer_status = 1) AS churners, avg(churn_probability_class_1) AS mean_new_probability,
    avg(old_probability) AS mean_old_probability,
    avg(abs(churn_probability_class_1 - old_probability)) AS mean_absolute_change
FROM ({sql.score_features(_STORED_PREDICTIONS)}) GROUP BY 1, 2
"""

_UNPIVOTED_FEATURES = sql.union_all(
    "SELECT '@' AS feature_name, CAST(@ AS DOUBLE) AS score, customer_status FROM event_features",
    schema.FEATURES,
)
_DISTINCT_VALUES = sql.union_all(
    "SELECT '@' AS feature_name, count(DISTINCT @) AS distinct_values FROM event_features",
    schema.FEATURES,
)

FEATURE_AUCS = f"""
SELECT feature_name, distinct_values, auc
FROM ({_DISTINCT_VALUES}) LEFT JOIN ({sql.auc(_UNPIVOTED_FEATURES, "feature_name")}) USING (feature_name)
"""
