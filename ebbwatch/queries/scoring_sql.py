"""DuckDB reference SQL defining the expected results of the `scoring` queries."""

from ebbwatch import schema
from ebbwatch.queries import shared_sql as sql

_FEATURES = "SELECT * FROM event_features"
_HIGH_WATER_MARK = "(SELECT max(uploaded_date) FROM event_predictions)"
_AFTER_HIGH_WATER_MARK = f"{_FEATURES} WHERE {_HIGH_WATER_MARK} IS NULL OR event_timestamp > {_HIGH_WATER_MARK}"
_SINCE_MIDNIGHT = f"{_FEATURES} WHERE {_HIGH_WATER_MARK} IS NULL OR event_timestamp > {sql.floor_timestamp(_HIGH_WATER_MARK, 24 * 60)}"
_STORED_PREDICTION_COLUMNS = f"event_id, uploaded_date, {sql.SCORES}"
_NEW_PREDICTION_COLUMNS = f"event_id, event_timestamp AS uploaded_date, {sql.SCORES}"

# Excludes row IDs because they may be assigned in any order.
SCORED_FEATURES = f"""
SELECT event_id, event_timestamp AS uploaded_date, {sql.FEATURES}, customer_status, {sql.SCORES}
FROM ({sql.score_features(_FEATURES)})
"""

EVENT_SCORES = (
    f"SELECT {_NEW_PREDICTION_COLUMNS} FROM ({sql.score_features(_FEATURES)})"
)

REPLACED_PREDICTIONS = f"""
{EVENT_SCORES} UNION ALL SELECT {_STORED_PREDICTION_COLUMNS} FROM event_predictions WHERE NOT EXISTS ({_FEATURES})
"""

# Excludes row IDs.
APPENDED_PREDICTIONS = f"""
SELECT {_STORED_PREDICTION_COLUMNS}, false AS is_new FROM event_predictions
UNION ALL SELECT {_NEW_PREDICTION_COLUMNS}, true FROM ({sql.score_features(_AFTER_HIGH_WATER_MARK)})
"""

MERGED_PREDICTIONS = f"""
WITH batch AS MATERIALIZED (
    SELECT {_NEW_PREDICTION_COLUMNS} FROM ({sql.score_features(_SINCE_MIDNIGHT)})
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY event_timestamp DESC NULLS LAST, churn_probability_class_1 DESC
    ) = 1
)
SELECT *, IF(event_id IN (SELECT event_id FROM event_predictions), 'updated', 'inserted') AS merge_action FROM batch
UNION ALL SELECT {_STORED_PREDICTION_COLUMNS}, 'kept' FROM event_predictions ANTI JOIN batch USING (event_id)
"""

FEATURES_WITH_PREDICTIONS = f"""
SELECT event_features.*, row_id, churn_prediction,
    {sql.expand_template("IF(isnan(@), NULL, @) AS @", [schema.STAY_PROBABILITY, schema.CHURN_PROBABILITY])}
FROM event_features LEFT JOIN ({sql.LATEST_PREDICTIONS}) USING (event_id)
"""

RECENT_MODEL_INPUTS = f"SELECT event_id, event_timestamp AS uploaded_date, {sql.FEATURES} FROM ({_SINCE_MIDNIGHT})"

TOP_CONTRIBUTIONS = sql.with_tree_traversal(
    _FEATURES,
    f"""
    SELECT event_id, (SELECT avg(share) FROM nodes WHERE node_depth = 0) AS base_probability,
        (SELECT avg(share) FROM nodes WHERE node_depth = 0) + sum(contribution) AS churn_probability_class_1,
        first(feature_name ORDER BY contribution DESC, place) AS raising_feature,
        max(contribution) AS raising_contribution,
        first(feature_name ORDER BY contribution, place) AS lowering_feature,
        min(contribution) AS lowering_contribution
    FROM input JOIN (
        SELECT input_no, feature_name, list_position({list(schema.FEATURES)}, feature_name) AS place,
            coalesce(credit, 0) / (SELECT count(DISTINCT tree_id) FROM nodes) AS contribution
        FROM cells LEFT JOIN (
            SELECT input_no, parent.feature_name, sum(child.share - parent.share) AS credit
            FROM walk JOIN nodes AS child USING (node_id) JOIN nodes AS parent ON parent.node_id = parent_id
            GROUP BY ALL
        ) USING (input_no, feature_name)
    ) USING (input_no) GROUP BY input_no, event_id""",
)

RECOUNTED_NODES = sql.with_tree_traversal(
    _FEATURES,
    """
    SELECT node_id, tree_id, count(*) FILTER (customer_status = 0) AS class_0_count,
        count(*) FILTER (customer_status = 1) AS class_1_count, share AS saved_share,
        coalesce(avg(customer_status), share) AS new_share
    FROM nodes LEFT JOIN (SELECT node_id, customer_status FROM walk JOIN input USING (input_no)) USING (node_id)
    GROUP BY node_id, tree_id, share""",
)

CHURN_ALERTS = f"""
WITH accepted AS MATERIALIZED ({sql.ACCEPTED_MESSAGES})
SELECT topic_partition, topic_offset, accepted.event_timestamp, contract, offer, tenure_in_months, monthly_charge,
    {sql.to_percent("churn_probability_class_1")} AS churn_probability
FROM accepted JOIN ({sql.score_features(sql.encode_events("SELECT * FROM accepted", ids="topic_partition, topic_offset"))})
    USING (topic_partition, topic_offset)
WHERE churn_probability_class_1 > 0.5
"""
