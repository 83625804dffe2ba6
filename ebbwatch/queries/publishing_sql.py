"""DuckDB reference SQL defining the expected results of the `publishing` queries, without the publish timestamp."""

from ebbwatch import schema
from ebbwatch.operators.gold import TEXT_LAYOUT_SPEC
from ebbwatch.queries import shared_sql as sql

_PREDICTIONS = "SELECT * FROM event_predictions"
_OFFSET_COLUMNS = "topic_partition, topic_offset"
_CATEGORIES = ", ".join(schema.CATEGORIES)

RAW_EVENT_RISKS = sql.to_gold(
    sql.score_features(sql.encode_events("SELECT * FROM raw_events")),
    "event_id",
    time="event_timestamp",
)

GOLD_ROWS = sql.to_gold(_PREDICTIONS, "row_id, event_id")

CURRENT_GOLD_ROWS = sql.to_gold(sql.LATEST_PREDICTIONS, "event_id, row_id")

MESSAGE_RISKS = sql.to_gold(
    sql.score_features(sql.encode_events(sql.ACCEPTED_MESSAGES, ids=_OFFSET_COLUMNS)),
    _OFFSET_COLUMNS,
    time="event_timestamp",
)

_FIXED_SCALING = "SELECT {}, {}".format(
    ", ".join(
        f"{scaler.mean}::DOUBLE AS {name}_mean, {scaler.deviation}::DOUBLE AS {name}_std"
        for name, scaler in TEXT_LAYOUT_SPEC.scalers.items()
    ),
    sql.expand_template("0 AS @_mean, 0 AS @_std", schema.NUMERICS),
)
_PERCENTAGES = ("churn_probability", schema.STAY_PROBABILITY, schema.CHURN_PROBABILITY)

GOLD_TEXT_ROWS = f"""
SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (
    SELECT * EXCLUDE (event_timestamp, {", ".join(schema.NUMERICS)})
        REPLACE ({sql.expand_template("CAST(@ AS DECIMAL(5, 2)) AS @", _PERCENTAGES)})
    FROM ({sql.to_gold(_PREDICTIONS, "row_id", _FIXED_SCALING)})
)
"""

RISK_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, count(*) AS row_count,
    count(*) FILTER (churn_prediction = 1) AS predicted_churners,
    avg({sql.SCORE}) AS mean_probability, max({sql.SCORE}) AS max_probability
FROM (
    SELECT *, {sql.floor_timestamp("uploaded_date", 20)} - to_minutes(unnest([0, 20, 40])) AS window_start
    FROM event_predictions WHERE uploaded_date IS NOT NULL
) GROUP BY window_start
"""

SEGMENT_RISKS = f"""
SELECT coalesce(nullif(concat_ws(',', {sql.expand_template("IF(grouping(@) = 0, '@', NULL)", schema.CATEGORIES)}), ''), 'all')
        AS grouped_by,
    {_CATEGORIES}, count(*) AS event_count, count(*) FILTER (churn_prediction = 'Yes') AS predicted_churners,
    avg(churn_probability) AS mean_churn_probability, sum(monthly_charge * churn_probability / 100) AS charge_at_risk
FROM ({CURRENT_GOLD_ROWS}) GROUP BY CUBE ({_CATEGORIES}) HAVING count(*) > 0
"""

TOP_CHURNERS_BY_EXPECTED_LOSS = f"""
SELECT contract, CAST(row_number() OVER (PARTITION BY contract ORDER BY expected_loss DESC, event_id) AS INTEGER)
        AS risk_rank,
    event_id, monthly_charge, churn_probability, expected_loss
FROM (
    SELECT *, CAST(monthly_charge * CAST(churn_probability AS DECIMAL(5, 2)) * 0.01 AS DECIMAL(16, 6)) AS expected_loss
    FROM ({CURRENT_GOLD_ROWS})
) WHERE churn_prediction = 'Yes' AND expected_loss IS NOT NULL QUALIFY risk_rank <= 100
"""

DAILY_RISK = f"""
SELECT event_date, event_count, predicted_churners, predicted_churners / event_count AS predicted_rate,
    mean_churn_probability, sum(predicted_churners) OVER week / sum(event_count) OVER week AS trailing_rate
FROM (
    SELECT {sql.to_date("uploaded_date")} AS event_date, count(*) AS event_count,
        count(*) FILTER (churn_prediction = 1) AS predicted_churners, avg({sql.SCORE}) * 100 AS mean_churn_probability
    FROM ({sql.LATEST_PREDICTIONS}) WHERE uploaded_date IS NOT NULL GROUP BY 1
) WINDOW week AS (ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_TEXT_PREDICTORS = [name for name in schema.TEXT_ATTRIBUTES if name != schema.LABEL]

CHURN_BY_VALUE = f"""
WITH customers AS MATERIALIZED (SELECT *, IF(customer_status = 'Churned', 1, 0) AS churned FROM ({sql.CUSTOMERS}))
SELECT column_name, value_text, count(*) AS row_count, count(*) FILTER (churned = 1) AS churners,
    avg(churned) AS churn_rate, avg(churned) / (SELECT nullif(avg(churned), 0) FROM customers) AS lift
FROM ({sql.union_all("SELECT '@' AS column_name, @ AS value_text, churned FROM customers", _TEXT_PREDICTORS)})
GROUP BY column_name, value_text
"""

LOSSES_BY_REASON = f"""
SELECT churn_category, count(*) AS churners, count(*) / sum(count(*)) OVER () AS share_of_churners,
    avg(tenure_in_months) AS mean_tenure, CAST(sum(monthly_charge) AS DECIMAL(20, 2)) AS lost_monthly_charges
FROM ({sql.CUSTOMERS}) WHERE customer_status = 'Churned' GROUP BY churn_category
"""

RETENTION_BY_TENURE = f"""
SELECT *, churners / at_risk AS hazard,
    product(1 - churners / at_risk) OVER (PARTITION BY contract ORDER BY tenure_in_months) AS retained_share
FROM (
    SELECT contract, tenure_in_months,
        CAST(sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure_in_months DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (customer_status = 'Churned') AS churners
    FROM ({sql.CUSTOMERS}) WHERE tenure_in_months >= 0 GROUP BY contract, tenure_in_months
)
"""
