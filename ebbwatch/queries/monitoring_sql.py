"""DuckDB reference SQL defining the expected results of the `monitoring` queries."""

from ebbwatch import schema
from ebbwatch.queries import shared_sql as sql

_WITH_CUSTOMERS = f"WITH customers AS MATERIALIZED ({sql.CUSTOMERS})"

CUSTOMER_VALUE_COUNTS = _WITH_CUSTOMERS + sql.union_all(
    "SELECT '@' AS column_name, CAST(@ AS VARCHAR) AS value_text, count(*) AS weight FROM customers GROUP BY @",
    schema.ATTRIBUTE_NAMES,
)

EVENT_VALUE_COUNTS = sql.union_all(
    """SELECT '@' AS column_name, @ AS value_text, count(*) AS weight,
        min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen FROM raw_events GROUP BY @""",
    schema.TEXT_ATTRIBUTES,
)

EVENT_SCALER_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        avg({sql.scaler_input(name)}) AS mean_value, {sql.safe_stddev(sql.scaler_input(name), "stddev_pop")} AS std_population,
        {sql.safe_stddev(sql.scaler_input(name), "stddev_samp")} AS std_sample
    FROM raw_events JOIN (SELECT fill_value AS {name}_fill FROM scaler_constants WHERE source_column = '{name}') ON true
    HAVING count(*) > 0""" for name, feature in schema.SCALED_FEATURE_OF.items())

STAGE_PROGRESS = """
WITH stages AS MATERIALIZED (
    SELECT 1 AS place, event_id, event_timestamp AS moment FROM raw_events
    UNION ALL SELECT 2, event_id, event_timestamp FROM event_features
    UNION ALL SELECT 3, event_id, uploaded_date FROM event_predictions
), marks AS (
    SELECT place, stage, count(event_id) AS row_count, count(event_id) - count(moment) AS undated_rows,
        max(moment) AS high_water_mark
    FROM (VALUES (1, 'raw'), (2, 'features'), (3, 'predictions')) AS names (place, stage) LEFT JOIN stages USING (place)
    GROUP BY place, stage
), fed AS (
    SELECT marks.place, high_water_mark IS NULL OR coalesce(moment > high_water_mark, false) AS pending,
        event_id IN (SELECT event_id FROM stages AS own WHERE own.place = marks.place) AS stored
    FROM marks JOIN stages ON stages.place = marks.place - 1
)
SELECT stage, row_count, undated_rows, high_water_mark,
    CASE WHEN place > 1 THEN count(*) FILTER (pending) END AS pending_rows,
    CASE WHEN place > 1 THEN count(*) FILTER (NOT pending AND NOT stored) END AS stranded_rows
FROM marks LEFT JOIN fed USING (place) GROUP BY place, stage, row_count, undated_rows, high_water_mark
"""

OUT_OF_ORDER_EVENTS = """
SELECT *, CASE WHEN event_timestamp IS NULL THEN 'undated' WHEN event_timestamp < prior_mark THEN 'late' ELSE 'tied' END
        AS kind,
    epoch_us(prior_mark) - epoch_us(event_timestamp) AS delay_micros
FROM (
    SELECT event_id, event_timestamp,
        max(event_timestamp) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mark
    FROM raw_events
) WHERE event_timestamp IS NULL OR event_timestamp <= prior_mark
"""

CURSOR_LOSSES = f"""
WITH arrivals AS MATERIALIZED (
    SELECT {sql.floor_timestamp("appended_at", 5)} AS window_start, event_timestamp
    FROM ({sql.VALIDATED_MESSAGES}) WHERE reason IS NULL
), marks AS (
    SELECT window_start,
        max(max(event_timestamp)) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS mark_before
    FROM arrivals GROUP BY window_start
)
SELECT window_start, mark_before, count(*) AS arrived,
    count(*) FILTER (mark_before IS NULL OR event_timestamp > mark_before) AS taken,
    count(*) FILTER (event_timestamp = mark_before) AS lost_tied,
    count(*) FILTER (event_timestamp < mark_before) AS lost_late,
    count(*) FILTER (event_timestamp IS NULL AND mark_before IS NOT NULL) AS lost_undated
FROM arrivals JOIN marks USING (window_start) GROUP BY window_start, mark_before
"""

_CHANGE_COUNTS_TEMPLATE = """
SELECT '@' AS column_name, count(*) FILTER (given.@ IS NOT DISTINCT FROM shown.@) AS unchanged,
    count(*) FILTER (given.@ IS NULL AND shown.@ IS NOT NULL) AS null_filled,
    count(*) FILTER (given.@ IS NOT NULL AND shown.@ IS NULL) AS made_null,
    count(*) FILTER (given.@ <> shown.@) AS altered
FROM raw_events AS given JOIN shown USING (event_id)
"""

ROUND_TRIP_CHANGES = f"""
WITH shown AS MATERIALIZED (
    SELECT event_id, {sql.DECODED_COLUMNS}
    FROM ({sql.encode_events("SELECT * FROM raw_events")}) JOIN ({sql.SAVED_SCALING}) ON true
)
{sql.union_all(_CHANGE_COUNTS_TEMPLATE, sql.DECODERS)}
"""

_COUNTS_BY_SOURCE_TEMPLATE = """
SELECT value, count(*) FILTER (side = 0) AS in_file, count(*) FILTER (side = 1) AS in_events
FROM (SELECT @ AS value, 0 AS side FROM customers UNION ALL SELECT @, 1 FROM raw_events) GROUP BY value
"""

TEXT_DRIFT = _WITH_CUSTOMERS + sql.union_all(
    f"""
    SELECT '@' AS column_name, count(*) FILTER (in_file > 0) AS training_levels,
        count(*) FILTER (in_events > 0) AS event_levels, count(*) FILTER (in_file = 0) AS unseen_levels,
        CAST(coalesce(sum(in_events) FILTER (in_file = 0), 0) AS BIGINT) AS unseen_rows,
        sum(abs(in_file / (SELECT nullif(count(*), 0) FROM customers)
            - in_events / (SELECT nullif(count(*), 0) FROM raw_events))) / 2 AS distance
    FROM ({_COUNTS_BY_SOURCE_TEMPLATE})""",
    schema.TEXT_ATTRIBUTES,
)

NUMBER_DRIFT = _WITH_CUSTOMERS + sql.union_all(
    f"""
    (SELECT '@' AS column_name, CAST(n AS BIGINT) AS training_values, CAST(m AS BIGINT) AS event_values,
        gap / nullif(n * m, 0) AS distance, CASE WHEN n * m > 0 THEN CAST(value AS DOUBLE) END AS widest_at
    FROM (
        SELECT value, sum(in_file) OVER () AS n, sum(in_events) OVER () AS m,
            abs(sum(in_file) OVER (ORDER BY value) * m - sum(in_events) OVER (ORDER BY value) * n) AS gap
        FROM ({_COUNTS_BY_SOURCE_TEMPLATE}) WHERE value IS NOT NULL
    ) ORDER BY gap DESC, value LIMIT 1)""",
    schema.NUMBER_ATTRIBUTES,
)

_ACTIVE_FLAG_COUNTS = [
    sql.expand_template(
        "IF(@ = 1, 1, 0)",
        [schema.flag_feature(category, level) for level in levels],
        " + ",
    )
    for category, levels in schema.CATEGORY_LEVELS.items()
]
_VIOLATION_CONDITIONS = {
    "bad_code": sql.expand_template(
        "@ NOT IN (0, 1)", schema.BINARIES + schema.FLAGS, " OR "
    ),
    "no_flag": sql.expand_template("@ = 0", _ACTIVE_FLAG_COUNTS, " OR "),
    "many_flags": sql.expand_template("@ > 1", _ACTIVE_FLAG_COUNTS, " OR "),
    "flat_scaling": sql.expand_template("@ = 0", schema.SCALED_FEATURES, " AND "),
    "undated": "event_timestamp IS NULL",
    "repeated_event": "event_id IN (SELECT event_id FROM event_features GROUP BY event_id HAVING count(*) > 1)",
}

FEATURE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT event_id, '{problem}' AS problem, count(*) AS bad_rows FROM event_features WHERE {check} GROUP BY event_id"
    for problem, check in _VIOLATION_CONDITIONS.items()
)

DAILY_SCALER_DRIFT = (
    f"WITH features AS MATERIALIZED ({sql.encode_events('SELECT * FROM raw_events')})"
    + sql.union_all(
        f"""
    SELECT {sql.to_date("event_timestamp")} AS event_date, '@' AS feature_name, count(*) AS row_count, avg(@) AS mean_shift,
        {sql.safe_stddev("@", "stddev_pop")} AS spread_ratio, count(*) FILTER (abs(@) > 4) AS outliers
    FROM features GROUP BY 1""",
        schema.SCALED_FEATURES,
    )
)
