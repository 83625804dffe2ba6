"""DuckDB reference SQL for the expected results of the `features` queries."""

from ebbwatch import schema
from ebbwatch.queries import shared_sql as sql

_RAW_EVENTS = "SELECT * FROM raw_events"
_TRAINING_SCALING = sql.fitted_scaling(sql.CUSTOMERS, "stddev_pop")
_HIGH_WATER_MARK = "(SELECT max(event_timestamp) FROM event_features)"
_IS_NEW = f"({_HIGH_WATER_MARK} IS NULL OR coalesce(event_timestamp > {_HIGH_WATER_MARK}, false))"
_NEW_EVENTS = f"SELECT * FROM raw_events WHERE {_IS_NEW}"

TRAINING_SET = f"SELECT record_no, {sql.ENCODED_COLUMNS} FROM ({sql.CUSTOMERS}) JOIN ({_TRAINING_SCALING}) ON true"


def _feature_statistics_sql(name: str) -> str:
    value = sql.scaler_input(name)
    return f"""
    SELECT '{schema.SCALED_FEATURE_OF[name]}' AS feature_name, '{name}' AS source_column,
        count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} < 0 AND {name in schema.AMOUNTS}) AS clipped_count,
        CAST(coalesce(max({name}_fill), 0) AS DOUBLE) AS fill_value, coalesce(avg({value}), 0) AS mean_value,
        {sql.safe_stddev(value, "stddev_pop")} AS std_population, {sql.safe_stddev(value, "stddev_samp")} AS std_sample
    FROM customers"""


FEATURE_STATISTICS = f"""
WITH customers AS MATERIALIZED (SELECT * FROM ({sql.CUSTOMERS}) JOIN ({_TRAINING_SCALING}) ON true)
{" UNION ALL ".join(map(_feature_statistics_sql, schema.SCALED_FEATURE_OF))}
"""

SELF_SCALED_FEATURES = sql.encode_events(
    _RAW_EVENTS, sql.fitted_scaling(_RAW_EVENTS, "stddev_samp")
)

# Excludes the three scaled numeric columns, which depend on an approximate median.
NEW_FEATURES = f"""
SELECT * EXCLUDE ({sql.expand_template("@_scaled", schema.NUMERICS)})
FROM ({sql.encode_events(_NEW_EVENTS, sql.fitted_scaling(_NEW_EVENTS, "stddev_samp"))})
"""

FEATURES_ON_TRAINING_SCALE = sql.encode_events(_RAW_EVENTS, _TRAINING_SCALING)

FEATURES_ON_SAVED_SCALE = sql.encode_events(_RAW_EVENTS)

_BATCH = sql.floor_timestamp("event_timestamp", 5)

FEATURES_SCALED_BY_BATCH = f"""
SELECT * REPLACE ({sql.expand_template("IF(abs(@) <= 1e-9, 0, @) AS @", schema.SCALED_FEATURES)}) FROM (
    SELECT event_id, {sql.ENCODED_COLUMNS}, event_timestamp, batch AS batch_start
    FROM raw_events JOIN ({sql.fitted_scaling(_RAW_EVENTS, "stddev_samp", _BATCH)}) ON batch IS NOT DISTINCT FROM {_BATCH}
)
"""

BACKFILLED_FEATURES = f"""
SELECT *, 'existing' AS origin FROM event_features
UNION ALL
SELECT *, IF({_IS_NEW}, 'increment', 'backfill') FROM ({FEATURES_ON_SAVED_SCALE})
WHERE {_IS_NEW} OR event_id NOT IN (SELECT event_id FROM event_features)
"""

COMPACTED_FEATURES = f"""
SELECT * EXCLUDE (repeats), CAST(sum(repeats) OVER event AS BIGINT) AS copies, count(*) OVER event AS versions
FROM (SELECT *, count(*) AS repeats FROM event_features GROUP BY ALL)
WINDOW event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (event ORDER BY event_timestamp DESC NULLS LAST, {sql.FEATURES}, customer_status) = 1
"""

FEATURE_VECTORS = f"""
SELECT event_id, CAST([{sql.FEATURES}] AS DOUBLE[]) AS features, customer_status AS churned FROM event_features
"""

ROW_POSITIONS = """
SELECT event_id, event_timestamp, row_number() OVER (ORDER BY event_timestamp NULLS LAST, event_id) - 1 AS row_id
FROM raw_events
"""

_MODEL_LEVELS = ", ".join(
    f"('{category}', {sql.text(level)})"
    for category, levels in schema.CATEGORY_LEVELS.items()
    for level in levels
)

CATEGORY_LEVELS = f"""
WITH levels AS (
    SELECT *, count(*) AS row_count, column_name || '_' || coalesce(level_text, 'nan') AS flag_name
    FROM ({sql.union_all("SELECT '@' AS column_name, @ AS level_text FROM raw_events", schema.CATEGORIES)}) GROUP BY ALL
)
SELECT column_name,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY level_text NULLS LAST) - 1 AS INTEGER) AS level_no,
    level_text, row_count, flag_name, known.category IS NOT NULL AS in_model,
    count(*) OVER (PARTITION BY translate(flag_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1
        AS name_clash
FROM levels LEFT JOIN (VALUES {_MODEL_LEVELS}) AS known (category, level)
    ON category = column_name AND level IS NOT DISTINCT FROM level_text
"""

_CATEGORY_INDEX_TEMPLATE = "(SELECT slot FROM vocabulary WHERE category = '@' AND level IS NOT DISTINCT FROM @) AS @_slot"

CATEGORY_INDICES = f"""
WITH customers AS MATERIALIZED ({sql.CUSTOMERS}), vocabulary AS MATERIALIZED (
    SELECT *, CAST(row_number() OVER (
        ORDER BY list_position({list(schema.CATEGORIES)}, category), level NULLS LAST
    ) - 1 AS INTEGER) AS slot
    FROM ({sql.union_all("SELECT DISTINCT '@' AS category, @ AS level FROM customers", schema.CATEGORIES)})
)
SELECT event_id, {sql.expand_template(_CATEGORY_INDEX_TEMPLATE, schema.CATEGORIES)},
    (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS slot_count
FROM raw_events
"""
