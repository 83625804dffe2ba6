"""DuckDB reference SQL for the expected results of the `ingest` queries."""

from ebbwatch import schema
from ebbwatch.queries import shared_sql as sql

INGESTED_EVENTS = f"""
SELECT topic_partition, topic_offset, topic_offset * 65536 + topic_partition AS event_id,
    {sql.ATTRIBUTES}, event_timestamp
FROM ({sql.ACCEPTED_MESSAGES})
"""

QUARANTINED_MESSAGES = f"""
SELECT topic_partition, topic_offset, reason, bad_column, bad_values, payload
FROM ({sql.VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

INGEST_HEALTH = f"""
SELECT {sql.floor_timestamp("appended_at", 5)} AS window_start, count(*) AS message_count,
    count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND event_timestamp IS NULL) AS undated,
    count(*) FILTER (delay > 300000000) AS late, count(*) FILTER (delay < 0) AS ahead, max(delay) AS max_delay_micros
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN epoch_us(appended_at) - epoch_us(event_timestamp) END AS delay
    FROM ({sql.VALIDATED_MESSAGES})
) GROUP BY 1
"""

# Excludes `event_id`, since deduplication may keep any of the duplicates.
DISTINCT_EVENTS = f"""
SELECT DISTINCT {sql.ATTRIBUTES}, event_timestamp FROM raw_events WHERE event_timestamp IS NOT NULL
UNION ALL SELECT {sql.ATTRIBUTES}, event_timestamp FROM raw_events WHERE event_timestamp IS NULL
"""

# Excludes the payload, which has many equivalent serializations.
SENT_TIMESTAMPS = """
SELECT event_id,
    replace(strftime(make_timestamp(epoch_us(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        AS sent_timestamp
FROM raw_events
"""

_UNPARSEABLE_COLUMNS = sql.expand_template(
    f"CASE WHEN {sql.is_present('cells.@')} AND typed.@ IS NULL THEN '@' END",
    [field.name for field in schema.CUSTOMER_FIELDS if not field.is_text],
)

TYPED_CUSTOMERS = f"""
SELECT typed.*, nullif(concat_ws(',', {_UNPARSEABLE_COLUMNS}), '') AS unreadable_columns
FROM ({sql.CUSTOMERS}) AS typed JOIN customer_snapshot AS cells USING (record_no)
"""

DAILY_CONTROL_TOTALS = f"""
SELECT {sql.to_date("event_timestamp")} AS event_date, count(*) AS row_count,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id, max(event_timestamp) AS latest_event,
    CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS revenue,
    {sql.expand_template("count(*) - count(@)", schema.ATTRIBUTE_NAMES, " + ")} AS null_cells
FROM raw_events GROUP BY 1
"""
