"""DuckDB SQL fragments shared by the reference queries. Each subquery is a complete SELECT."""

from __future__ import annotations

from collections.abc import Iterable

from ebbwatch import schema

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_ISO_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)?'"
_MISSING_TOKENS = ", ".join(f"'{token}'" for token in schema.MISSING_TOKENS)

ATTRIBUTES = ", ".join(schema.ATTRIBUTE_NAMES)
FEATURES = ", ".join(schema.FEATURES)
SCORES = ", ".join(schema.SCORES)
SCORE = "IF(isnan(churn_probability_class_1), NULL, churn_probability_class_1)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every @, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_all(template: str, names: Iterable[str]) -> str:
    """Render the SELECT template once per name and combine the results with UNION ALL."""
    return expand_template(template, names, "\nUNION ALL ")


def text(value: str | None) -> str:
    return "NULL" if value is None else f"'{value}'"


def to_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def floor_timestamp(timestamp: str, minutes: int) -> str:
    micros = minutes * 60_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {micros} + {micros}) % {micros})"


def number(column: str, field: schema.Attribute) -> str:
    if field.data_type == schema.DOUBLE:
        cast_expr = f"TRY_CAST({column} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({column}, {NUMBER_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"
    scale, target_type = (
        (2, "DECIMAL(10, 2)") if field.data_type == schema.MONEY else (0, "INTEGER")
    )
    cast_expr = f"TRY_CAST(round(TRY_CAST(trim({column}) AS DECIMAL(38, 24)), {scale}) AS {target_type})"
    return (
        f"CASE WHEN regexp_full_match({column}, {NUMBER_PATTERN}) THEN {cast_expr} END"
    )


def is_present(column: str) -> str:
    return f"{column} NOT IN ({_MISSING_TOKENS})"


def _cast_field(field: schema.Attribute) -> str:
    expr = (
        f"CASE WHEN {is_present(field.name)} THEN {field.name} END"
        if field.is_text
        else number(field.name, field)
    )
    return f"{expr} AS {field.name}"


CUSTOMERS = f"SELECT record_no, {', '.join(map(_cast_field, schema.CUSTOMER_FIELDS))} FROM customer_snapshot"


def _message_value(one: schema.Attribute) -> str:
    return f"{one.name}_text" if one.is_text else number(f"{one.name}_text", one)


def _message_field_error(one: schema.Attribute) -> str:
    raw_column = f"{one.name}_text"
    if one.is_text:
        return f"CASE WHEN length({raw_column}) > {one.max_length} THEN ['{one.name}', 'too_long'] END"
    reason = f"IF(regexp_full_match({raw_column}, {NUMBER_PATTERN}), 'overflow', 'not_number')"
    return f"CASE WHEN {raw_column} IS NOT NULL AND {one.name} IS NULL THEN ['{one.name}', {reason}] END"


# DuckDB's JSON parser accepts trailing commas and NaN, and keeps the first value of a duplicate key.
# This query is not a reliable reference for such payloads.
VALIDATED_MESSAGES = f"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM event_messages
), texts AS (
    SELECT *, body ->> 'timestamp' AS time_text,
        {", ".join(f"body ->> '{field.display_name}' AS {field.name}_text" for field in schema.ATTRIBUTES)}
    FROM objects
), typed AS (
    SELECT *, {", ".join(f"{_message_value(field)} AS {field.name}" for field in schema.ATTRIBUTES)},
        CASE WHEN regexp_full_match(time_text, {_ISO_TIMESTAMP_PATTERN})
            THEN TRY_CAST(IF(regexp_matches(time_text, 'T.*[Z+-]'), time_text, time_text || 'Z') AS TIMESTAMPTZ)
        END AS event_timestamp
    FROM texts
), checked AS (
    SELECT *, list_filter([
        {", ".join(map(_message_field_error, schema.ATTRIBUTES))},
        CASE WHEN time_text IS NOT NULL AND event_timestamp IS NULL THEN ['event_timestamp', 'bad_timestamp'] END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM typed
)
SELECT topic_partition, topic_offset, appended_at, payload, {ATTRIBUTES}, event_timestamp,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \\t\\r\\n]*') THEN 'empty'
        WHEN body IS NULL THEN 'not_object' ELSE faults[1][2] END AS reason,
    faults[1][1] AS bad_column, CAST(len(faults) AS INTEGER) AS bad_values
FROM checked
"""

ACCEPTED_MESSAGES = f"""
SELECT topic_partition, topic_offset, {ATTRIBUTES}, event_timestamp FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL
"""

SAVED_SCALING = "SELECT {} FROM scaler_constants".format(
    ", ".join(
        expand_template(
            f"max({column}) FILTER (source_column = '@') AS @_{suffix}",
            schema.SCALED_FEATURE_OF,
        )
        for suffix, column in (
            ("fill", "fill_value"),
            ("mean", "mean_value"),
            ("std", "std_value"),
        )
    )
)


def scaler_input(name: str) -> str:
    """Build the scaler input expression: impute nulls from `<name>_fill` and log-transform amount columns."""
    imputed = f"coalesce(CAST({name} AS DOUBLE), {name}_fill)"
    return f"ln(1 + greatest({imputed}, 0))" if name in schema.AMOUNTS else imputed


def safe_stddev(expr: str, stddev_func: str) -> str:
    return f"CASE WHEN min({expr}) < max({expr}) THEN {stddev_func}({expr}) ELSE 0 END"


def fitted_scaling(records_sql: str, stddev_func: str, batch: str = "0") -> str:
    """Build a query for per-batch `<name>_fill`, `_mean` and `_std`, computing `_std` with `stddev_func`."""
    moments = ", ".join(
        f"max({name}_fill) AS {name}_fill, avg({scaler_input(name)}) AS {name}_mean,"
        f" {safe_stddev(scaler_input(name), stddev_func)} AS {name}_std"
        for name in schema.SCALED_FEATURE_OF
    )
    medians = expand_template(
        "coalesce(median(CAST(@ AS DOUBLE)) OVER (PARTITION BY batch), 0) AS @_fill",
        schema.NUMERICS,
    )
    return f"""
    SELECT batch, {moments} FROM (
        SELECT *, {expand_template("0 AS @_fill", schema.AMOUNTS)}, {medians} FROM (SELECT *, {batch} AS batch FROM ({records_sql}))
    ) GROUP BY batch"""


def _encoded_columns() -> str:
    columns = {
        name: f"IF({name} = '{labels[1]}', 1, 0)"
        for name, labels in schema.BINARY_LABELS.items()
    }
    columns[schema.DEPENDENTS] = f"coalesce({schema.DEPENDENTS}, 0)"
    for category, levels in schema.CATEGORY_LEVELS.items():
        for level in levels:
            columns[schema.flag_feature(category, level)] = (
                f"IF({category} IS NOT DISTINCT FROM {text(level)}, 1, 0)"
            )
    for name, feature in schema.SCALED_FEATURE_OF.items():
        columns[feature] = (
            f"IF({name}_std > 0, ({scaler_input(name)} - {name}_mean) / {name}_std, 0)"
        )
    features = ", ".join(f"{columns[name]} AS {name}" for name in schema.FEATURES)
    return f"{features}, IF(customer_status = 'Churned', 1, 0) AS customer_status"


ENCODED_COLUMNS = _encoded_columns()


def encode_events(
    events_sql: str, scaling_sql: str = SAVED_SCALING, ids: str = "event_id"
) -> str:
    """Build a query that encodes events as feature rows."""
    return f"SELECT {ids}, {ENCODED_COLUMNS}, event_timestamp FROM ({events_sql}) LEFT JOIN ({scaling_sql}) ON true"


NODES = """
SELECT *, class_1_count / (class_0_count + class_1_count) AS share,
    feature_name IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf
FROM forest_nodes
"""


def with_tree_traversal(features_sql: str, select_sql: str) -> str:
    """Prepend CTEs to a SELECT, including `input` (feature rows keyed by `input_no`) and `walk` (visited nodes)."""
    return f"""
    WITH RECURSIVE input AS MATERIALIZED (SELECT row_number() OVER () AS input_no, * FROM ({features_sql})),
    cells AS MATERIALIZED (
        UNPIVOT (SELECT input_no, {expand_template("CAST(@ AS DOUBLE) AS @", schema.FEATURES)} FROM input)
        ON {FEATURES} INTO NAME feature_name VALUE value
    ),
    nodes AS MATERIALIZED ({NODES}),
    walk AS (
        SELECT input_no, node_id, NULL::BIGINT AS parent_id FROM input JOIN nodes ON node_depth = 0
        UNION ALL
        SELECT input_no, IF(value <= threshold, left_id, right_id), node_id
        FROM walk JOIN nodes USING (node_id) JOIN cells USING (input_no, feature_name) WHERE NOT is_leaf
    )
    {select_sql}"""


def score_features(features_sql: str) -> str:
    """Build a query that adds the saved forest's scores to the feature rows."""
    return with_tree_traversal(
        features_sql,
        """
        SELECT input.* EXCLUDE (input_no), IF(p > 0.5, 1, 0) AS churn_prediction,
            1 - p AS churn_probability_class_0, p AS churn_probability_class_1
        FROM input JOIN (
            SELECT input_no, avg(share ORDER BY tree_id) AS p
            FROM walk JOIN nodes USING (node_id) WHERE is_leaf GROUP BY input_no
        ) USING (input_no)""",
    )


def to_money(expr: str) -> str:
    return f"TRY_CAST(round_even(({expr}) * 100, 0) / 100 AS DECIMAL(10, 2))"


def to_percent(probability: str) -> str:
    return f"round_even(IF(isnan({probability}), NULL, {probability}) * 100 * 100, 0) / 100"


def _decoders() -> dict[str, str]:
    columns = {
        name: f"CASE {name} WHEN 0 THEN '{negative_label}' WHEN 1 THEN '{positive_label}' END"
        for name, (negative_label, positive_label) in schema.BINARY_LABELS.items()
    }
    columns[schema.DEPENDENTS] = schema.DEPENDENTS
    for category, levels in schema.CATEGORY_LEVELS.items():
        cases = " ".join(
            f"WHEN {schema.flag_feature(category, level)} = 1 THEN {text(level)}"
            for level in levels
        )
        columns[category] = f"CASE {cases} END"
    for name, feature in schema.SCALED_FEATURE_OF.items():
        unscaled = f"{feature} * {name}_std + {name}_mean"
        columns[name] = to_money(
            f"exp(least({unscaled}, 99)) - 1" if name in schema.AMOUNTS else unscaled
        )
    return {name: columns[name] for name in schema.ATTRIBUTE_NAMES if name in columns}


DECODERS = _decoders()
DECODED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in DECODERS.items())


def to_gold(
    predictions_sql: str,
    ids: str,
    scaling_sql: str = SAVED_SCALING,
    time: str = "uploaded_date",
) -> str:
    """Build a query that converts predictions to gold rows, without the publish timestamp."""
    return f"""
    SELECT {ids}, {time} AS event_timestamp, {DECODED_COLUMNS},
        CASE churn_prediction WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS churn_prediction,
        {to_percent("churn_probability_class_1")} AS churn_probability,
        {to_percent("churn_probability_class_0")} AS churn_probability_class_0,
        {to_percent("churn_probability_class_1")} AS churn_probability_class_1
    FROM ({predictions_sql}) LEFT JOIN ({scaling_sql}) ON true"""


LATEST_PREDICTIONS = "SELECT * FROM event_predictions QUALIFY row_id = max(row_id) OVER (PARTITION BY event_id)"


def auc(scores_sql: str, group_by: str) -> str:
    """Build a query for per-group AUC from `score` and `customer_status`, using the rank-sum formula."""
    return f"""
    SELECT {group_by}, count(*) FILTER (customer_status = 1) AS positives, count(*) FILTER (customer_status = 0) AS negatives,
        (sum(mid_rank) FILTER (customer_status = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM ({scores_sql})
    ) GROUP BY {group_by}"""
