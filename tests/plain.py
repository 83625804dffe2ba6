"""Pure-Python reference implementations of message validation, cell parsing and tree scoring, to verify Spark output."""

import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from ebbwatch import schema

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?",
    re.ASCII,
)


def number(text, data_type):
    """Parse a numeric string as the given type, returning None if it is null, non-numeric or out of range."""
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return None
    if data_type == schema.DOUBLE:
        return float(text) if math.isfinite(float(text)) else None
    if abs(float(text)) > 1e12:
        return None
    if data_type == schema.INT:
        value = int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP))
        return value if -(2**31) <= value < 2**31 else None
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return value if abs(value) < 10**8 else None


def parse_cell(text, field):
    if field.is_text:
        return None if text in schema.MISSING_TOKENS else text
    return number(text, field.data_type)


def _reject_json_constant(constant):
    raise ValueError(f"{constant} is not JSON")


class _NumberToken(str):
    """The original source text of a JSON number."""


def _json_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_json_text(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(_json_text, value))}]"
    return value if isinstance(value, _NumberToken) else json.dumps(value)


def _as_text(value):
    return value if value is None or isinstance(value, str) else _json_text(value)


def _parse_timestamp(text):
    try:
        parsed = (
            datetime.fromisoformat(text)
            if ISO_TIMESTAMP_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None
    return parsed and (parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc))


def validate_payload(payload):
    """Return ((reason, bad_column, bad_values), event), where event is None if the payload is invalid."""
    if payload is None or not payload.strip(" \t\r\n"):
        return ("empty", None, 0), None
    try:
        parsed = json.loads(
            payload,
            parse_float=_NumberToken,
            parse_int=_NumberToken,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return ("not_object", None, 0), None

    event, errors = {}, []
    for field in schema.ATTRIBUTES:
        text = _as_text(parsed.get(field.display_name))
        event[field.name] = text if field.is_text else number(text, field.data_type)
        if field.is_text and len(text or "") > field.max_length:
            errors.append(("too_long", field.name))
        elif text is not None and event[field.name] is None:
            errors.append(
                (
                    "overflow" if NUMBER_PATTERN.fullmatch(text) else "not_number",
                    field.name,
                )
            )
    text = _as_text(parsed.get("timestamp"))
    event["event_timestamp"] = None if text is None else _parse_timestamp(text)
    if text is not None and event["event_timestamp"] is None:
        errors.append(("bad_timestamp", "event_timestamp"))
    return ((*errors[0], len(errors)), None) if errors else ((None, None, 0), event)


def share(node):
    return node["class_1_count"] / (node["class_0_count"] + node["class_1_count"])


def paths(nodes, row):
    """Yield the row's root-to-leaf decision path for each tree, ordered by tree ID."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    for root in sorted(
        (node for node in nodes if node["node_depth"] == 0),
        key=lambda node: node["tree_id"],
    ):
        path = [root]
        while (node := path[-1])["feature_name"] is not None:
            path.append(
                nodes_by_id[
                    node[
                        (
                            "left_id"
                            if row[node["feature_name"]] <= node["threshold"]
                            else "right_id"
                        )
                    ]
                ]
            )
        yield path


def churn_probability(nodes, row):
    leaf_probabilities = [share(path[-1]) for path in paths(nodes, row)]
    return sum(leaf_probabilities) / len(leaf_probabilities)
