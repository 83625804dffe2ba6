"""Small synthetic tables for tests. Edge-case and malformed values are intentional."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from ebbwatch import schema
from ebbwatch.operators.feature_spec import FeatureSpec, Scaler
from ebbwatch.sources.warehouse import INPUT_SCHEMAS
from tests.support import arrow_table, utc

NOON = utc("2025-04-05T12:00:00")
SPEC = FeatureSpec(
    {name: Scaler(3.25, 1.5) for name in schema.AMOUNTS}
    | {name: Scaler(30.5, 12.25, 31.0) for name in schema.NUMERICS}
)

_EDGE_CASE_STRINGS = (
    None,
    "",
    "None",
    "nan",
    "yes",
    "Yes ",
    "dsl",
    "é",
    "e\u0301",
    "👍👍👍👍👍",
    "a'`\\\"",
    "${x}",
    "\ufffd",
)
_EDGE_CASE_INTS = (None, -1, 0, 2147483647, -2147483648)
_EDGE_CASE_AMOUNTS = (
    None,
    Decimal("-5.00"),
    Decimal("0.00"),
    Decimal("0.01"),
    Decimal("99999999.99"),
)


def make_event(event_id, **overrides):
    """Build a valid raw event, with optional field overrides."""
    row = {name: labels[1] for name, labels in schema.BINARY_LABELS.items()}
    row |= {name: levels[0] for name, levels in schema.CATEGORY_LEVELS.items()}
    numeric_defaults = {schema.INT: 37, schema.MONEY: Decimal("65.60")}
    row |= {
        field.name: numeric_defaults[field.data_type]
        for field in schema.ATTRIBUTES
        if not field.is_text
    }
    return {
        "event_id": event_id,
        **row,
        "customer_status": "Stayed",
        "event_timestamp": NOON,
        **overrides,
    }


def make_feature_row(event_id, **overrides):
    """Build a feature row with every feature defaulting to zero."""
    row = {
        name: 0.0 if name in schema.SCALED_FEATURES else 0 for name in schema.FEATURES
    }
    return {
        "event_id": event_id,
        **row,
        "customer_status": 0,
        "event_timestamp": NOON,
        **overrides,
    }


def make_prediction(row_id, event_id, probability=0.25, **overrides):
    """Build a row of the predictions table."""
    row = make_feature_row(event_id)
    del row["event_timestamp"]
    scores = {
        "churn_prediction": int(probability is not None and probability > 0.5),
        "churn_probability_class_0": None if probability is None else 1 - probability,
        "churn_probability_class_1": probability,
    }
    return {"row_id": row_id, "uploaded_date": NOON, **row, **scores, **overrides}


def make_message(offset, payload, partition=0, appended_at=NOON):
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "appended_at": appended_at,
        "payload": payload,
    }


def to_payload(row):
    """Serialize a raw event to the JSON payload its producer would send."""
    timestamp = row["event_timestamp"]
    json_fields = {field.display_name: row[field.name] for field in schema.ATTRIBUTES}
    return json.dumps(
        json_fields
        | {"timestamp": timestamp and timestamp.replace(tzinfo=None).isoformat()},
        default=float,
    )


def forest_nodes(trees=7, depth=4, seed=0):
    """Generate shuffled nodes with random IDs for trees of varying depth. The tree with ID 0 is a single leaf."""
    rng = random.Random(seed)
    node_ids = iter(rng.sample(range(-(2**40), 2**40), trees * 2 ** (depth + 1)))
    nodes = []

    def build_subtree(tree_id, node_depth):
        node = {"node_id": next(node_ids), "tree_id": tree_id, "node_depth": node_depth}
        node |= dict.fromkeys(("feature_name", "threshold", "left_id", "right_id"))
        if node_depth == depth or tree_id == 0 or (node_depth and rng.random() < 0.2):
            node |= {
                "class_0_count": rng.randint(0, 997),
                "class_1_count": rng.randint(1, 997),
            }
        else:
            left = build_subtree(tree_id, node_depth + 1)
            right = build_subtree(tree_id, node_depth + 1)
            node |= {
                "feature_name": rng.choice(schema.FEATURES),
                "threshold": rng.choice((0.0, 0.5)),
            }
            node |= {"left_id": left["node_id"], "right_id": right["node_id"]}
            node |= {
                column: left[column] + right[column]
                for column in ("class_0_count", "class_1_count")
            }
        nodes.append(node)
        return node

    for tree_index in range(trees):
        build_subtree(10 * tree_index - 20, 0)
    rng.shuffle(nodes)
    return nodes


def _random_timestamp(rng, days):
    """Return a random timestamp. A third are NOON, and some are null, on a window boundary or before the epoch."""
    edge_cases = (
        None,
        utc("2025-04-05T00:00:00"),
        NOON + timedelta(minutes=5),
        utc("1969-12-31T23:59:59.999999"),
    )
    random_time = NOON + timedelta(
        microseconds=rng.randint(-3 * 86400 * 10**6, int(days * 86400 * 10**6))
    )
    return rng.choice(
        (NOON, NOON, rng.choice(edge_cases), random_time, random_time, random_time)
    )


def edge_case_events(count=150, seed=0):
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        row = make_event(
            1000 + 3 * index, event_timestamp=_random_timestamp(rng, days=9)
        )
        row["customer_status"] = rng.choice(("Churned", "Stayed", "Joined"))
        for field in schema.ATTRIBUTES:
            if field.is_text:
                typical_values = (
                    schema.BINARY_LABELS.get(field.name)
                    or schema.CATEGORY_LEVELS.get(field.name)
                    or [row[field.name]]
                )
                edge_cases = _EDGE_CASE_STRINGS
            elif field.data_type == schema.INT:
                typical_values = range(90)
                edge_cases = _EDGE_CASE_INTS
            else:
                typical_values = [Decimal(rng.randrange(10**6)).scaleb(-2)]
                edge_cases = _EDGE_CASE_AMOUNTS
            row[field.name] = rng.choice(
                edge_cases if rng.random() < 0.2 else typical_values
            )
        if rows and rng.random() < 0.2:
            row = rng.choice((rows[0], rows[-1], dict.fromkeys(row))) | {
                "event_id": row["event_id"]
            }
        rows.append(row)
    return rows


def edge_case_features(count=120, seed=0, days=2):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        row = make_feature_row(
            rng.choice((7, rng.randrange(900, 1100), rng.randrange(10**12)))
        )
        row |= {
            name: rng.choices((0, 1, 2), (60, 39, 1))[0] for name in schema.FEATURES
        }
        if rng.random() < 0.9:
            for name in schema.SCALED_FEATURES:
                row[name] = rng.choice((0.5, -0.0, rng.gauss(0, 1), rng.gauss(0, 9)))
        else:
            row |= dict.fromkeys(schema.SCALED_FEATURES, 0.0)
        row |= {
            "customer_status": rng.randint(0, 1),
            "event_timestamp": _random_timestamp(rng, days),
        }
        rows.append(rng.choice(rows) if rows and rng.random() < 0.15 else row)
    return rows


def edge_case_predictions(count=120, seed=1):
    rng = random.Random(seed)
    rows = []
    for index, features in enumerate(edge_case_features(count, seed, days=0.2)):
        probability = rng.choice(
            (None, float("nan"), 0.0, 1.0, 0.5, 0.75, rng.random(), rng.random())
        )
        overrides = {
            name: features[name] for name in (*schema.FEATURES, "customer_status")
        }
        overrides["uploaded_date"] = features["event_timestamp"]
        rows.append(
            make_prediction(5 * index, features["event_id"], probability, **overrides)
        )
    return rows


def edge_case_messages(count=120, seed=2):
    rng = random.Random(seed)
    edge_case_payloads = (
        None,
        " \n",
        "[]",
        "17",
        '{"Age": 4',
        "{'Age': 4}",
        '{"Age": "x", "Gender": "far too long"}',
        "{}",
    )
    edge_case_payloads += (
        '{"Total Charges": 1e8}',
        '{"timestamp": "2025-02-30T00:00:00"}',
        '{"Age": " 41.5 ", "Married": true}',
    )
    return [
        make_message(
            2**40 + 7 * index,
            rng.choice(edge_case_payloads) if rng.random() < 0.3 else to_payload(row),
            rng.choice((0, 0, 5, 31)),
            NOON + timedelta(minutes=rng.choice((0, 5, rng.uniform(-60, 60)))),
        )
        for index, row in enumerate(edge_case_events(count, seed))
    ]


def edge_case_cells(count=90, seed=3):
    rng = random.Random(seed)
    edge_cases = (
        *schema.MISSING_TOKENS,
        " NA",
        "none",
        " 42.5 ",
        "-0.005",
        "2.5e1",
        "1,204.50",
        "99999999999",
        "4 2",
        "٤٢",
    )
    rows = []
    for index, row in enumerate(edge_case_events(count, seed)):
        cells = {
            field.name: None if row.get(field.name) is None else str(row[field.name])
            for field in schema.CUSTOMER_FIELDS
        }
        cells = {
            name: rng.choice(edge_cases) if rng.random() < 0.1 else cell
            for name, cell in cells.items()
        }
        rows.append({"record_no": 2 * index, **cells})
    return rows


def edge_case_tables():
    """Build a complete set of input tables with hot keys, duplicates, nulls and extreme values."""
    scaler_rows = [
        {"feature_name": schema.SCALED_FEATURE_OF[name], "source_column": name}
        | {
            "fill_value": scaler.fill_value,
            "mean_value": scaler.mean,
            "std_value": scaler.deviation,
        }
        for name, scaler in reversed(SPEC.scalers.items())
    ]
    return {
        "raw_events": edge_case_events(),
        "event_messages": edge_case_messages(),
        "customer_snapshot": edge_case_cells(),
        "snapshot_files": [],
        "event_features": edge_case_features(),
        "event_predictions": edge_case_predictions(),
        "forest_nodes": forest_nodes(),
        "scaler_constants": scaler_rows,
    }


def empty_tables():
    """Build input tables that are all empty except for the model tables."""
    return {
        name: rows if name in ("forest_nodes", "scaler_constants") else []
        for name, rows in edge_case_tables().items()
    }


def undated_tables():
    """Build input tables with null event timestamps and no churned customers."""
    tables = edge_case_tables()
    for name, overrides in {
        "raw_events": {"event_timestamp": None, "customer_status": "Stayed"},
        "customer_snapshot": {"customer_status": "Stayed"},
        "event_features": {"event_timestamp": None, "customer_status": 0},
        "event_predictions": {"uploaded_date": None, "customer_status": 0},
        "event_messages": {"payload": "{}"},
    }.items():
        tables[name] = [row | overrides for row in tables[name]]
    return tables


def write_tables(tables, output_dir):
    """Write the input tables to a directory as Parquet files and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, INPUT_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
