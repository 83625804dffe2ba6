"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch import schema
from ebbwatch.model.forest import Forest
from ebbwatch.operators.history import upsert_by_keys
from ebbwatch.queries import ingest_sql, monitoring_sql, publishing_sql
from ebbwatch.sources.warehouse import INPUT_SCHEMAS
from ebbwatch.streaming import monitors
from ebbwatch.streaming.ingest import deduplicate_stream
from ebbwatch.streaming.run import StreamRun
from tests import made_up
from tests.made_up import SPEC
from tests.support import assert_matches_sql, create_df, records

TABLES = made_up.edge_case_tables()


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A run that fails after writing a batch but before Spark commits it, so a restart replays the batch."""

    def start(self, stream_df, write_batch, output_mode="append"):
        def write_and_crash(batch_df, batch):
            write_batch(batch_df, batch)
            raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            super().start(stream_df, write_and_crash, output_mode)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return made_up.write_tables(TABLES, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def forest(spark):
    return Forest(create_df(spark, TABLES["forest_nodes"], schema.NODE_SCHEMA))


@pytest.fixture
def in_instalments(spark, warehouse):
    """Run a job on one half of an input, crash it on the other half, and restart it twice."""

    def run_with_restarts(table_name, job):
        source = warehouse.table("source")
        target = warehouse.table("target")
        normal_run = StreamRun(warehouse.checkpoint("job"))
        crashing_run = CrashingRun(warehouse.checkpoint("job"))
        for rows, run in (
            (TABLES[table_name][1::2], normal_run),
            (TABLES[table_name][::2], crashing_run),
            ([], normal_run),
            ([], normal_run),
        ):
            if rows:
                source.append(
                    create_df(spark, rows, INPUT_SCHEMAS[table_name]).coalesce(2)
                )
            job(source.stream(), target, run)
        return target.read()

    return run_with_restarts


def test_deduplication(in_instalments, folder):
    deduplicated_df = in_instalments("raw_events", deduplicate_stream)
    assert_matches_sql(
        deduplicated_df, ingest_sql.DISTINCT_EVENTS, folder, ["event_id"]
    )
    assert all(row in TABLES["raw_events"] for row in records(deduplicated_df))


def test_most_duplicates_are_dropped_before_stateful_operator(spark, warehouse):
    source = warehouse.table("source")
    target = warehouse.table("target")
    event_df = create_df(spark, [made_up.make_event(0)], schema.EVENT_SCHEMA).drop(
        "event_id"
    )
    source.append(event_df.selectExpr("explode(sequence(1L, 50000L)) AS event_id", "*"))
    query = deduplicate_stream(
        source.stream(), target, StreamRun(warehouse.checkpoint("job"))
    )
    assert target.read().count() == 1
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 50
    )


@pytest.mark.parametrize(
    "name, aggregate, keys, sql",
    [
        (
            "raw_events",
            monitors.running_value_counts,
            ["column_name", "value_text"],
            monitoring_sql.EVENT_VALUE_COUNTS,
        ),
        (
            "raw_events",
            lambda events_df: monitors.running_scaler_statistics(events_df, SPEC),
            ["feature_name"],
            monitoring_sql.EVENT_SCALER_STATISTICS,
        ),
        (
            "event_messages",
            monitors.ingest_health,
            ["window_start"],
            ingest_sql.INGEST_HEALTH,
        ),
        (
            "event_predictions",
            monitors.risk_by_window,
            ["window_start"],
            publishing_sql.RISK_WINDOWS,
        ),
    ],
    ids=["values", "statistics", "health", "risk"],
)
def test_running_aggregates(in_instalments, folder, name, aggregate, keys, sql):
    result_df = in_instalments(
        name,
        lambda stream_df, target, run: run.upsert(aggregate(stream_df), target, keys),
    )
    assert_matches_sql(result_df, sql, folder)


def test_long_running_stream_processes_appends_and_ignores_rewrites(spark, warehouse):
    source = warehouse.table("source")
    target = warehouse.table("target")
    source.append(spark.range(3))
    query = StreamRun(warehouse.checkpoint("copy"), "100 milliseconds").append(
        source.stream(), target
    )
    try:
        source.replace(source.read())
        source.merge(spark.range(2), ["id"], upsert_by_keys(["id"]))
        source.append(spark.range(3, 5))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.id for row in target.read().collect()) == [0, 1, 2, 3, 4]
