"""Streaming ingestion from the event topic into the raw table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.columns import with_pushdown_barrier
from ebbwatch.operators.messages import (
    accepted_events,
    parse_messages,
    rejected_messages,
)
from ebbwatch.schema import ATTRIBUTE_NAMES, INGESTED_SCHEMA, QUARANTINE_SCHEMA
from ebbwatch.session import cached, default_settings
from ebbwatch.sources.table import Batch, Table
from ebbwatch.streaming.run import StreamRun

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_messages(
    messages: DataFrame, raw: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Write each message exactly once: to `raw` as a typed event, or to `quarantine` with a rejection reason.

    Messages with values that `raw` cannot store are quarantined, so a poison message cannot block the topic.
    """
    raw.create(INGESTED_SCHEMA)
    quarantine.create(QUARANTINE_SCHEMA)

    def write_batch(parsed_df: DataFrame, batch: Batch) -> None:
        with cached(parsed_df):
            raw.append(accepted_events(parsed_df), batch)
            quarantine.append(rejected_messages(parsed_df), batch)

    return run.start(
        parse_messages(messages, raw.unstorable(INGESTED_SCHEMA)), write_batch
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by timestamp and all attributes, and also by event ID if the timestamp is null.

    Duplicates can arrive arbitrarily late, so there is no watermark; the state is one digest per event.
    """

    def is_first_in_batch(digests: pa.Array) -> pa.Array:
        # Dictionary codes are assigned in order of first occurrence.
        codes = digests.dictionary_encode().indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)

    key_exprs = (
        *ATTRIBUTE_NAMES,
        "unix_micros(event_timestamp)",
        "IF(event_timestamp IS NULL, event_id, NULL)",
    )
    key_json = f"to_json(array({', '.join(f'string({expr})' for expr in key_exprs)}))"
    hashed_df = with_pushdown_barrier(
        events.selectExpr("*", f"unhex(sha2({key_json}, 256)) AS _digest")
    )
    # Streaming dropDuplicates shuffles before it deduplicates. Deduplicating within each task first
    # prevents skew from a heavily duplicated event. Only the digests are sent to Python.
    prefiltered_df = hashed_df.filter(
        arrow_udf(is_first_in_batch, "boolean").asNondeterministic()("_digest")
    )
    return prefiltered_df.dropDuplicates(["_digest"]).drop("_digest")


def deduplicate_stream(
    events: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated events to the table. State is kept in RocksDB because the digests outgrow memory."""
    with default_settings(events.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return run.append(deduplicate_events(events), table)
