"""Run streaming queries that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.history import upsert_by_keys
from ebbwatch.sources.parquet_table import ParquetTable
from ebbwatch.sources.table import Batch, Table

BatchWriter = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger for a streaming query.

    With an `interval`, such as "5 minutes", the query runs in the background. Without one, the call
    blocks until all available data is processed, which suits scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, df: DataFrame, write_batch: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`, with an identifier that lets the table detect replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df,
                Batch(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                ),
            )

        writer = df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append the stream's rows to the table."""
        table.create(df.schema)
        return self.start(df, _make_idempotent(table, table.append))

    def upsert(
        self, aggregates: DataFrame, table: ParquetTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Keep the table in sync with a running aggregate, upserting only the groups that changed."""
        table.create(aggregates.schema)

        def merge_batch(updates_df: DataFrame, batch: Batch) -> None:
            table.merge(updates_df, keys, upsert_by_keys(keys), batch)

        return self.start(aggregates, _make_idempotent(table, merge_batch), "update")


def _make_idempotent(table: Table, write_batch: BatchWriter) -> BatchWriter:
    def write_once(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # A stateful query commits its state only when the whole batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)

    return write_once
