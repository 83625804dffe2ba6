"""The command line: one command per job that a scheduler would start."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.registry import ModelRegistry
from ebbwatch.model.training import ForestParams
from ebbwatch.model.tuning import FULLY_GROWN
from ebbwatch.operators.inference import describe_columns, infer_table
from ebbwatch.operators.ordering import number_rows
from ebbwatch.plans import event_flow
from ebbwatch.plans.loading import publish_stand_in_events
from ebbwatch.plans.modelling import challenge_model, train_model, tune_model
from ebbwatch.plans.transform import compact_table
from ebbwatch.queries import (
    evaluation,
    features,
    ingest,
    monitoring,
    publishing,
    scoring,
    training,
)
from ebbwatch.session import build_session
from ebbwatch.sources.csv_files import read_customer_csv, read_whole_files
from ebbwatch.sources.database import Database
from ebbwatch.sources.topic import FolderTopic, KafkaTopic, Topic
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.streaming.ingest import ingest_messages
from ebbwatch.streaming.run import StreamRun

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        features,
        training,
        scoring,
        publishing,
        evaluation,
        monitoring,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. A failure raises, so that the process ends with an error."""
    options = _build_parser().parse_args(arguments)
    if options.job is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        options.job(spark or build_session(), options)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on the customer file and promote it."""
    cells, _ = number_rows(_read_raw_customers(spark, options), "record_no")
    if options.tune:
        params = replace(FULLY_GROWN, max_fit_rows=options.max_fit_rows)
        tune_model(cells, _create_registry(spark, options), params=params).show(
            truncate=False
        )
    else:
        _create_registry(spark, options).save(
            train_model(cells, _forest_params(options)), promote=True
        )


def retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on the stored features, and promote the new model if it does better on the latest week."""
    stored = Warehouse(spark, options.warehouse).table(event_flow.FEATURES).read()
    verdict = challenge_model(
        stored, _create_registry(spark, options), _forest_params(options)
    ).first()
    print(
        f"AUC {verdict.new_auc:.4f} against {verdict.saved_auc:.4f}; promoted: {verdict.promoted}"
    )


def promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Choose the saved model that scoring loads."""
    _create_registry(spark, options).promote(options.version)


def produce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send stand-in events, drawn from the customer file's frequencies, to the topic."""
    publish_stand_in_events(
        _read_raw_customers(spark, options),
        _create_topic(spark, options),
        options.count,
        options.seed,
    )


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a warehouse table by a folder of headed CSV files, with inferred types, and describe it."""
    records, columns = infer_table(
        read_whole_files(spark, options.folder), options.columns
    )
    table = Warehouse(spark, options.warehouse).table(options.table)
    table.replace(records)
    describe_columns(table.read(), columns).orderBy("column_name").show(
        len(columns), truncate=False
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take what has arrived through the stages from the topic to the gold table."""
    store = _create_store(spark, options)
    messages = (
        _create_topic(spark, options).stream() if "ingest" in options.stages else None
    )
    model = (
        _create_registry(spark, options).load()
        if set(options.stages) - {"ingest"}
        else None
    )
    if options.jdbc_url:
        position = _ingest_checkpoint_path(spark, options)
        event_flow.run_database_stages(
            store, position, messages, model, options.stages, options.text_gold
        )
    else:
        event_flow.run_stages(
            store,
            messages,
            model,
            options.stages,
            not options.rebuild_gold,
            options.text_gold,
        )
        if "publish" in options.stages:
            for name in (
                (event_flow.GOLD, event_flow.GOLD_TEXT)
                if options.text_gold
                else (event_flow.GOLD,)
            ):
                store.table(name).register(options.namespace, name)


def listen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the topic continuously, until the process is stopped."""
    raw, quarantine = event_flow.stage_tables(
        _create_store(spark, options), event_flow.RAW, event_flow.QUARANTINE
    )
    standing = StreamRun(_ingest_checkpoint_path(spark, options), options.every)
    ingest_messages(
        _create_topic(spark, options).stream(), raw, quarantine, standing
    ).awaitTermination()


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Encode, score and publish all stored events again with the promoted model."""
    store = _create_store(spark, options)
    event_flow.rebuild_history(store, _create_registry(spark, options).load())
    if not options.jdbc_url:
        store.table(event_flow.GOLD).register(options.namespace, event_flow.GOLD)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the feature table with one row per event, and list the folders that it no longer needs."""
    table = Warehouse(spark, options.warehouse).table(event_flow.FEATURES)
    compact_table(table)
    print("\n".join(table.superseded_folders()))


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _read_raw_customers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_customer_csv(
        spark, options.customers, line_breaks_in_cells=not options.one_line_records
    )


def _forest_params(options: argparse.Namespace) -> ForestParams:
    return ForestParams(
        trees=options.trees, max_depth=options.depth, max_fit_rows=options.max_fit_rows
    )


def _create_store(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | Database:
    if not options.jdbc_url:
        return Warehouse(spark, options.warehouse)
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else None
    )
    return Database(
        spark, options.jdbc_url, options.namespace, properties, options.jdbc_connections
    )


def _ingest_checkpoint_path(spark: SparkSession, options: argparse.Namespace) -> str:
    return Warehouse(spark, options.warehouse).checkpoint(
        "database_ingest" if options.jdbc_url else "ingest"
    )


def _create_registry(spark: SparkSession, options: argparse.Namespace) -> ModelRegistry:
    return ModelRegistry(spark, Warehouse(spark, options.warehouse).path("models"))


def _create_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(spark, options.kafka, options.topic)
    return FolderTopic(
        spark, Warehouse(spark, options.warehouse).path(f"topics/{options.topic}")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Churn prediction jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=shared
        )
        added.set_defaults(job=job)
        return added

    warehouse, customers, topic, forest, store = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="the folder for tables, stream positions and models",
    )
    customers.add_argument(
        "--customers",
        required=True,
        help="the labelled CSV file, or a folder of such files",
    )
    customers.add_argument(
        "--one-line-records",
        action="store_true",
        help="no cell has a line break, so many tasks can share a file",
    )
    topic.add_argument("--topic", default="events", help="the name of the event topic")
    topic.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="Kafka brokers; without them the topic is a folder",
    )
    forest.add_argument("--trees", type=int, default=ForestParams.trees)
    forest.add_argument("--depth", type=int, default=ForestParams.max_depth)
    forest.add_argument(
        "--max-fit-rows",
        type=int,
        default=ForestParams.max_fit_rows,
        help="a fit samples larger tables down to this",
    )
    store.add_argument(
        "--namespace",
        default="churn",
        help="the schema in Spark's catalog or in the database",
    )
    store.add_argument(
        "--jdbc-url",
        help="keep the tables in this database instead of in the warehouse",
    )
    store.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file of connection properties"
    )
    store.add_argument(
        "--jdbc-connections",
        type=int,
        help="how many connections a read or write may use",
    )

    command(train, warehouse, customers, forest).add_argument(
        "--tune",
        action="store_true",
        help="search the full grid instead of using --trees and --depth",
    )
    command(retrain, warehouse, forest)
    command(promote, warehouse).add_argument("version", type=int)

    producing = command(produce, warehouse, customers, topic)
    producing.add_argument(
        "--count", type=int, help="by default as many as the file has records"
    )
    producing.add_argument("--seed", type=int, default=0)

    loading = command(load, warehouse)
    loading.add_argument("folder")
    loading.add_argument("table")
    loading.add_argument(
        "--columns", nargs="+", metavar="HEADER", help="load only these"
    )

    running = command(run, warehouse, topic, store)
    running.add_argument(
        "--stages", nargs="+", choices=event_flow.STAGES, default=event_flow.STAGES
    )
    running.add_argument(
        "--rebuild-gold",
        action="store_true",
        help="publish all rows again, not only the new ones",
    )
    running.add_argument(
        "--text-gold",
        action="store_true",
        help="also rebuild gold_text, in the all-text layout",
    )

    listening = command(listen, warehouse, topic, store)
    listening.add_argument(
        "--every", default="1 minute", help="the time between batches"
    )
    command(rebuild, warehouse, store)
    command(compact, warehouse)

    querying = command(query)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument("--data", required=True, help="the folder of input tables")
    querying.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    commands.add_parser("list", help="Name the queries.").set_defaults(job=None)
    return parser
