"""End-to-end tests of the CLI commands against a single warehouse."""

import pytest
from pyspark.sql.streaming import StreamingQuery

from ebbwatch import cli, schema
from ebbwatch.model.registry import ModelRegistry
from ebbwatch.sources.database import Database
from ebbwatch.sources.topic import FolderTopic
from ebbwatch.sources.warehouse import Dataset


def test_pipeline_from_customer_csv_to_dashboard_view(
    spark, data_root, warehouse, tmp_path
):
    cells_df = (
        Dataset(spark, data_root / "sf0.001")
        .read("customer_snapshot")
        .drop("record_no")
        .coalesce(1)
    )
    customers_path = str(tmp_path / "customers")
    cells_df.toDF(*(field.display_name for field in schema.CUSTOMER_FIELDS)).write.csv(
        customers_path, header=True, escape='"'
    )

    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root], spark)

    with pytest.raises(FileNotFoundError, match="promoted"):
        run_cli("run")
    for num_trees in ("5", "3"):
        run_cli(
            "train", "--customers", customers_path, "--trees", num_trees, "--depth", "3"
        )
    run_cli("promote", "1")
    assert ModelRegistry(spark, warehouse.path("models")).load().forest.tree_count == 5

    for total, maintenance_args in (
        (40, ["compact"]),
        (80, ["rebuild", "--namespace", "retention"]),
    ):
        run_cli(
            "produce",
            "--customers",
            customers_path,
            "--count",
            "40",
            "--seed",
            str(total),
        )
        run_cli("run", "--namespace", "retention")
        run_cli(*maintenance_args)
        assert (
            spark.table("retention.gold").count()
            + warehouse.table("quarantine").read().count()
            == total
        )

    published_rows = sorted(spark.table("retention.gold").collect())
    subset_path = str(tmp_path / "others")
    subset_df = cells_df.limit(100).toDF(
        *(field.display_name for field in schema.CUSTOMER_FIELDS)
    )
    subset_df.select(*(field.display_name for field in schema.ATTRIBUTES)).write.csv(
        subset_path, header=True, escape='"'
    )
    run_cli(
        "train",
        "--customers",
        subset_path,
        "--one-line-records",
        "--trees",
        "2",
        "--depth",
        "2",
    )
    with pytest.raises(ValueError, match="rebuild"):
        run_cli("run", "--namespace", "retention", "--rebuild-gold")
    assert sorted(warehouse.table("gold").read().collect()) == published_rows


def test_listen_writes_events_to_database(spark, warehouse, monkeypatch):
    database = Database.scratch(spark)
    FolderTopic(spark, warehouse.path("topics/events")).publish(
        spark.sql("SELECT '{}' AS payload")
    )
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query: (query.processAllAvailable(), query.stop()),
    )
    jdbc_args = (
        "--jdbc-url",
        database.url,
        "--namespace",
        database.namespace,
        "--jdbc-connections",
        "2",
    )
    cli.main(
        [
            "listen",
            "--warehouse",
            warehouse.root,
            "--every",
            "100 milliseconds",
            *jdbc_args,
        ],
        spark,
    )
    assert database.table("raw_events").read().count() == 1


def test_loads_selected_columns_from_directory(spark, warehouse, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/shops.csv").write_text("Shop,Staff,Rent\nA,3,1.5\n")
    column_args = "--columns", "Staff", "Rent"
    cli.main(
        [
            "load",
            str(tmp_path / "in"),
            "shops",
            "--warehouse",
            warehouse.root,
            *column_args,
        ],
        spark,
    )
    assert warehouse.table("shops").read().dtypes == [
        ("Rent", "double"),
        ("Staff", "bigint"),
    ]
    assert "inferred_type" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "roc_auc: The exact AUC" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "risk_decile_lift",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "lift"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "lift")).count() == 10
