"""Tests for the physical plan properties needed to scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from ebbwatch.queries import evaluation, monitoring
from ebbwatch.session import CHECKPOINT_SETTING, get_shared_dir
from ebbwatch.sources.database import URL_SETTING, Database
from ebbwatch.sources.warehouse import Dataset, Warehouse
from tests.made_up import NOON
from tests.support import physical_plan


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        monitoring.late_event_audit,
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.feature_auc,
    ],
)
def test_ordered_queries_avoid_single_partition_and_cartesian_product(
    spark, data_dir, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        physical_plan(query(spark, data_dir)),
    )


def test_repartitions_only_tables_with_too_few_row_groups(spark, data_root, tmp_path):
    events_df = Dataset(spark, data_root / "sf0.1").read("raw_events", spread=True)
    assert ("Exchange" in physical_plan(events_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    events_df.write.parquet(str(tmp_path / "raw_events.parquet"))
    assert "Exchange" not in physical_plan(
        Dataset(spark, tmp_path).read("raw_events", spread=True)
    )


def test_scratch_warehouse_uses_configured_shared_dir(spark):
    assert Warehouse.scratch(spark).root.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_configured_shared_dir_and_database_url():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    unconfigured_cluster = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(unconfigured_cluster)
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.scratch(unconfigured_cluster)
