"""Tests that shard assignment is a permutation determined only by the input rows and the seed."""

import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from ebbwatch.llm.queries import shard_documents
from ebbwatch.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, records


def test_permute_is_bijective_for_any_count(spark):
    counts = [1, 2, 3, 5, 17, 26, 64, 1001]
    permuted_dfs = (
        spark.range(count).select(lit(count), permute(col("id"), count, 7))
        for count in counts
    )
    actual = reduce(lambda acc, df: acc.union(df), permuted_dfs).collect()
    assert sorted(map(tuple, actual)) == [
        (count, index) for count in counts for index in range(count)
    ]


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permutations = np.array(
        spark.range(2000)
        .select("id", *(permute(col("id"), 2000, seed) for seed in (0, 1)))
        .collect()
    )
    assert np.abs(np.corrcoef(permutations.T) - np.eye(3)).max() < 0.08


def test_permute_stays_in_range_beyond_32_bits(spark):
    count = 10**12 + 7
    permuted_ids = {
        row[0]
        for row in spark.range(count - 500, count)
        .select(permute(col("id"), count, 0))
        .collect()
    }
    assert (
        len(permuted_ids) == 500
        and 0 <= min(permuted_ids) < count // 10 < max(permuted_ids) < count
    )


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = (
        edge_case_documents()
        + [(7, "copy")] * 30
        + [(doc_id, str(doc_id)) for doc_id in range(20)]
    )
    documents_df = with_conflicting_columns(table(spark, rows), "shard")
    single_partition_rows, multi_partition_rows = (
        records(assign_shards(documents_df.repartition(num_partitions), 7))
        for num_partitions in (1, 5)
    )
    assignments = [
        {(row["shard"], row["slot"]): (row["doc_id"], row["text"]) for row in result}
        for result in (single_partition_rows, multi_partition_rows)
    ]
    assert assignments[0] == assignments[1]
    assert sorted(7 * slot + shard for shard, slot in assignments[0]) == list(
        range(len(rows))
    )
    assert Counter(assignments[0].values()) == Counter(rows)
    assert_conflicting_columns_preserved(single_partition_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 3).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard, size in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_query_checksums_every_text_without_python_udfs(spark, data_dir):
    result_df = shard_documents(spark, data_dir)
    assert not any(
        keyword in physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = result_df.collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert sorted(40 * row.slot + row.shard for row in rows) == list(range(len(texts)))
