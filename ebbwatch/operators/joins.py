"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from ebbwatch.functions.quoting import identifier
from ebbwatch.operators.columns import content_hash, collect_single_row
from ebbwatch.session import materialize, shuffle_partitions

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(BROADCAST_SETTING).strip().lower()
    ).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def fits_broadcast(df: DataFrame) -> bool:
    """Check a flat DataFrame against the broadcast threshold, using its measured size instead of Spark's estimate."""
    varlen_columns = [
        identifier(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join(
        [
            f"{8 * len(df.columns)}L",
            *(f"coalesce(octet_length({name}), 0)" for name in varlen_columns),
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= broadcast_limit(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with NULL matching NULL, keeping the key columns of the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with unique keys; `how` is left, inner, left_semi or left_anti.

    The lookup table is scanned to measure its size, so pass one that is stored or materialized. It is
    broadcast if small enough. Otherwise both sides are shuffled, with the hot keys of `df` salted.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`, a materialized table of distinct keys.

    A min/max filter on the first key column is pushed down so that the source can skip most other rows.
    """
    first_key = col(keys_df.columns[0])
    pruned = df.filter(
        first_key.isNull()
        | first_key.between(
            *collect_single_row(keys_df.agg(F.min(first_key), F.max(first_key)))
        )
    )
    return lookup_join(pruned, keys_df, keys_df.columns, "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each key in proportion to its share of the rows in `df`."""
    key_counts = materialize(df.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_partition = (
        key_counts.agg(F.sum("_rows")).first()[0] or 0
    ) // shuffle_partitions(df.sparkSession) + 1
    # There are always fewer hot keys than shuffle partitions, which bounds the broadcast size.
    num_buckets = ceil(col("_rows") / rows_per_partition).alias("_parts")
    hot_keys = broadcast(key_counts.select(*keys, num_buckets).filter("_parts > 1"))

    # The partition ID distinguishes duplicate rows and is stable across task retries.
    salt = pmod(xxhash64("_salt", content_hash(df)), "_parts")
    salted = null_safe_join(
        df.withColumn("_salt", spark_partition_id()), hot_keys, keys
    )
    salted = salted.withColumn(
        "_salt", when(col("_parts").isNull(), 0).otherwise(salt)
    ).drop("_parts")
    replicated = null_safe_join(lookup, hot_keys, keys)
    replicated = replicated.withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
    ).drop("_parts")
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
