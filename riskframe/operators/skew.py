"""Joins and row numbering that handle data skew."""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import get_shuffle_partitions
from riskframe.storage.scratch import materialize, materialized_bytes

# Clusters disable automatic broadcast joins because size estimates can be wrong. A table whose
# measured size is within this limit is still safe to broadcast.
ALWAYS_BROADCAST_BYTES = 2**17

_SALTS_PER_PARTITION = 4
# Keys with a smaller share of the rows are left to Spark's adaptive skew join.
_MIN_HOT_KEY_SHARE = 0.001
_MERGE_GROUPS = 256


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def find_heavy_hitters(
    rows: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Return each ``value`` estimated to occur in at least ``min_share`` of the rows.

    The result includes its estimated ``count`` and the ``total`` row count. Each estimate is off
    by less than ``error`` times the total. Only fixed-size sketches are shuffled, and they are
    merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = F.lit(ceil(3 / error))
    merged_sketch = (
        rows.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant: a global aggregate would fail to combine sketches on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", "sketch", max_items_tracked
    )
    estimates = merged_sketch.select(
        F.inline(frequent_items).alias("value", "count"), "total"
    )
    return estimates.filter(F.col("count") >= F.col("total") * min_share)


def _is_hot_key(rows: DataFrame, on: Sequence[str], share: float) -> Column:
    """Return a predicate matching keys estimated to hold at least ``share`` of the rows.

    The threshold bounds the number of hot keys, so they are safe to collect to the driver.
    """
    # Hashes depend on the data type, so cast in case the other side's join key has a different one.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in on))
    return key_hash.isin(
        [
            row.value
            for row in find_heavy_hitters(rows, key_hash, share, share / 8).collect()
        ]
    )


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``rows`` may be skewed on the join key.

    ``other`` is materialized and broadcast if its measured size is within the session's threshold.
    Otherwise one pass over ``rows`` finds the hot keys. Their rows are salted by a hash of the
    ``spread_by`` column, and only the matching rows of ``other`` are replicated for each salt.
    """
    spark = other.sparkSession
    other = materialize(other)
    if materialized_bytes(other) <= max(
        _get_broadcast_threshold(spark), ALWAYS_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(other), list(on), how)

    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    is_hot = _is_hot_key(rows, on, max(1 / num_salts, _MIN_HOT_KEY_SHARE))
    salts_per_key = F.when(is_hot, num_salts).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), salts_per_key))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def repartition_for_fan_out(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so it would otherwise run such a step in too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), F.xxhash64(*by))


def sum_preceding(
    column: Column | str, group_cols: Sequence[str], order_col: str
) -> Column:
    """Return the running sum within each group, excluding the current row.

    Each group is processed by a single task, so keep group sizes bounded.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def with_row_numbers(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort a whole group in one task. Instead, range partitioning splits large groups,
    rows are numbered within each partition, and per-partition counts provide the offsets.
    The group columns must not be null.
    """
    # Range partitioning reads its input twice, the first time to sample the range boundaries.
    partitioned = materialize(
        materialize(rows)
        .repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_run": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
        )
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_run")
        .agg(F.min("_serial").alias("first"), F.count("*").alias("length"))
        .select(
            *group_cols,
            "_run",
            (sum_preceding("length", group_cols, "_run") - F.col("first") + 1).alias(
                "_offset"
            ),
            F.sum("length").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    position = F.col("_serial") + F.col("_offset")
    return partitioned.join(offsets, [*group_cols, "_run"]).select(
        *rows.columns, position.alias("position"), "group_size"
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return each group's first ``count`` rows, with a 1-based row number in the column ``rank``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` rows (1000), Spark applies the limit
    before and after the shuffle, so a skewed group shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= count)
