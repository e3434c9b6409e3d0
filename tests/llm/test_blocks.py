"""Tests for shuffling arrays in blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm.blocks import ShardPartitioner, map_blocks, plan_partitioning
from tests.comparing import collect_rows


@pytest.mark.parametrize(("hops", "most_blocks"), [(1, 27 * 27), (3, 27 * 3)])
def test_shuffle_routes_rows_to_shards_with_bounded_block_count(
    spark, hops, most_blocks
):
    partitioner = ShardPartitioner(27, hops, np.empty(0, np.uint64))

    def partition_values(row):
        values = np.arange(-50, 50) + 100 * row["id"]
        return partitioner.send(row["id"], values % 27, {"values": values})

    def unpack_block(block):
        shard_ids = np.full(len(block["values"]), block["shard"])
        yield pa.record_batch({"value": block["values"], "shard": shard_ids})

    blocks_df = map_blocks(
        spark.range(27), partition_values, "shard long, to binary, values binary"
    )
    shuffled_df = partitioner.deliver(blocks_df)
    rows = collect_rows(map_blocks(shuffled_df, unpack_block, "value long, shard long"))
    assert rows == [(value, value % 27) for value in range(-50, 2_650)]
    assert max(blocks_df.count(), shuffled_df.count()) <= most_blocks


def test_detects_hot_key_with_a_third_of_the_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id"))
    partitioner = plan_partitioning(
        spark.range(30_000).select(F.array(key).alias("probes")), 100, 0.5
    )
    assert (partitioner.shards, partitioner.crowded.tolist()) == (300, [7])
