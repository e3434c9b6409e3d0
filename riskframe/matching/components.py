"""Distributed connected components for graphs of any diameter."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize

LINKS_PER_TASK = 250_000

_ENDPOINT_COLUMNS = ("left_id", "right_id")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: whichever of it and its neighbours has the lowest seeded hash."""
    left_hash, right_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in _ENDPOINT_COLUMNS
    )
    min_endpoint = F.when(left_hash <= right_hash, F.col("left_id")).otherwise(
        F.col("right_id")
    )
    return (
        edges.withColumn("node", F.explode(F.array(*_ENDPOINT_COLUMNS)))
        .groupBy("node")
        .agg(F.min_by(min_endpoint, F.least(left_hash, right_hash)).alias("leader"))
    )


def _contract_nodes(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge every node into its leader, dropping self-loops and duplicate edges."""
    for endpoint, other_endpoint in (_ENDPOINT_COLUMNS, reversed(_ENDPOINT_COLUMNS)):
        keyed_edges = edges.withColumnRenamed(endpoint, "node")
        joined_df = join_skewed(
            keyed_edges, leaders, ["node"], spread_by=other_endpoint
        )
        edges = joined_df.select(
            "block", other_endpoint, F.col("leader").alias(endpoint)
        ).distinct()
    canonical_edges = edges.withColumns(
        {
            "left_id": F.least(*_ENDPOINT_COLUMNS),
            "right_id": F.greatest(*_ENDPOINT_COLUMNS),
        }
    )
    return canonical_edges.filter("left_id != right_id").distinct()


def _label_blocks(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Label each node with its component. Every block must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoint_ids = pa.concat_arrays(
            [batch[endpoint] for endpoint in _ENDPOINT_COLUMNS for batch in batches]
        )
        nodes = endpoint_ids.unique().sort()
        left, right = np.split(pc.index_in(endpoint_ids, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while len(left):
            # Union-find: attach each root to its smallest adjacent root, then compress paths.
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left][roots_differ]
            right = root[right][roots_differ]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    node_type = edges.schema["left_id"].dataType.simpleString()
    return (
        edges.repartition(num_partitions, "block")
        .select(*_ENDPOINT_COLUMNS)
        .mapInArrow(label_partition, f"node {node_type}, component {node_type}")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every ``node`` in ``edges`` with its ``component``, the id of a representative node.

    ``edges`` has the columns ``left_id`` and ``right_id``, of any type, and a ``block`` key that is
    constant within each component (e.g. a company or a literal). Blocks are labelled in parallel,
    each within one task. While any block exceeds ``edges_per_task`` edges, all nodes are first
    contracted into random neighbours. Each round removes a constant fraction of the nodes, so even
    a long path needs few rounds (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = materialize(edges.select("block", *_ENDPOINT_COLUMNS))
    leaders_by_round = []
    while True:
        block_sizes = edges.groupBy("block").count()
        max_block_size, num_edges = block_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        if (max_block_size or 0) <= edges_per_task:
            break
        leaders_by_round.append(
            materialize(_elect_leaders(edges, seed=len(leaders_by_round)))
        )
        edges = materialize(_contract_nodes(edges, leaders_by_round[-1]))

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    labels = _label_blocks(
        edges, max(parallelism, ceil((num_edges or 0) / edges_per_task))
    )
    for leaders in reversed(leaders_by_round):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = join_skewed(
            leaders, leader_labels, ["leader"], "left", spread_by="node"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, *, spread_by: str
) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    joined_df = join_skewed(df, labels, [node_col], "left", spread_by=spread_by)
    return joined_df.withColumn("component", F.coalesce("component", node_col))
