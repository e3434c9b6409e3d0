"""Link 64-bit fingerprints within a Hamming radius using a forest of BK-trees.

A BK-tree keys each child by its distance to the parent (Burkhard and Keller, 1973). By the triangle
inequality, a query at distance d from a node can only match in subtrees whose edge distance is
within the radius of d.

A single global tree would have to serve every query, so the bits are split into blocks instead.
Fingerprints within radius r differ in at most r blocks and match in the rest. For each combination
of matching blocks, fingerprints are sharded by their values in those blocks, and each fingerprint
is only queried against the trees in its own shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.blocks import Block, map_blocks
from riskframe.operators.skew import repartition_for_fan_out, join_skewed
from riskframe.storage.scratch import materialize, materialized_bytes

TREE_NODES = 2**11
MAX_BROADCAST_BYTES = 16 * 2**20

_BITS = 64
_EDGES = _BITS + 1


def build_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree of unsigned values, returning level-order nodes and the non-root slots.

    A node's slot is ``parent_index * 65 + distance_to_parent``. Slots are sorted, so a node's
    children are contiguous and ordered by distance.
    """
    nodes, slots = values[:1], np.empty(0, np.int64)
    pending = values[1:]
    parents = np.zeros(len(values) - 1, np.int64)
    while len(pending):
        target_slots = parents * _EDGES + np.bitwise_count(pending ^ nodes[parents])
        new_slots, first_indices, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse, first_indices)
        nodes = np.append(nodes, pending[first_indices])
        slots = np.append(slots, new_slots)
        pending = np.delete(pending, first_indices)
    return nodes, slots


def search_tree(
    nodes: np.ndarray, slots: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching queries and nodes at each level of the tree."""
    first_child = 1 + arrays.sizes_to_offsets(
        np.bincount(slots, minlength=len(nodes) * _EDGES)
    )
    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), np.int64)
    while len(query_idx):
        distance = np.bitwise_count(queries[query_idx] ^ nodes[node_idx]).astype(
            np.int16
        )
        yield query_idx[distance <= radius], node_idx[distance <= radius]
        start = first_child[node_idx * _EDGES + np.maximum(distance - radius, 0)]
        count = (
            first_child[node_idx * _EDGES + np.minimum(distance + radius, _BITS) + 1]
            - start
        )
        query_idx = np.repeat(query_idx, count)
        node_idx = arrays.concat_ranges(start, count)


def _build_tree_block(group: Block) -> Iterator[Block]:
    nodes, slots = build_tree(np.array(group["values"], np.int64).view(np.uint64))
    yield {
        "shard": group["shard"],
        "tree": group["tree"],
        "nodes": nodes,
        "slots": slots,
    }


def _search_tree_links(visit: Block, radius: int) -> Iterator[pa.RecordBatch]:
    """Search one tree and use union-find to link each match to its component's root."""
    nodes = visit["nodes"]
    queries = np.array(visit["values"], np.int64).view(np.uint64)
    values, inverse = np.unique(
        np.append(nodes, queries).view(np.int64), return_inverse=True
    )
    root = np.arange(len(values))
    for query_idx, node_idx in search_tree(nodes, visit["slots"], queries, radius):
        left = inverse[len(nodes) + query_idx]
        right = inverse[node_idx]
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
    is_linked = root != np.arange(len(values))
    yield pa.record_batch(
        {"left_id": values[root[is_linked]], "right_id": values[is_linked]}
    )


def _shard_masks(radius: int, num_shards: int) -> list[int]:
    """Return signed bit masks such that fingerprints within the radius match under at least one.

    More blocks produce more and wider masks, so this uses the fewest that can fill all shards.
    """
    num_blocks = radius + 1
    while 2 ** (_BITS * (num_blocks - radius) // num_blocks) < num_shards:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _partition_into_trees(values: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Group values by ``shard`` and ``tree``, splitting oversized shards into several trees."""
    num_shards = max(1, ceil(2 * values.count() / tree_nodes))
    shard_ids = [
        F.pmod(F.xxhash64(F.col("value").bitwiseAND(mask)), num_shards)
        + mask_index * num_shards
        for mask_index, mask in enumerate(_shard_masks(radius, num_shards))
    ]
    sharded = values.withColumn("shard", F.explode(F.array(shard_ids)))
    tree_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_nodes).alias("trees")
    )
    return (
        join_skewed(sharded, tree_counts, ["shard"], spread_by="value")
        .groupBy(
            "shard",
            "trees",
            F.pmod(F.xxhash64("value", "shard"), "trees").alias("tree"),
        )
        .agg(F.collect_list("value").alias("values"))
    )


def find_near_duplicate_links(
    fingerprints: DataFrame,
    radius: int,
    tree_nodes: int = TREE_NODES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return links (``left_id``, ``right_id``) connecting ``fingerprint`` values within the radius.

    Connections may be transitive, so a large cluster yields few links rather than all pairs. Trees
    are built on the executors and hold up to about ``tree_nodes`` nodes. The forest is broadcast if
    it fits in ``max_broadcast_bytes``; otherwise it is joined to the queries with a sort-merge
    join. Both strategies produce the same links.
    """
    if not 0 <= radius < _BITS // 2:
        raise ValueError(f"the radius must be from 0 to {_BITS // 2 - 1} bits")
    values = materialize(
        fingerprints.select(F.col("fingerprint").alias("value")).distinct()
    )
    groups = materialize(_partition_into_trees(values, radius, tree_nodes))
    forest = materialize(
        map_blocks(
            groups,
            _build_tree_block,
            "shard long, tree long, nodes binary, slots binary",
        )
    )
    # Matching is symmetric, so each group can skip the trees before its own.
    queries = groups.withColumn(
        "tree", F.explode(F.sequence("tree", F.col("trees") - 1))
    )
    if materialized_bytes(forest) <= max_broadcast_bytes:
        tree_queries = repartition_for_fan_out(queries, "tree", "values").join(
            F.broadcast(forest), ["shard", "tree"]
        )
    else:
        tree_queries = repartition_for_fan_out(
            queries.join(forest.hint("merge"), ["shard", "tree"]), "tree", "values"
        )
    tree_queries = tree_queries.select("values", "nodes", "slots")
    find_links = partial(_search_tree_links, radius=radius)
    return map_blocks(
        tree_queries, find_links, "left_id long, right_id long"
    ).distinct()
