"""Shuffle NumPy arrays as compressed blocks.

One Spark row per token or suffix would take ten times the corpus size on disk. Operators at that
granularity shuffle one row per sender and receiver instead. Task code sees such a row as a *block*:
a dict of its non-null columns, with binary columns deserialized to arrays.

With a high fan-out, each sender would produce many tiny blocks. In that case, blocks are routed
through relays that merge the output of many senders, keeping blocks large at any corpus size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from math import ceil, log
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.arrays import mix64, is_group_start
from riskframe.session import settings
from riskframe.storage.scratch import materialize

Block = dict[str, Any]
BlockOutput = Iterable[Block | pa.RecordBatch]

# Caps the hot key list sent to every task at 8 MB.
MAX_HOT_KEYS = 2**20
# Maximum number of blocks that rows are partitioned into in one shuffle.
MAX_FAN_OUT = 2**10

_BATCH_BYTES = 4 * 2**20
_SAMPLES_PER_SHARD = 512
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES,
}
# Keep row groups small: rows are megabytes in size, and readers hold a whole row group in memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2 * _BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _compress_array(array: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize an array as its dtype code, byte plane count and compressed data.

    Numbers compress best when split into byte planes, omitting the all-zero high planes. Unsigned
    arrays (text and hashes) are not split, since the compressor can only match their values whole.
    """
    raw, num_planes = np.ascontiguousarray(array).view(np.uint8).ravel(), 0
    if array.dtype.kind != "u":
        max_unsigned = int(array.view(f"u{array.itemsize}").max(initial=1))
        num_planes = ceil(max_unsigned.bit_length() / 8)
        raw = np.concatenate(
            [raw[plane :: array.itemsize] for plane in range(num_planes)]
        )
    return bytes([ord(array.dtype.char), num_planes]) + compressor.compress(raw)


def _decompress_array(
    compressed: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    dtype = np.dtype(chr(compressed[0]))
    num_planes = compressed[1]
    raw = np.frombuffer(decompressor.decompress(memoryview(compressed)[2:]), np.uint8)
    if not num_planes:
        return raw.view(dtype)
    array = np.zeros(len(raw) // num_planes, dtype)
    for plane, values in enumerate(raw.reshape(num_planes, len(array))):
        array.view(np.uint8)[plane :: dtype.itemsize] = values
    return array


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    decompressor = zstandard.ZstdDecompressor()
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield {
            name: (
                _decompress_array(value, decompressor)
                if isinstance(value, bytes)
                else value
            )
            for name, value in row.items()
            if value is not None
        }


def _write(output: BlockOutput, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    binary_columns = {field.name for field in schema if field.type == pa.binary()}
    rows, buffered_bytes = [], 0
    for block in output:
        if isinstance(block, pa.RecordBatch):
            yield block.select(schema.names).cast(schema)
            continue
        compressed = {
            name: _compress_array(block[name], compressor)
            for name in binary_columns & block.keys()
        }
        rows.append(block | compressed)
        buffered_bytes += sum(map(len, compressed.values()))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def to_blocks(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], BlockOutput], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields blocks or plain record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _write(func(batches), arrow_schema), schema)


def map_blocks(
    df: DataFrame, func: Callable[[Block], BlockOutput], schema: str
) -> DataFrame:
    """Apply a function to each block."""
    return to_blocks(
        df, lambda batches: chain.from_iterable(map(func, _read(batches))), schema
    )


def reduce_blocks(
    dfs: Sequence[DataFrame],
    key: str,
    func: Callable[[int, Iterator[Block]], BlockOutput],
    schema: str,
) -> DataFrame:
    """Group the blocks of several DataFrames by ``key`` and stream each group to a function."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> BlockOutput:
        for key_value, blocks in groupby(_read(batches), itemgetter(key)):
            yield from func(key_value, blocks)

    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return to_blocks(
        unioned.repartition(key).sortWithinPartitions(key), reduce_partition, schema
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame using small Arrow batches and clean up its shuffle files."""
    with settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, _LARGE_ROW_PARQUET_OPTIONS)


def concat_field(blocks: Sequence[Block], name: str) -> np.ndarray:
    """Concatenate the named array across all blocks."""
    return np.concatenate([block[name] for block in blocks])


def take_rows(arrays: Block, rows: np.ndarray | slice) -> Block:
    """Select the same rows from each array."""
    return {name: array[rows] for name, array in arrays.items()}


def _partition_by_shard(shard_ids: np.ndarray, arrays: Block) -> Iterator[Block]:
    """Yield one block per destination ``shard``, preserving row order within each block."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    for start, end in pairwise(
        [*np.flatnonzero(is_group_start(shard_ids)), len(shard_ids)]
    ):
        yield {"shard": int(shard_ids[start])} | take_rows(arrays, order[start:end])


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions hashed keys into ``shards`` in ``hops`` shuffles; ``crowded`` lists hot keys."""

    shards: int
    hops: int
    crowded: np.ndarray

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard id, which is monotonically non-decreasing in the key."""
        return (keys >> 32) * np.uint64(self.shards) >> 32

    def is_crowded(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of hot keys, whose rows must be partitioned on another value."""
        return np.isin(keys, self.crowded)

    def send(self, sender: int, to: np.ndarray, arrays: Block) -> Iterator[Block]:
        """Emit first-hop blocks for the shards in ``to``. The schema needs a binary ``to``."""
        return self._hop(1, int(mix64(np.array([sender], np.uint64))[0]), to, arrays)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Route blocks through any remaining hops until ``shard`` is their final destination."""
        for hop in range(2, self.hops + 1):
            blocks = reduce_blocks(
                [blocks], "shard", partial(self._relay, hop), blocks.schema.toDDL()
            )
        return blocks.drop("to")

    def _hop(
        self, hop: int, route_id: int, to: np.ndarray, arrays: Block
    ) -> Iterator[Block]:
        """Route one hop, replacing a digit of ``route_id`` with a digit of the destination hash."""
        if hop == self.hops:
            return _partition_by_shard(to, arrays)
        base = ceil(self.shards ** (1 / self.hops))
        num_routes = base ** (self.hops - hop)
        relay_ids = (
            mix64(to.astype(np.uint64)) % base**hop * num_routes + route_id % num_routes
        )
        return _partition_by_shard(relay_ids, arrays | {"to": to})

    def _relay(self, hop: int, relay_id: int, group: Iterator[Block]) -> BlockOutput:
        for names, schema_group in groupby(sorted(group, key=list), list):
            blocks = list(schema_group)
            to = concat_field(blocks, "to")
            payload_columns = (name for name in names if name not in ("shard", "to"))
            arrays = {
                name: concat_field(blocks, name).reshape(len(to), -1)
                for name in payload_columns
            }
            yield from self._hop(hop, relay_id, to, arrays)


def _sample_stride(per_shard: int) -> int:
    return max(1, per_shard // _SAMPLES_PER_SHARD)


def probes(keys: np.ndarray, per_shard: int) -> np.ndarray:
    """Randomly sample keys so that :func:`plan_partitioning` can estimate the load."""
    is_sampled = (
        np.random.default_rng(len(keys)).integers(
            _sample_stride(per_shard), size=len(keys)
        )
        == 0
    )
    return keys[is_sampled].view(np.int64)


def plan_partitioning(
    samples: DataFrame, per_shard: int, hot_key_fraction: float
) -> ShardPartitioner:
    """Size the shards from the sampled keys in ``probes``. This affects placement, never results.

    A key is hot if its rows alone would fill at least ``hot_key_fraction`` of a shard.
    """
    keys = samples.select(F.explode("probes").alias("key"))
    samples_per_shard = per_shard / _sample_stride(per_shard)
    hot_key_counts = (
        keys.groupBy("key")
        .count()
        .where(F.col("count") >= hot_key_fraction * samples_per_shard)
    )
    hot_keys = (
        hot_key_counts.orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
    )
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    num_shards = max(2, parallelism, ceil(keys.count() / samples_per_shard))
    return ShardPartitioner(
        num_shards,
        ceil(log(num_shards, MAX_FAN_OUT)),
        hot_keys.to_numpy().view(np.uint64),
    )
