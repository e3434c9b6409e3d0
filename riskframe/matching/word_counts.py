"""Term frequency statistics for each text, computed without shuffling one row per occurrence.

Texts are partitioned into tiles of bounded size. A small block fits in one tile, while a large one
is split across many. Counts are pre-aggregated by term in each tile, summed across tiles and joined
back to the tiles. Each text is therefore shuffled once, and a common term once per tile.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.storage.scratch import materialize

# Target number of term occurrences per tile.
TILE_WORDS = 500_000
# Blocks are split into parts of at most about 1/N of a tile, which keeps tile sizes balanced.
_PARTS_PER_TILE = 4

# A term's spread describes which other texts in the block contain it: none (OWN), only texts
# distant in time (FAR), a few nearby texts (FEW), or enough to make it a hot term (CROWD).
OWN, FAR, FEW, CROWD = range(4)

_TERM_GROUP_COLUMNS = ["term", "block_hash", "period"]
_TILE_COUNTS_SCHEMA = (
    "term long, block_hash long, period long, texts long, frequency long, tile int"
)
_TERM_COUNTS_SCHEMA = (
    "text_id long, block_hash long, period long, terms array<long>, counts array<int>,"
    " frequencies array<long>, spreads array<byte>"
)


def _assign_tiles(texts: DataFrame) -> tuple[DataFrame, int]:
    """Partition texts by ``tile`` and flag ``split`` blocks. Return the texts and the tile count."""
    block_sizes = materialize(
        texts.groupBy("block_hash").agg(F.sum(F.size("terms")).alias("words"))
    )
    total_terms = block_sizes.agg(F.sum("words")).first()[0] or 0
    num_tiles = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        ceil(total_terms / TILE_WORDS),
    )
    num_parts = F.ceil(F.col("words") * _PARTS_PER_TILE / TILE_WORDS)
    large_blocks = block_sizes.select("block_hash", num_parts.alias("parts")).filter(
        "parts > 1"
    )
    tile_id = F.pmod(
        F.xxhash64("block_hash", F.pmod(F.xxhash64("text_id"), "parts")),
        F.lit(num_tiles),
    )
    tiled_texts = texts.join(F.broadcast(large_blocks), "block_hash", "left").select(
        *texts.columns,
        F.isnotnull("parts").alias("split"),
        tile_id.cast("int").alias("tile"),
    )
    return tiled_texts.repartition(num_tiles, "tile"), num_tiles


def _run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that start a run of equal keys."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


class _Tile:
    """A tile's terms, each with its text's ``row``, its ``count`` there and its group index ``use``.

    ``uses`` holds the aggregates for each (term, block, period) group, sorted by those keys.
    """

    def __init__(self, texts: pa.Table):
        self.texts = texts.sort_by(
            [("block_hash", "ascending"), ("period", "ascending")]
        )
        term_lists = self.texts["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        row_indices = pc.list_parent_indices(term_lists).to_numpy()[order]
        starts = np.flatnonzero(_run_start_mask(terms, row_indices))
        self.term = terms[starts]
        self.row = row_indices[starts]
        self.count = np.diff(starts, append=len(terms)).astype(np.int32)

        names = ("block_hash", "period", "split", "copies")
        occurrences = {"term": self.term} | {
            n: self.texts[n].to_numpy()[self.row] for n in names
        }
        is_group_start = _run_start_mask(
            *(occurrences[name] for name in _TERM_GROUP_COLUMNS)
        )
        starts = np.flatnonzero(is_group_start)
        self.use = np.cumsum(is_group_start) - 1
        self.uses = {
            name: occurrences[name][starts] for name in (*_TERM_GROUP_COLUMNS, "split")
        }
        self.uses["texts"] = np.diff(starts, append=len(is_group_start))
        self.uses["events"] = np.add.reduceat(occurrences["copies"], starts)


def _count_tile_terms(texts: pa.Table, by_period: bool) -> pa.Table:
    """Pre-aggregate a tile's counts by (term, block, period) for split blocks, otherwise by term."""
    groups = _Tile(texts).uses
    group_counts = pa.table(
        {
            "term": groups["term"],
            **{
                n: pa.array(groups[n], mask=~groups["split"])
                for n in (*_TERM_GROUP_COLUMNS[1:], "texts")
            },
            "frequency": (
                np.ones_like(groups["events"]) if by_period else groups["events"]
            ),
        }
    )
    sums = group_counts.group_by(_TERM_GROUP_COLUMNS, use_threads=False).aggregate(
        [("texts", "sum"), ("frequency", "sum")]
    )
    columns = sums.select([*_TERM_GROUP_COLUMNS, "texts_sum", "frequency_sum"]).columns
    tile_ids = pa.repeat(texts["tile"][0], len(sums))
    return pa.table([*columns, tile_ids], names=[*group_counts.column_names, "tile"])


def _totals(tile_counts: DataFrame, by_period: bool) -> DataFrame:
    """Compute the totals across all tiles for each row of the per-tile counts."""
    block_window = Window.partitionBy("term", "block_hash")
    period_window = block_window.orderBy("period")
    frequency = F.col("frequency")
    if by_period:
        frequency = F.when(
            F.lag("period").over(period_window) == F.col("period"), 0
        ).otherwise(frequency)
    return tile_counts.select(
        "tile",
        *_TERM_GROUP_COLUMNS,
        frequency.alias("frequency"),
        F.sum("texts").over(period_window.rangeBetween(-1, 1)).alias("near"),
        (F.sum("texts").over(block_window) > 1).alias("shared"),
    ).withColumn("frequency", F.sum("frequency").over(Window.partitionBy("term")))


def _with_totals(
    texts: pa.Table, totals: pa.Table, hot_term_threshold: int
) -> pa.Table:
    tile = _Tile(texts)
    groups = tile.uses
    same_term_and_block = ~_run_start_mask(groups["term"], groups["block_hash"])[1:]
    is_adjacent = same_term_and_block & (np.diff(groups["period"]) == 1)
    text_counts = groups["texts"]
    is_shared = (
        (text_counts > 1)
        | np.append(False, same_term_and_block)
        | np.append(same_term_and_block, False)
    )
    nearby_counts = (
        text_counts
        + np.append(0, text_counts[:-1] * is_adjacent)
        + np.append(text_counts[1:] * is_adjacent, 0)
    )

    totals = totals.sort_by([(name, "ascending") for name in _TERM_GROUP_COLUMNS])
    split_block_totals = totals.filter(totals["block_hash"].is_valid())
    is_shared[groups["split"]] = split_block_totals["shared"].to_numpy()
    nearby_counts[groups["split"]] = split_block_totals["near"].to_numpy()
    spread = np.select(
        [~is_shared, nearby_counts == 1, nearby_counts <= hot_term_threshold],
        [OWN, FAR, FEW],
        CROWD,
    )
    term_indices = np.searchsorted(totals["term"].to_numpy(), groups["term"])
    frequency = totals["frequency"].to_numpy()[term_indices][tile.use]

    order = np.lexsort((frequency, tile.row))
    offsets = np.append(0, np.cumsum(np.bincount(tile.row)))
    list_values = {
        "terms": tile.term,
        "counts": tile.count,
        "frequencies": frequency,
        "spreads": spread.astype(np.int8)[tile.use],
    }
    return pa.table(
        {name: tile.texts[name] for name in ("text_id", "block_hash", "period")}
        | {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in list_values.items()
        }
    )


def count_terms(
    texts: DataFrame, hot_term_threshold: int, by_period: bool = False
) -> DataFrame:
    """Return the distinct ``terms`` of each text in a corpus, sorted from rare to common.

    Parallel arrays hold their ``counts`` in the text, their ``frequencies`` across all events and
    their ``spreads``. A term is hot if more than ``hot_term_threshold`` nearby texts contain it.

    With ``by_period``, frequencies count each block and ``period`` once, and only texts in the
    same or an adjacent period are considered nearby.
    """
    period = F.coalesce("period", F.lit(0)) if by_period else F.lit(0)
    texts, num_tiles = _assign_tiles(
        texts.select(
            F.col("text_id").cast("long"),
            F.xxhash64("block").alias("block_hash"),
            period.cast("long").alias("period"),
            "copies",
            "terms",
        )
    )
    tile_counts = texts.groupBy("tile").applyInArrow(
        lambda tile: _count_tile_terms(tile, by_period), _TILE_COUNTS_SCHEMA
    )
    totals = _totals(tile_counts.repartition(num_tiles, "term"), by_period).repartition(
        num_tiles, "tile"
    )
    return (
        texts.groupBy("tile")
        .cogroup(totals.groupBy("tile"))
        .applyInArrow(
            lambda tile, counts: _with_totals(tile, counts, hot_term_threshold),
            _TERM_COUNTS_SCHEMA,
        )
    )
