"""Executor-side steps of duplicate window detection: grouping suffixes into runs and sorting them.

A *window* is a suffix truncated to the threshold length. Its *anchor* is its minimizer, the short
substring with the lowest hash, so equal windows have the same anchor at the same offset (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows
usually share an anchor. They form a *run*, which stores their overlapping bytes only once.

Runs are stored as a block of arrays. Each run has its document's ``rank`` and ``variant``, the
``start`` of its first window in that document, its window ``count``, and a ``text`` row centred on
the anchor, in which the first window begins at offset ``first``. *Marks* identify ``count`` windows
from ``start`` that also occur in an earlier document or, if ``distance`` is nonzero, that many
bytes earlier in the same text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm import arrays
from riskframe.llm.blocks import Block, take_rows

MARK_FIELDS = ("rank", "variant", "start", "count", "distance")
RUN_FIELDS = ("rank", "variant", "start", "count", "first", "text")

_ANCHOR_BYTES = 12
_WINDOWS_PER_BATCH = 2**16


def group_equal_prefixes(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes using an MSD radix sort.

    Each pass splits the groups by sorting on the next few bytes, then drops singleton groups.
    Returns the indices of the remaining suffixes in sorted order, and a mask marking the start of
    each group of equal windows.
    """
    packed_bytes = arrays.sliding_uint64(text)
    suffixes = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    digit_bytes = min(7, (64 - len(starts).bit_length()) // 8)
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        keys = group_ids << bits | packed_bytes[
            starts[suffixes] + offset
        ].byteswap() >> (64 - bits)
        order = np.argsort(keys, kind="stable")
        is_start = arrays.is_group_start(keys[order])
        has_duplicate = ~(is_start & np.roll(is_start, -1))
        suffixes = suffixes[order[has_duplicate]]
        is_start = is_start[has_duplicate]
        group_ids = np.cumsum(is_start, dtype=np.uint64)
    return suffixes, is_start


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for chunk in padded.view(np.uint64).T:
        hashes = (hashes ^ hashes >> 29 ^ chunk) * arrays.GOLDEN_GAMMA
    return arrays.mix64(hashes)


def _has_earlier(ranks: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the ranks that exceed the minimum of their contiguous group."""
    return (
        ranks
        > np.minimum.reduceat(ranks, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]
    )


def _merged(marks: Block) -> Block:
    """Merge consecutive marks that cover contiguous ranges."""
    start, count = marks["start"], marks["count"]
    is_start = arrays.is_group_start(marks["rank"], marks["variant"], marks["distance"])
    is_start[1:] |= start[1:] != (start + count)[:-1]
    counts = np.add.reduceat(count, np.flatnonzero(is_start), dtype=np.int32)
    return take_rows(marks, is_start) | {"count": counts}


def deduplicate_runs(runs: Block) -> tuple[np.ndarray, Block]:
    """Deduplicate a block of runs, returning a mask of runs left to sort and marks for duplicates.

    Only the first occurrence of a passage is kept, however often it is repeated.
    """
    hashes = _hash_rows(runs["text"])
    candidate_indices = np.flatnonzero(arrays.is_repeated(hashes))
    sort_columns = ("start", "variant", "rank", "count", "first")
    candidate_indices = candidate_indices[
        np.lexsort(
            [
                *(runs[name][candidate_indices] for name in sort_columns),
                hashes[candidate_indices],
            ]
        )
    ]
    candidates = take_rows(runs, candidate_indices)
    is_start = arrays.is_group_start(candidates["first"], candidates["count"])
    is_start[1:] |= (candidates["text"][1:] != candidates["text"][:-1]).any(axis=1)

    in_earlier_doc = _has_earlier(candidates["rank"], is_start)
    is_self_repeat = ~(
        in_earlier_doc | is_start | arrays.is_group_start(candidates["variant"])
    )
    candidates["distance"] = np.where(
        is_self_repeat, candidates["start"] - np.roll(candidates["start"], 1), 0
    )
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[candidate_indices[in_earlier_doc | is_self_repeat]] = False
    marked = np.flatnonzero(in_earlier_doc | (candidates["distance"] > 0))
    marked = marked[np.argsort(candidate_indices[marked])]
    return keep_mask, _merged({name: candidates[name][marked] for name in MARK_FIELDS})


@dataclass(frozen=True)
class Windows:
    """Operations on sliding windows of ``length`` bytes."""

    length: int

    @property
    def slack(self) -> int:
        """The number of bytes in a window outside its anchor."""
        return max(0, self.length - _ANCHOR_BYTES)

    @property
    def row_bytes(self) -> int:
        """The width of a run's text row, in bytes."""
        return self.length + self.slack

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each window's anchor, choosing the leftmost on ties."""
        anchor_size = self.length - self.slack
        packed_bytes = arrays.sliding_uint64(data).copy()
        head = packed_bytes[: len(data) - anchor_size + 1] << 8 * max(
            0, 8 - anchor_size
        )
        tail = (
            packed_bytes[anchor_size - 8 :][: len(head)]
            if anchor_size > 8
            else np.uint64(0)
        )
        index_bits = (_WINDOWS_PER_BATCH + self.slack).bit_length()
        hashes = arrays.mix64(head * arrays.GOLDEN_GAMMA + tail)
        min_keys = hashes << index_bits | np.arange(len(head), dtype=np.uint64)
        covered = 1
        while covered <= self.slack:
            step = min(covered, self.slack + 1 - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        return (min_keys & (2**index_bits - 1)).view(np.int64)

    def _trimmed(
        self, rows: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        """Zero the bytes outside each run's windows."""
        suffix_masks = np.triu(
            np.full((self.row_bytes + 1, self.row_bytes), 255, np.uint8)
        )
        return (
            rows & suffix_masks[first] & ~suffix_masks[first + count + self.length - 1]
        )

    def cut_runs(
        self, data: np.ndarray, offsets: np.ndarray, documents: Block
    ) -> Iterator[Block]:
        """Yield runs of the windows that fit within a text. ``documents`` has ranks and variants."""
        padded = np.pad(data, self.slack)
        for batch_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            anchors = self._anchors(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1]
            )
            is_start = np.append(arrays.is_group_start(anchors), True)
            boundaries = (
                np.concatenate([offsets, offsets - self.length + 1]) - batch_start
            )
            is_start[boundaries.clip(0, len(anchors))] = True
            run_offsets = np.flatnonzero(is_start) + batch_start
            text_indices = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
            in_bounds = run_offsets[:-1] + self.length <= offsets[text_indices + 1]
            starts = run_offsets[:-1][in_bounds]
            count = np.diff(run_offsets)[in_bounds]
            text_indices = text_indices[in_bounds]
            run_anchors = anchors[starts - batch_start] + batch_start
            first = starts - run_anchors + self.slack
            rows = sliding_window_view(padded, self.row_bytes)[run_anchors]
            yield take_rows(documents, text_indices) | {
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "count": count.astype(np.int32),
                "first": first.astype(np.int32),
                "text": self._trimmed(rows, first, count),
            }

    def anchor_keys(self, runs: Block) -> np.ndarray:
        """Return a hash of each run's anchor."""
        return _hash_rows(runs["text"][:, self.slack : self.length])

    def split(self, runs: Block) -> tuple[Block, np.ndarray]:
        """Split runs into single-window runs and return them with their content hashes."""
        window_offsets = arrays.concat_ranges(0, runs["count"]).astype(np.int32)
        split_runs = take_rows(
            runs, arrays.offsets_to_segment_ids(arrays.sizes_to_offsets(runs["count"]))
        )
        first = split_runs["first"] + window_offsets
        count = np.ones_like(window_offsets)
        text = self._trimmed(split_runs["text"], first, count)
        split_runs |= {
            "start": split_runs["start"] + window_offsets,
            "first": first,
            "count": count,
            "text": text,
        }
        return split_runs, _hash_rows(text)

    def mark_repeats(self, runs: Block) -> Block:
        """Mark the windows that also occur in a run with a lower rank.

        Every window covers the anchor and half of the slack on one side of it. If no other run
        shares that substring, the windows on that side are unique and are excluded from the sort.
        """
        rows, middle = runs["text"], self.slack // 2
        left_repeated = arrays.is_repeated(_hash_rows(rows[:, middle : self.length]))
        right_repeated = arrays.is_repeated(
            _hash_rows(rows[:, self.slack : self.length + middle])
        )
        first = runs["first"]
        end = runs["first"] + runs["count"]
        first_candidate = np.where(left_repeated, first, np.maximum(first, middle))
        counts = (
            np.where(right_repeated, end, np.minimum(end, middle)) - first_candidate
        ).clip(0)
        starts = arrays.concat_ranges(
            np.arange(len(rows)) * self.row_bytes + first_candidate, counts
        )

        suffixes, is_start = group_equal_prefixes(rows.ravel(), starts, self.length)
        starts = starts[suffixes]
        repeated_starts = np.sort(
            starts[_has_earlier(runs["rank"][starts // self.row_bytes], is_start)]
        )
        run_indices, column_indices = np.divmod(repeated_starts, self.row_bytes)
        marks = {
            "rank": runs["rank"][run_indices],
            "variant": runs["variant"][run_indices],
            "start": (runs["start"] - first)[run_indices]
            + column_indices.astype(np.int32),
            "count": np.ones(len(run_indices), np.int32),
            "distance": np.zeros(len(run_indices), np.int32),
        }
        return _merged(marks)
