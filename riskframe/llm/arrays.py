"""NumPy helpers for vectorized processing of the texts in an Arrow batch.

Texts are concatenated into one flat array, with n + 1 ``offsets`` marking where each one starts and
ends.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
# Lookup tables cover the Basic Multilingual Plane; higher code points are clamped to U+FFFF.
CODE_POINTS = 2**16

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _argsort_high_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned values by their high bits, returning the sort order and sorted high bits.

    The low bits are replaced by the index, since sorting these packed keys is several times faster
    than ``argsort``.
    """
    index_bits = len(values).bit_length()
    keys = values >> index_bits << index_bits | np.arange(len(values), dtype=np.uint64)
    keys.sort()
    return (keys & (2**index_bits - 1)).view(np.int64), keys >> index_bits


def is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once, with very rare false positives."""
    order, high_bits = _argsort_high_bits(hashes)
    duplicate_indices = np.flatnonzero(~is_group_start(high_bits))
    repeated = np.zeros(len(hashes), bool)
    repeated[order[np.concatenate([duplicate_indices - 1, duplicate_indices])]] = True
    return repeated


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative 64-bit array."""
    spare_bits = 64 - int(values.max(initial=1)).bit_length()
    index_bits = len(values).bit_length()
    order, high_bits = _argsort_high_bits(
        values.view(np.uint64) << min(spare_bits, index_bits)
    )
    sorted_values = (
        high_bits.view(values.dtype) if spare_bits >= index_bits else values[order]
    )
    if (sorted_values[1:] < sorted_values[:-1]).any():
        exact_order = np.argsort(sorted_values, kind="stable")
        order = order[exact_order]
        sorted_values = sorted_values[exact_order]
    is_start = is_group_start(sorted_values)
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return sorted_values[is_start], inverse


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows into slices with a total size of about ``limit``; rows are never split."""
    starts = np.flatnonzero(is_group_start(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Group texts into slices small enough to fit in the CPU cache."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points (clamped below ``CODE_POINTS``) and offsets of non-null strings."""
    codes = np.frombuffer(
        to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return np.minimum(codes, CODE_POINTS - 1), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_token_spans(
    token_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in ``token_mask``, split at ``offsets``."""
    is_boundary = np.append(is_group_start(token_mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = token_mask[boundaries[:-1]]
    return boundaries[:-1][is_token], boundaries[1:][is_token]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    sizes = ends - starts
    limb_counts = (sizes + 7) >> 3
    offsets = sizes_to_offsets(limb_counts)
    limb_index = concat_ranges(0, limb_counts)
    limbs = sliding_uint64(data)[np.repeat(starts, limb_counts) + 8 * limb_index]
    limbs[offsets[1:] - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
    total = np.add.reduceat(
        mix64(limbs + limb_index.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(total + sizes.view(np.uint64))


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
