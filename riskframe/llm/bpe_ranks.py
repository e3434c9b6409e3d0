"""Byte-level BPE vocabulary and rank-based merging of individual pre-tokens (pieces)."""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID = np.dtype("<i4")

# Vectorized matrix merging is quadratic in piece length, so longer pieces use a heap.
_MATRIX_BYTES = 48
_NO_MERGE = np.iinfo(ID).max


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority.

    ``pattern`` splits text into pieces that are merged independently. Its matches must cover the
    entire input, and must not depend on preceding text or look ahead more than two pieces.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = dict(ranks), pattern
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], ID)
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ids = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs = np.array(pairs)
        self._merged = np.array(merged_ids, ID)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern
        )

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Map each piece to its token ids, packed as little-endian int32 bytes.

        Unless a piece is already a token, the leftmost adjacent pair with the lowest rank is merged
        repeatedly until no mergeable pair remains.
        """
        by_size, encoded = defaultdict(list), {}
        for piece in pieces:
            if (rank := self.ranks.get(raw := piece.encode())) is not None:
                encoded[piece] = rank.to_bytes(ID.itemsize, "little")
            elif len(raw) > _MATRIX_BYTES:
                encoded[piece] = self._merge_long(raw)
            else:
                by_size[len(raw)].append(piece)
        return encoded | self._merge_short(by_size)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def _merge_short(self, by_size: Mapping[int, list[str]]) -> dict[str, bytes]:
        """Encode short pieces in bulk by stacking those with equal token counts into a matrix.

        Each iteration applies one merge per row, then adds the pieces that are one byte shorter.
        """
        encoded: dict[str, bytes] = {}
        max_width = max(by_size, default=1)
        pieces = np.empty(0, object)
        ids = np.empty((0, max_width), ID)
        ranks = np.empty((0, max_width - 1), ID)
        for width in range(max_width, 0, -1):
            if new_pieces := by_size.get(width):
                raw = np.frombuffer("".join(new_pieces).encode(), np.uint8)
                byte_ids = self._byte_ids[raw].reshape(-1, width)
                pieces = np.append(pieces, np.array(new_pieces, object))
                ids = np.vstack([ids, byte_ids])
                ranks = np.vstack(
                    [ranks, self._rank(byte_ids[:, :-1], byte_ids[:, 1:])]
                )
            done = (ranks == _NO_MERGE).all(axis=1)
            packed = ids[done].ravel().view(f"V{width * ID.itemsize}")
            encoded.update(zip(pieces[done], packed.tolist()))
            pieces = pieces[~done]
            ids = ids[~done]
            ranks = ranks[~done]
            if width == 1:
                break

            rows = np.arange(len(ids))
            merge_pos = ranks.argmin(axis=1)
            ids[rows, merge_pos] = ranks[rows, merge_pos]
            ids = np.delete(ids, rows * width + merge_pos + 1).reshape(
                len(rows), width - 1
            )
            ranks = np.delete(ranks, rows * (width - 1) + merge_pos).reshape(
                len(rows), width - 2
            )
            for pair in (merge_pos - 1, merge_pos):
                row = rows[(pair >= 0) & (pair < width - 2)]
                ranks[row, pair[row]] = self._rank(
                    ids[row, pair[row]], ids[row, pair[row] + 1]
                )
        return encoded

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece in O(n log n) using a heap and a linked list of token start offsets."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self.ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        tokens = (piece[start:end] for start, end in enumerate(ends) if end)
        return np.fromiter(map(self.ranks.__getitem__, tokens), ID).tobytes()
