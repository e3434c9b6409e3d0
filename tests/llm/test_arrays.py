"""Tests comparing the NumPy helpers with their slower built-in equivalents."""

import numpy as np
import pytest

from riskframe.llm import arrays


@pytest.mark.parametrize("size", [0, 1, 1_000])
@pytest.mark.parametrize(
    ("low", "high", "dtype"),
    [
        (0, 50, np.int64),
        (0, 2**54, np.int64),
        (2**54, 2**54 + 50, np.int64),
        (0, 2**64, np.uint64),
    ],
    ids=["small", "just room for an index", "apart only in the low bits", "hashes"],
)
def test_distinct_values_and_inverse_indices_match_numpy_unique(size, low, high, dtype):
    values = np.random.default_rng(0).integers(low, high, size, dtype)
    actual = arrays.distinct(values)
    expected = np.unique(values, return_inverse=True)
    assert actual[0].dtype == dtype
    assert all(map(np.array_equal, actual, expected))
