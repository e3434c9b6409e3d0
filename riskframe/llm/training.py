"""Shared training utilities for the corpus classifiers: bounded sampling and a BFGS optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import text_or_empty
from riskframe.storage.scratch import materialize

_MAX_STEPS = 200
_MIN_GAIN = 1e-8


def sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, size: Column, max_size: int
) -> DataFrame:
    """Sample up to ``max_documents`` distinct, untruncated texts totalling at most ``max_size``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are ignored.
    Conflicting labels are resolved by majority vote, with ties going to 1. Texts are sampled by
    hash, so the result does not depend on partitioning. Returns ``text``, ``label`` and the
    sampling hash ``draw``.
    """
    majority_label = F.round(F.avg("label")).cast("int").alias("label")
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(majority_label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(majority_label)
        .withColumns({"draw": F.xxhash64("text"), "size": size})
    ).filter(F.col("size") <= max_size)

    candidates = (
        texts.select("draw", "size").orderBy("draw").limit(max_documents).toArrow()
    )
    sampled_hashes = candidates["draw"].to_numpy()[
        candidates["size"].to_numpy().cumsum() <= max_size
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return texts.filter(is_sampled).drop("size")


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Find the argmin of a convex function with BFGS. ``objective`` returns (value, gradient)."""
    point = np.zeros(num_params)
    inverse_hessian = np.eye(num_params)
    value, gradient = objective(point)
    for _ in range(_MAX_STEPS):
        step = -inverse_hessian @ gradient
        if -gradient @ step < _MIN_GAIN:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if (curvature := step @ gradient_delta) > 0:
            update_matrix = (
                np.eye(num_params) - np.outer(step, gradient_delta) / curvature
            )
            inverse_hessian = (
                update_matrix @ inverse_hessian @ update_matrix.T
                + np.outer(step, step) / curvature
            )
    return point
