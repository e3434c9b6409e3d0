"""Cluster companies into segments by their risk category distribution."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.arrays import array_sum
from riskframe.operators.scoring import category_counts
from riskframe.storage.scratch import materialize

log = logging.getLogger(__name__)

_Centroids = dict[int, list[float]]

# Compare centroids at this precision to ignore floating-point noise from parallel summation.
_DECIMALS = 12


def _nearest_centroid(centroids: _Centroids) -> Column:
    """Return the ``distance`` and ``segment`` of the centroid nearest to a row's ``mix``."""

    def distance_to(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with("mix", centroid, lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(array_sum(squared_diffs))
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    return F.array_min(
        F.zip_with(F.lit(list(centroids.values())), F.lit(list(centroids)), distance_to)
    )


def _update_centroids(mix_counts: DataFrame, centroids: _Centroids) -> _Centroids:
    """Recompute each centroid as the mean ``mix`` of its companies, dropping empty clusters."""
    means = (
        F.round(F.sum(F.col("mix")[n] * F.col("count")) / F.sum("count"), _DECIMALS)
        for n in range(len(rules.CATEGORIES))
    )
    return dict(
        sorted(
            mix_counts.groupBy(_nearest_centroid(centroids).segment)
            .agg(F.array(*means))
            .collect()
        )
    )


def segment_companies(events: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Return each company's ``segment`` and its ``distance`` from that segment's centroid.

    Runs k-means initialized with the six one-hot category vectors. This needs no random seed,
    converges in a few iterations, and keeps segment n aligned with category n across runs.
    """
    mix = F.array(
        *(F.col(category) / F.col("event_count") for category in rules.CATEGORIES)
    )
    companies = materialize(
        events.groupBy("company_name")
        .agg(F.count("*").alias("event_count"), *category_counts())
        .select("company_name", "event_count", mix.alias("mix"))
    )
    mix_counts = materialize(companies.groupBy("mix").count())

    segments = range(len(rules.CATEGORIES))
    centroids = {
        segment: [float(n == segment) for n in segments] for segment in segments
    }
    for _ in range(max_iterations):
        new_centroids = _update_centroids(mix_counts, centroids)
        if not new_centroids or new_centroids == centroids:
            break
        centroids = new_centroids
    else:
        log.warning("the segments had not settled after %d iterations", max_iterations)
    return companies.withColumn("nearest", _nearest_centroid(centroids)).select(
        "company_name", "event_count", "nearest.segment", "nearest.distance"
    )
