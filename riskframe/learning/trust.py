"""Estimate the reliability of each source's severity ratings from cross-source agreement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.operators.dedupe import with_event_key
from riskframe.operators.skew import join_skewed
from riskframe.session import estimate_num_partitions
from riskframe.storage.scratch import materialize, materialized_bytes

# Placeholders for a missing source, which do not identify an outlet.
_UNNAMED_SOURCES = ("", rules.FEED_CHANNEL, rules.CSV_CHANNEL)
# Smoothing term that keeps trust finite for a source with zero error.
_BASE_ERROR = 0.1


def estimate_source_trust(valid_events: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each source's ``trust`` as its inverse mean squared error against the consensus.

    An event's consensus is the trust-weighted mean of its sources' claims, so trust and consensus
    are updated alternately. Repeated reports from a source are averaged into one claim, so each
    event has at most one row per source. Single-source events carry no signal and are dropped.
    """
    event_window = Window.partitionBy("event_key")
    claims = materialize(
        with_event_key(valid_events.filter(~F.col("source").isin(*_UNNAMED_SOURCES)))
        .groupBy("event_key", "source")
        .agg(F.avg("severity").alias("claim"))
        .withColumn("sources", F.count("*").over(event_window))
        .filter("sources > 1")
        .drop("sources")
    )

    def update_trust(weighted_claims: DataFrame) -> DataFrame:
        consensus = F.sum(F.col("claim") * F.col("trust")).over(event_window) / F.sum(
            "trust"
        ).over(event_window)
        return (
            weighted_claims.withColumn("error", (F.col("claim") - consensus) ** 2)
            .groupBy("source")
            .agg(F.count("*").alias("claims"), F.avg("error").alias("mean_error"))
            .withColumn("trust", 1 / (_BASE_ERROR + F.col("mean_error")))
        )

    # Cache the claims partitioned and sorted by event to avoid a shuffle and sort per iteration.
    num_partitions = estimate_num_partitions(
        claims.sparkSession, materialized_bytes(claims)
    )
    by_event = claims.repartition(num_partitions, "event_key").sortWithinPartitions(
        "event_key"
    )
    by_event.persist()
    try:
        source_trust = update_trust(by_event.withColumn("trust", F.lit(1.0)))
        for _ in range(iterations - 1):
            source_trust = update_trust(
                join_skewed(by_event, source_trust, ["source"], spread_by="event_key")
            )
        return materialize(source_trust)
    finally:
        by_event.unpersist()
