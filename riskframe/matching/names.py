"""Fuzzy matching of company names by joining on the substrings that a typo leaves unchanged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.matching.components import with_component
from riskframe.operators.skew import (
    repartition_for_fan_out,
    top_n_per_group,
    join_skewed,
)
from riskframe.reports.spellings import company_key_counts
from riskframe.storage.scratch import materialize

_MAX_DISTANCE = 2
_NUM_SEGMENTS = 8


def _build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges between ``key_id`` values that connect all keys at edit distance one.

    Patterns are generated by placing a wildcard at each character and each insertion point. Two
    keys are one edit apart if and only if they share a pattern, and the alphabet size bounds the
    keys per pattern. Linking each to the lowest id connects them without enumerating all pairs.
    """
    wildcard_pos = F.col("slot")
    prefix = F.left("company_key", F.shiftright(wildcard_pos, 1))
    suffix = F.substr("company_key", F.shiftright(wildcard_pos + 1, 1) + 1)
    min_key_id = F.min("key_id").over(
        Window.partitionBy("pattern_hash", "pattern_check")
    )
    return (
        repartition_for_fan_out(keys, "company_key")
        .withColumn(
            "slot", F.explode(F.sequence(F.lit(0), 2 * F.length("company_key")))
        )
        .withColumn("pattern_hash", F.xxhash64(prefix, suffix))
        .withColumn("pattern_check", F.hash(prefix, suffix))
        .select(
            F.lit("all").alias("block"),
            min_key_id.alias("left_id"),
            F.col("key_id").alias("right_id"),
        )
        .filter("left_id != right_id")
    )


def cluster_company_names(records: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster company keys connected by single edits, using the most frequent key as canonical.

    Keys shorter than ``min_length`` are not merged, since one edit makes them a different name.
    """
    keys_with_ids = company_key_counts(records).withColumn(
        "key_id", F.monotonically_increasing_id()
    )
    keys = materialize(keys_with_ids)
    edges = _build_one_edit_edges(keys.filter(F.length("company_key") >= min_length))
    clustered = with_component(keys, "key_id", edges, spread_by="key_id")
    most_frequent_first = F.struct(-F.col("record_count"), "company_key")
    clusters = clustered.groupBy("component").agg(
        F.min(most_frequent_first)["company_key"].alias("canonical_key"),
        F.count("*").alias("cluster_keys"),
        F.sum("record_count").alias("cluster_records"),
    )
    return join_skewed(clustered, clusters, ["component"], spread_by="key_id").select(
        "company_key",
        "record_count",
        "canonical_key",
        "cluster_keys",
        "cluster_records",
    )


def _explode_segment_pairs(keys: DataFrame) -> DataFrame:
    """Explode each key into one row per pair of segment indices, ``first`` and ``second``."""
    last_segment = F.lit(_NUM_SEGMENTS - 1)
    return (
        repartition_for_fan_out(keys, "company_key")
        .withColumn("first", F.explode(F.sequence(F.lit(0), last_segment - 1)))
        .withColumn("second", F.explode(F.sequence(F.col("first") + 1, last_segment)))
    )


def _hash_unedited_segments(length: Column, shift: Column) -> Column:
    """Hash the key without its two edited segments, segmenting it like a known key of ``length``.

    ``shift`` is the offset that edits in the first segment apply to the text between the two.
    """
    key = F.col("company_key")
    first = F.col("first")
    second = F.col("second")

    def segment_start(segment: Column) -> Column:
        return (length * segment / _NUM_SEGMENTS).cast("int")

    prefix = F.left(key, segment_start(first))
    middle = F.substr(
        key,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(key, length - segment_start(second + 1))
    return F.xxhash64(length, first, second, prefix, middle, suffix).alias("intact")


def suggest_companies(
    lookups: DataFrame, events: DataFrame, suggestions: int = 3
) -> DataFrame:
    """Suggest the closest known names within two edits for each requested name with no events.

    Results are ranked by edit distance, then by descending event count. Known keys are split into
    eight segments. Two edits leave six unchanged, so joining on every set of six misses no match.
    """
    known_keys = materialize(company_key_counts(events))
    requested_keys = company_key_counts(
        lookups.select("lookup_id", "company_name").distinct()
    )
    unmatched_keys = requested_keys.join(known_keys, "company_key", "left_anti")

    length = F.length("company_key")
    length_delta = F.explode(F.lit([-1, 0, 1]))
    probe_df = (
        _explode_segment_pairs(unmatched_keys)
        .withColumn("shift", length_delta)
        .withColumn("growth", length_delta)
        .select(
            _hash_unedited_segments(
                length - F.col("shift") - F.col("growth"), F.col("shift")
            ),
            F.col("company_key").alias("requested_key"),
            F.col("record_count").alias("lookups"),
        )
    )
    index_df = _explode_segment_pairs(known_keys).select(
        _hash_unedited_segments(length, F.lit(0)),
        "company_key",
        F.col("record_count").alias("event_count"),
    )
    candidates = (
        join_skewed(probe_df, index_df, ["intact"], spread_by="requested_key")
        .withColumn(
            "distance", F.levenshtein("requested_key", "company_key", _MAX_DISTANCE)
        )
        .filter("distance >= 0")
        .drop("intact")
        .distinct()
    )
    rank_order = ["distance", F.desc("event_count"), "company_key"]
    return top_n_per_group(
        candidates, ["requested_key"], rank_order, suggestions, "suggestion_no"
    ).select(
        "requested_key",
        "suggestion_no",
        "company_key",
        "distance",
        "event_count",
        "lookups",
    )
