"""Predict whether two events describe the same incident, using analyst-labelled pairs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import SECONDS_PER_DAY
from riskframe.functions.text import or_empty, words
from riskframe.learning.logistic import fit_logistic
from riskframe.learning.vocabulary import find_frequent_words, explode_distinct_words
from riskframe.operators.pairs import filter_paired_events
from riskframe.operators.skew import join_skewed
from riskframe.schemas import EVENT_FIELDS
from riskframe.session import run_concurrently
from riskframe.storage.scratch import materialize


def _prepare_paired_events(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pack each paired event into a struct with its words and ``distinctive`` (rare) words."""
    paired = materialize(filter_paired_events(events, pairs))
    frequent = find_frequent_words(events)
    distinctive = (
        join_skewed(
            explode_distinct_words(paired),
            frequent,
            ["word"],
            "anti",
            spread_by="stored_id",
        )
        .groupBy("stored_id")
        .agg(F.collect_list("word").alias("distinctive"))
    )
    event = F.struct(
        *(field for field in EVENT_FIELDS if field != "description"),
        "words",
        F.coalesce("distinctive", F.array()).alias("distinctive"),
        F.xxhash64(*EVENT_FIELDS).alias("content_hash"),
    )
    tokenized = paired.withColumn("words", F.array_distinct(words("description")))
    joined = tokenized.join(distinctive, "stored_id", "left")
    return materialize(joined.select("stored_id", event.alias("event")))


def _similarity_features(left: Column, right: Column) -> dict[str, Column]:
    """Build similarity features that are symmetric in ``left`` and ``right``."""

    def field_matches(field: str) -> Column:
        left_value = F.lower(or_empty(left[field]))
        right_value = F.lower(or_empty(right[field]))
        return (left_value != "") & (left_value == right_value)

    def overlap_features(field: str) -> dict[str, Column]:
        n_shared = F.size(F.array_intersect(left[field], right[field]))
        sizes = F.size(left[field]), F.size(right[field])
        return {
            f"{field}_any": n_shared > 0,
            f"{field}_of_shorter": n_shared / F.greatest(F.least(*sizes), F.lit(1)),
            f"{field}_of_longer": n_shared / F.greatest(*sizes, F.lit(1)),
        }

    seconds_apart = F.abs(
        F.unix_seconds(left.published_at) - F.unix_seconds(right.published_at)
    )
    match_fields = ("event_id", "company_name", "category", "country", "source")
    features = {
        **overlap_features("words"),
        **overlap_features("distinctive"),
        **{f"same_{field}": field_matches(field) for field in match_fields},
        "days_apart": F.log1p(seconds_apart / SECONDS_PER_DAY),
        "severity_gap": F.abs(left.severity - right.severity),
        "confidence_gap": F.abs(left.confidence - right.confidence),
    }
    return {name: value.cast("double") for name, value in features.items()}


def score_pairs(pairs: DataFrame, events: DataFrame, folds: int = 3) -> DataFrame:
    """Return the out-of-fold probability that each pair's events describe the same incident.

    Pairs are assigned to folds by content hash, and each fold is scored by a model trained on the
    other folds. This prevents label leakage between pairs of the same two events.
    """
    prepared_events = _prepare_paired_events(events, pairs)
    for side in ("left", "right"):
        keyed = pairs.withColumnRenamed(f"{side}_id", "stored_id")
        joined = join_skewed(keyed, prepared_events, ["stored_id"], spread_by="pair_id")
        pairs = joined.withColumnRenamed("event", side).drop("stored_id")

    features = _similarity_features(F.col("left"), F.col("right"))
    content_hashes = F.sort_array(F.array("left.content_hash", "right.content_hash"))
    with_folds = pairs.withColumn("fold", F.pmod(F.hash(content_hashes), F.lit(folds)))
    examples = materialize(with_folds.withColumns(features).drop("left", "right"))

    def fit_fold(fold: int) -> Column:
        model = fit_logistic(
            examples.filter(F.col("fold") != fold), list(features), "same_incident"
        )
        return F.when(F.col("fold") == fold, model)

    fold_scores = run_concurrently(
        pairs.sparkSession, *(partial(fit_fold, n) for n in range(folds))
    )
    return examples.select(
        "pair_id", "same_incident", F.coalesce(*fold_scores).alias("match_probability")
    ).withColumn("predicted_same", F.col("match_probability") >= 0.5)
