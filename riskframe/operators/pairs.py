"""Helpers for event pairs identified by ``left_id`` and ``right_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of each pair, as ``left_<column>`` and ``right_<column>``.

    The first column of ``details`` is the join key that ``left_id`` and ``right_id`` reference.
    """
    for side in ("left", "right"):
        side_details = details.toDF(
            *(f"{side}_{name}" for name in ("id", *details.columns[1:]))
        )
        pairs = pairs.join(side_details, f"{side}_id")
    return pairs


def filter_paired_events(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the stored events that appear on either side of a pair."""
    paired_ids = pairs.select(
        F.explode(F.array("left_id", "right_id")).alias("stored_id")
    )
    return events.join(paired_ids.distinct(), "stored_id", "left_semi")
