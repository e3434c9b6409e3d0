"""Deduplicate events by keeping the highest-ranked report of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import text_digest, wording
from riskframe.operators.skew import top_n_per_group

KEY_PARTS = ("company_key", "category", "description_key")

BY_RECORD_ID = ("record_id",)


def with_event_key(events: DataFrame) -> DataFrame:
    """Add the deduplication keys ``company_key``, ``description_key`` and ``event_key``.

    Cleaned reports are duplicates when their company, category and normalized description match,
    regardless of ids and dates. ``event_key`` is a hash of the three, which avoids shuffling the
    description. Descriptions without Latin letters or digits all normalize to the same key.
    """
    return events.withColumns(
        {
            "company_key": F.lower("company_name"),
            "description_key": wording("description"),
        }
    ).withColumn("event_key", text_digest(F.concat_ws("|", *KEY_PARTS)))


def _ranking_columns(arrival: Sequence[Column | str]) -> list[Column | str]:
    return [
        -F.col("confidence"),
        -F.col("severity"),
        -F.unix_micros("published_at"),
        *arrival,
    ]


def report_sort_key(arrival: Sequence[Column | str] = BY_RECORD_ID) -> Column:
    """Return a sort key that puts the best report first in ascending order.

    Reports are ranked by confidence, severity and publication time, all descending. Ties are
    broken by the ``arrival`` columns, ascending.
    """
    return F.struct(*_ranking_columns(arrival))


def best_report(
    *columns: str, arrival: Sequence[Column | str] = BY_RECORD_ID
) -> Column:
    """Return an aggregate that selects ``columns`` from the group's best report as a struct."""
    return F.min_by(F.struct(*columns), report_sort_key(arrival))


def select_best_with_count(
    reports: DataFrame,
    group_col: str,
    columns: Sequence[str],
    arrival: Sequence[Column | str] = BY_RECORD_ID,
) -> DataFrame:
    """Return ``columns`` from each group's best report, along with the group's ``report_count``.

    Unlike :func:`keep_best`, this also supports streaming DataFrames.
    """
    best = best_report(*columns, arrival=arrival).alias("best")
    aggregated = reports.groupBy(group_col).agg(
        best, F.count("*").alias("report_count")
    )
    return aggregated.select(group_col, "best.*", "report_count")


def keep_best(
    reports: DataFrame, group_col: str, arrival: Sequence[Column | str] = BY_RECORD_ID
) -> DataFrame:
    """Return the highest-ranked row of each group, without merging values from other rows."""
    return top_n_per_group(
        reports, [group_col], _ranking_columns(arrival), 1, "_rank"
    ).drop("_rank")


def deduplicate(
    events: DataFrame, arrival: Sequence[Column | str] = BY_RECORD_ID
) -> DataFrame:
    """Return the best report for each event, preserving the input schema."""
    return keep_best(with_event_key(events), "event_key", arrival).select(
        *events.columns
    )
