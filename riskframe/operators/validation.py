"""Validate raw records and split them into typed events and rejected records.

Columns other than the nine event fields, such as ``record_id``, pass through unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions import cleaning, parsing
from riskframe.functions.reuse import pushdown_barrier
from riskframe.functions.text import is_blank, or_empty
from riskframe.storage.scratch import materialize

# Maps each check to the field it validates, in evaluation order.
CHECKED_FIELDS = {
    "company": "company_name",
    "category": "category",
    "severity": "severity",
    "confidence": "confidence",
    "date": "published_at",
}


def fails_check(field: str) -> Column:
    """Return a predicate for :func:`validate_records` rows where ``field`` failed validation."""
    return F.col("parsed")[field].isNull()


def validate_records(
    raw: DataFrame,
    extra_aliases: Mapping[str, str] | None = None,
    extra_time_formats: Sequence[str] = (),
) -> DataFrame:
    """Add a ``parsed`` struct of the valid values and ``failed_check``, the first failing check.

    If the records have a ``channel``, it is the fallback for a missing source. Extra category
    aliases and Spark datetime patterns extend those in :mod:`riskframe.rules`.
    """
    if "channel" in raw.columns:
        raw = raw.withColumn(
            "source", cleaning.source_or_channel(raw.source, raw.channel)
        )
    parsed = F.struct(
        F.when(~is_blank("company_name"), F.col("company_name")).alias("company_name"),
        cleaning.clean_category(F.col("category"), extra_aliases).alias("category"),
        parsing.parse_severity("severity").alias("severity"),
        parsing.parse_confidence("confidence").alias("confidence"),
        parsing.parse_published_at("published_at", extra_time_formats).alias(
            "published_at"
        ),
    )
    failures = (
        F.when(fails_check(field), check) for check, field in CHECKED_FIELDS.items()
    )
    validated = raw.withColumn("parsed", parsed).withColumn(
        "parsed", pushdown_barrier(F.col("parsed"))
    )
    return validated.withColumn("failed_check", F.coalesce(*failures))


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the records that pass every check, cleaned and typed. No event field is null."""
    cleaned_columns = {
        "event_id": cleaning.clean_optional("event_id"),
        "company_name": cleaning.clean_company("company_name"),
        "category": F.col("parsed.category"),
        "severity": F.col("parsed.severity"),
        "confidence": F.col("parsed.confidence"),
        "published_at": F.col("parsed.published_at"),
        "country": cleaning.clean_country("country"),
        "source": cleaning.clean_optional("source"),
        "description": cleaning.clean_optional("description"),
    }
    valid = validated.filter(F.col("failed_check").isNull())
    return valid.withColumns(cleaned_columns).drop("parsed", "failed_check")


def _rejection_reason(check: str) -> Column:
    missing_reason = F.lit(rules.MISSING_VALUE_REASONS[check])
    if check not in rules.BAD_VALUE_REASONS:
        return missing_reason
    value = F.col(CHECKED_FIELDS[check])
    # An empty string counts as invalid in a numeric field and as missing in any other field.
    is_present = (
        value.isNotNull()
        if check in ("severity", "confidence")
        else or_empty(value) != ""
    )
    return F.when(
        is_present, F.format_string(rules.BAD_VALUE_REASONS[check], value)
    ).otherwise(missing_reason)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return invalid records with their raw values and the first failure's ``rejection_reason``."""
    failed_check = F.col("failed_check")
    reasons = (
        F.when(failed_check == check, _rejection_reason(check))
        for check in CHECKED_FIELDS
    )
    return (
        validated.filter(failed_check.isNotNull())
        .withColumn("rejection_reason", F.coalesce(*reasons))
        .drop("parsed", "failed_check")
    )


def split_records(
    raw: DataFrame,
    extra_aliases: Mapping[str, str] | None = None,
    extra_time_formats: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into valid events and rejected records in a single pass.

    The validation output is materialized in a scratch table partitioned by pass/fail status.
    """
    is_valid = F.col("failed_check").isNull().alias("passes")
    validated = validate_records(raw, extra_aliases, extra_time_formats)
    materialized = materialize(validated.select("*", is_valid), partition_by="passes")
    valid = materialized.filter("passes")
    rejected = materialized.filter("NOT passes")
    return get_valid_events(valid.drop("passes")), get_rejected_records(
        rejected.drop("passes")
    )


def validate(raw: DataFrame) -> DataFrame:
    """Validate raw records and return the valid events, discarding rejected records."""
    return get_valid_events(validate_records(raw))
