"""Data quality reports for raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.cleaning import clean_company, clean_optional
from riskframe.functions.dates import MICROS_PER_SECOND, utc_date
from riskframe.functions.scoring import age_in_days
from riskframe.functions.text import text_digest, is_blank
from riskframe.operators.dedupe import (
    best_report,
    select_best_with_count,
    deduplicate,
    with_event_key,
)
from riskframe.operators.skew import top_n_per_group, with_row_numbers
from riskframe.operators.validation import (
    CHECKED_FIELDS,
    validate_records,
    fails_check,
    get_rejected_records,
    get_valid_events,
    validate,
)
from riskframe.schemas import EVENT_FIELDS
from riskframe.storage.scratch import materialize

_FINGERPRINT_BYTES = 32


def _ingest_count_aggregates() -> list[Column]:
    return [F.count("*").alias("received"), F.count("failed_check").alias("rejected")]


def _outcome_columns() -> list[Column | str]:
    duplicate_count = F.col("received") - F.col("rejected") - F.col("kept")
    return ["received", "rejected", "kept", duplicate_count.alias("duplicates")]


def summarize_ingest(raw_df: DataFrame) -> DataFrame:
    """Compute the ingest summary counts in a single pass, without writing any output."""
    validated_df = validate_records(raw_df)
    cleaned_df = validated_df.select(
        "record_id",
        "failed_check",
        "description",
        clean_company("company_name").alias("company_name"),
        *(
            f"parsed.{field}"
            for field in ("category", "severity", "confidence", "published_at")
        ),
    )
    # Rejected records get a null key, so they form a single group.
    event_key = F.when(F.isnull("failed_check"), F.col("event_key"))
    groups = select_best_with_count(
        with_event_key(cleaned_df).withColumn("event_key", event_key),
        "event_key",
        ["company_name"],
    )
    is_valid = F.isnotnull("event_key")
    group_size = F.col("report_count")
    return groups.agg(
        F.sum(group_size).alias("received_records"),
        F.count_if(is_valid).alias("valid_records"),
        F.sum(F.when(~is_valid, group_size)).alias("rejected_records"),
        F.sum(F.when(is_valid, group_size - 1)).alias("duplicate_records"),
        F.count_distinct(F.when(is_valid, F.col("company_name"))).alias(
            "companies_processed"
        ),
    ).fillna(0)


def summarize_rejections(raw_df: DataFrame) -> DataFrame:
    """Count records and sources per rejection reason, which includes the invalid value."""
    return (
        get_rejected_records(validate_records(raw_df))
        .groupBy("rejection_reason")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(clean_optional("source")).alias("sources"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def summarize_daily_ingest(raw_df: DataFrame) -> DataFrame:
    """Count ingest outcomes per day and channel, with rejections broken down by failed check.

    Duplicates are detected across days, and each is counted on the day it arrived.
    """
    group_cols = ["received_date", "channel"]
    validated_df = materialize(validate_records(raw_df)).withColumn(
        "received_date", utc_date("received_at")
    )
    failure_flags = {
        f"bad_{check}": F.col("failed_check") == check for check in CHECKED_FIELDS
    }
    received_stats = validated_df.groupBy(*group_cols).agg(
        *_ingest_count_aggregates(),
        *(F.count_if(flag).alias(name) for name, flag in failure_flags.items()),
    )
    deduplicated_stats = (
        deduplicate(get_valid_events(validated_df))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("kept"),
            F.count_distinct("company_name").alias("companies"),
        )
    )
    daily_stats = received_stats.join(deduplicated_stats, group_cols, "left").fillna(0)
    return daily_stats.select(
        *group_cols, *_outcome_columns(), "companies", *failure_flags
    )


def summarize_source_quality(raw_df: DataFrame) -> DataFrame:
    """Summarize each source's ingest outcomes, confidence and events exclusive to that source."""
    validated_df = materialize(validate_records(raw_df))
    confidence = F.when(F.col("failed_check").isNull(), F.col("parsed.confidence"))
    received_stats = validated_df.groupBy(clean_optional("source").alias("source")).agg(
        *_ingest_count_aggregates(),
        F.count_if(confidence < rules.LOW_CONFIDENCE_THRESHOLD).alias("low_confidence"),
        F.avg(confidence).alias("mean_confidence"),
    )
    deduplicated_stats = (
        with_event_key(get_valid_events(validated_df))
        .groupBy("event_key")
        .agg(
            best_report("source")["source"].alias("winner"),
            (F.min("source") == F.max("source")).alias("exclusive"),
        )
        .groupBy(F.col("winner").alias("source"))
        .agg(
            F.count("*").alias("kept"),
            F.count_if("exclusive").alias("exclusive_events"),
        )
    )
    return (
        received_stats.join(deduplicated_stats, "source", "left")
        .fillna(0, ["kept", "exclusive_events"])
        .select(
            "source",
            *_outcome_columns(),
            "low_confidence",
            "mean_confidence",
            "exclusive_events",
        )
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Compute null, blank, distinct and invalid counts and max length per channel and raw field."""
    # Rename the channel column so that validation preserves the original source value.
    validated_df = validate_records(raw_df.withColumnRenamed("channel", "sent_on"))
    field_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("field_name"),
                F.col(name).alias("value"),
                (
                    fails_check(name)
                    if name in CHECKED_FIELDS.values()
                    else F.lit(False)
                ).alias("invalid"),
            )
            for name in EVENT_FIELDS
        )
    )
    value = F.col("value")
    is_long = F.octet_length(value) >= _FINGERPRINT_BYTES
    value_counts = (
        validated_df.select(F.col("sent_on").alias("channel"), F.inline(field_structs))
        .groupBy(
            "channel",
            "field_name",
            F.when(is_long, text_digest(value))
            .otherwise(value.cast("binary"))
            .alias("identity"),
            F.length(value).alias("length"),
            (value.isNotNull() & is_blank(value)).alias("blank"),
            "invalid",
        )
        .count()
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("channel", "field_name").agg(
        F.sum("count").alias("records"),
        count_records_where(F.col("identity").isNull()).alias("null_count"),
        count_records_where(F.col("blank")).alias("blank_count"),
        F.count("identity").alias("distinct_count"),
        F.max("length").alias("max_length"),
        count_records_where(F.col("invalid")).alias("invalid_count"),
    )


def _percentile(col_name: str, fraction: float) -> Column:
    """Build an exact percentile aggregate over numbered rows, using linear interpolation."""
    target_index = fraction * (F.col("group_size") - 1)
    row_index = F.col("position") - 1
    lower_value = F.max(F.when(row_index == F.floor(target_index), F.col(col_name)))
    upper_value = F.max(F.when(row_index == F.ceil(target_index), F.col(col_name)))
    return lower_value + (upper_value - lower_value) * F.max(
        target_index - F.floor(target_index)
    )


def compute_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize the publication-to-arrival delay of valid records per channel and source.

    Percentiles are exact and in seconds. They are computed with a distributed sort because Spark's
    ``percentile`` would hold all of a source's delays in one task.
    """
    group_cols = ["channel", "source"]
    delay_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
    delays = validate(raw_df).select(
        *group_cols,
        "record_id",
        (delay_micros / MICROS_PER_SECOND).alias("delay"),
        age_in_days("published_at", utc_date("received_at")).alias("age"),
    )
    age = F.col("age")
    return (
        with_row_numbers(delays, group_cols, ["delay", "record_id"])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("record_count"),
            _percentile("delay", 0.5).alias("median_delay"),
            _percentile("delay", 0.9).alias("p90_delay"),
            F.count_if(age < 0).alias("future_dated"),
            F.count_if(age.between(rules.FRESH_DAYS + 1, rules.RECENT_DAYS)).alias(
                "aged_8_to_30"
            ),
            F.count_if(age > rules.RECENT_DAYS).alias("aged_over_30"),
        )
    )


def stratified_sample(
    raw_df: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``per_stratum`` records per channel and validation outcome.

    Records are selected by a hash of their ID, so the sample does not depend on row order.
    ``weight`` is the number of records that each sampled record represents.
    """
    stratum_cols = ["channel", "outcome"]
    outcome = F.coalesce("failed_check", F.lit("valid")).alias("outcome")
    outcomes = materialize(
        validate_records(raw_df).select("record_id", "channel", outcome)
    )
    sampling_hash = F.xxhash64(F.lit(seed), "record_id")
    sampled_df = top_n_per_group(
        outcomes, stratum_cols, [sampling_hash, "record_id"], per_stratum, "sample_no"
    )
    stratum_sizes = outcomes.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled_df.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "sample_no", "record_id", "stratum_size", weight.alias("weight")
    )
