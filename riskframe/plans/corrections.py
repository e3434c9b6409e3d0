"""Apply corrections to the published results of landed records without a full re-ingestion."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.cleaning import company_key
from riskframe.functions.dates import utc_date
from riskframe.functions.text import wording
from riskframe.operators.dedupe import keep_best, with_event_key
from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.operators.skew import join_skewed
from riskframe.operators.validation import split_records, validate
from riskframe.plans.results import ResultStore
from riskframe.schemas import ARRIVAL
from riskframe.session import run_concurrently
from riskframe.storage.scratch import frees_scratch, materialize

_WITHDRAWALS_SCHEMA = "channel string, first_day date, last_day date"


@frees_scratch
def readmit_rejects(
    results: ResultStore,
    more_aliases: Mapping[str, str],
    more_time_formats: Sequence[str],
) -> DataFrame:
    """Revalidate saved rejects with extended rules and upsert the valid ones into the clean events.

    Both datasets then match a full rerun under these rules. Returns one row per reject, with an
    ``outcome`` of ``'rejected'`` (still invalid), ``'duplicate'`` (dropped by deduplication),
    ``'updated'`` or ``'inserted'``. Rescore afterwards to refresh the risk scores.
    """
    rejects = results.rejects(ARRIVAL).withColumnRenamed(
        "rejection_reason", "old_reason"
    )
    valid, invalid = split_records(rejects, more_aliases, more_time_formats)
    valid = with_event_key(valid)
    events = results.clean_events(ARRIVAL)

    existing = materialize(with_event_key(events).join(valid, "event_key", "left_semi"))
    deduped = materialize(
        keep_best(existing.unionByName(valid.drop("old_reason")), "event_key")
    )
    merged = events.join(existing, "record_id", "left_anti").union(
        deduped.select(*events.columns)
    )
    with results.together():
        run_concurrently(
            results.spark,
            lambda: results.write_clean_events(merged),
            lambda: results.write_rejects(invalid.drop("old_reason")),
        )

    retained_ids = deduped.select(
        "event_key", F.col("record_id").alias("kept_id")
    ).join(
        existing.select("event_key", F.lit("updated").alias("win")), "event_key", "left"
    )
    is_retained = F.col("record_id") == F.col("kept_id")
    outcome = F.when(is_retained, F.coalesce("win", F.lit("inserted"))).otherwise(
        "duplicate"
    )
    upsert_outcomes = join_skewed(
        valid, retained_ids, ["event_key"], spread_by="record_id"
    ).select(
        "record_id",
        "old_reason",
        outcome.alias("outcome"),
        "kept_id",
        "category",
        "published_at",
    )
    return invalid.selectExpr(
        "record_id",
        "old_reason",
        "rejection_reason AS new_reason",
        "'rejected' AS outcome",
    ).unionByName(upsert_outcomes, allowMissingColumns=True)


def _is_withdrawn(withdrawals: DataFrame) -> Column:
    received_date = utc_date("received_at")
    is_withdrawn = F.lit(False)
    for channel, first_day, last_day in withdrawals.collect():
        is_withdrawn |= (F.col("channel") == channel) & received_date.between(
            first_day, last_day
        )
    return is_withdrawn


def _with_successors(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each event's id, company and ``successor``: its best valid report in ``raw``, if any.

    Validation is expensive, so ``raw`` is pre-filtered on a hash of the company key and normalized
    description. The remaining candidates are then validated and matched on the event key.
    """
    event_keys = materialize(
        with_event_key(events)
        .withColumn("likeness", F.xxhash64("company_key", "description_key"))
        .select("record_id", "company_name", "event_key", "likeness")
    )
    blocking_key = F.xxhash64(company_key("company_name"), wording("description"))
    hashed_raw = raw.withColumn("likeness", blocking_key)
    event_hashes = event_keys.select("likeness")
    candidates = join_skewed(
        hashed_raw, event_hashes, ["likeness"], spread_by="record_id"
    )
    best_reports = keep_best(with_event_key(validate(candidates)), "event_key")
    successors = best_reports.select(
        "event_key", F.struct(*events.columns).alias("successor")
    )
    return event_keys.join(successors, "event_key", "left").drop(
        "event_key", "likeness"
    )


@frees_scratch
def withdraw_delivery(
    results: ResultStore,
    raw: DataFrame,
    channel: str,
    first_day: date,
    last_day: date,
    as_of: date = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Remove records received on a channel within a UTC date range from the published results.

    Each withdrawn event is replaced by its best remaining report in ``raw``, and the affected
    companies are rescored; ``as_of`` must be the date of the saved scores. Withdrawals are
    persisted, so a later one never restores previously withdrawn records. Returns one row per
    withdrawn event, marked ``'replaced'`` or ``'deleted'``, with its company's old and new score.
    """
    spark = results.spark
    withdrawal = spark.range(1, numPartitions=1).select(
        *map(F.lit, (channel, first_day, last_day))
    )
    withdrawals = (
        results.report("withdrawals", _WITHDRAWALS_SCHEMA).union(withdrawal).distinct()
    )
    is_withdrawn = _is_withdrawn(withdrawals)

    events = results.clean_events(ARRIVAL)
    old_profiles = results.profiles()
    withdrawn = materialize(
        _with_successors(events.filter(is_withdrawn), raw.filter(~is_withdrawn))
    )
    successors = withdrawn.filter("successor IS NOT NULL").select("successor.*")
    names = F.array_compact(F.array("company_name", "successor.company_name"))
    companies = materialize(
        withdrawn.select(F.explode(names).alias("company_name")).distinct()
    )

    with results.together():
        results.write_clean_events(events.filter(~is_withdrawn).union(successors))
        scored_events = score_events(results.clean_events(ARRIVAL), as_of)
        company_events = join_skewed(
            scored_events,
            companies,
            ["company_name"],
            "left_semi",
            spread_by="record_id",
        )
        unaffected = old_profiles.join(companies, "company_name", "left_anti")
        new_profiles, *_ = run_concurrently(
            spark,
            lambda: results.write_profiles(
                unaffected.unionByName(build_company_profiles(company_events))
            ),
            lambda: results.write_scored_events(scored_events),
            lambda: results.write_report("withdrawals", withdrawals),
        )

    affected = old_profiles.join(companies, "company_name", "left_semi")
    scores = affected.selectExpr("company_name", "risk_score AS old_score").join(
        new_profiles.selectExpr("company_name", "risk_score AS new_score"),
        "company_name",
        "left",
    )
    action = (
        F.when(F.isnull("successor_id"), "deleted")
        .otherwise("replaced")
        .alias("action")
    )
    return (
        join_skewed(withdrawn, scores, ["company_name"], spread_by="record_id")
        .withColumn("successor_id", F.col("successor.record_id"))
        .select(
            "record_id",
            "company_name",
            action,
            "successor_id",
            "old_score",
            "new_score",
        )
    )
