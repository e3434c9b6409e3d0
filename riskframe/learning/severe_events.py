"""Forecast near-term severe events from each company's event history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.scoring import age_in_days
from riskframe.learning.logistic import fit_logistic
from riskframe.storage.scratch import materialize

_FEATURES = ("events", "severe_events", "recent_events", "mean_severity", "quiet_days")


def _build_company_features(
    events: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features as of the cutoff and the ``had_severe`` label for companies with history."""
    age = F.col("age")
    in_history = age >= 0
    is_severe = F.col("severity") >= rules.SEVERE_THRESHOLD

    def log_count(condition: Column) -> Column:
        return F.log1p(F.count_if(condition))

    return (
        events.withColumn("age", age_in_days("published_at", cutoff))
        .groupBy("company_name")
        .agg(
            F.count_if(in_history).alias("history_events"),
            F.max(is_severe & age.between(-horizon_days, -1)).alias("had_severe"),
            log_count(in_history).alias("events"),
            log_count(in_history & is_severe).alias("severe_events"),
            log_count(in_history & (age < horizon_days)).alias("recent_events"),
            F.avg(F.when(in_history, F.col("severity"))).alias("mean_severity"),
            F.log1p(F.min(F.when(in_history, age))).alias("quiet_days"),
        )
        .filter("history_events > 0")
    )


def forecast_severe_events(
    events: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict each company's probability of a severe event in the horizon after the cutoff.

    The model is trained on features from one horizon earlier, so all training labels are known at
    the cutoff. Later events only populate ``had_severe``, which can be used for evaluation.
    """
    train_df = materialize(
        _build_company_features(events, cutoff - timedelta(horizon_days), horizon_days)
    )
    probability = fit_logistic(train_df, _FEATURES, "had_severe")
    return _build_company_features(events, cutoff, horizon_days).select(
        "company_name", "history_events", "had_severe", probability.alias("probability")
    )
