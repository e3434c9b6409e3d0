"""What-if analysis of company ratings under alternative scoring assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.scoring import top_k_values, mean_score, risk_level
from riskframe.functions.text import or_empty
from riskframe.operators.scoring import count_by_score, top_scores_in_cents
from riskframe.operators.skew import top_n_per_group


def _rating_columns(score_col: str, level_col: str) -> tuple[Column, Column]:
    return F.col(score_col), risk_level(F.col(score_col)).alias(level_col)


def compare_top_k(
    scored_events: DataFrame, alt_k: int = 5, base_k: int = rules.TOP_EVENTS
) -> DataFrame:
    """Compare each company's ratings from its top ``alt_k`` and its top ``base_k`` events."""
    top_scores = (
        count_by_score(scored_events, ["company_name"])
        .groupBy("company_name")
        .agg(top_scores_in_cents(max(alt_k, base_k)).alias("top"))
    )
    scores = top_scores.withColumns(
        {f"score_top{k}": mean_score(F.slice("top", 1, k)) for k in (alt_k, base_k)}
    )
    return scores.select(
        "company_name",
        *_rating_columns(f"score_top{alt_k}", f"level_top{alt_k}"),
        *_rating_columns(f"score_top{base_k}", f"level_top{base_k}"),
    ).withColumn(
        "level_differs", F.col(f"level_top{alt_k}") != F.col(f"level_top{base_k}")
    )


def compare_without_low_confidence(
    scored_events: DataFrame,
    min_confidence: float = rules.LOW_CONFIDENCE_THRESHOLD,
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Compare ratings with and without low-confidence events for each company that has any."""
    trusted_count = F.count_if(F.col("confidence") >= min_confidence).alias("trusted")
    return (
        count_by_score(scored_events, ["company_name"], trusted_count)
        .groupBy("company_name")
        .agg(
            F.sum(F.col("event_count") - F.col("trusted")).alias("weak_events"),
            mean_score(top_scores_in_cents(top_k)).alias("risk_score"),
            mean_score(top_scores_in_cents(top_k, count="trusted")).alias(
                "strict_score"
            ),
        )
        .filter("weak_events > 0")
        .select(
            "company_name",
            "weak_events",
            *_rating_columns("risk_score", "risk_level"),
            *_rating_columns("strict_score", "strict_level"),
        )
    )


def _pooled_score(groups: Column, top_k: int) -> Column:
    """Compute the combined score of several event groups from their ``top`` scores in cents."""
    return mean_score(top_k_values(F.flatten(groups["top"]), top_k))


def compare_leave_one_source_out(
    scored_events: DataFrame, top_k: int = rules.TOP_EVENTS
) -> DataFrame:
    """Find (company, source) pairs where excluding the source changes or removes the risk level.

    Only each company's top ``top_k + 1`` sources by highest event score are evaluated. Excluding
    any one of them still leaves ``top_k`` events that no lower-ranked source can outscore.
    """
    by_source = (
        count_by_score(
            scored_events, ["company_name", or_empty("source").alias("source")]
        )
        .groupBy("company_name", "source")
        .agg(
            F.sum("event_count").alias("source_events"),
            top_scores_in_cents(top_k).alias("top"),
        )
    )
    order_by = [F.col("top")[0].desc(), "source"]
    companies = (
        top_n_per_group(by_source, ["company_name"], order_by, top_k + 1, "place")
        .groupBy("company_name")
        .agg(
            F.collect_list(F.struct("source", "source_events", "top")).alias("sources")
        )
        .withColumn("risk_score", _pooled_score(F.col("sources"), top_k))
    )

    def rescore(excluded: Column) -> Column:
        remaining_sources = F.filter(
            "sources", lambda entry: entry.source != excluded.source
        )
        return excluded.withField(
            "score_without", _pooled_score(remaining_sources, top_k)
        )

    return (
        companies.select(
            "company_name", "risk_score", F.inline(F.transform("sources", rescore))
        )
        .select(
            "company_name",
            "source",
            "source_events",
            *_rating_columns("risk_score", "risk_level"),
            *_rating_columns("score_without", "level_without"),
        )
        .filter(~F.col("level_without").eqNullSafe(F.col("risk_level")))
    )


def merge_name_case_variants(
    scored_events: DataFrame, top_k: int = rules.TOP_EVENTS
) -> DataFrame:
    """Compute a combined rating for each group of company names that differ only in case."""
    by_name = (
        count_by_score(scored_events, ["company_name"])
        .groupBy("company_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            top_scores_in_cents(top_k).alias("top"),
        )
        .withColumn("score", mean_score("top"))
    )
    return (
        by_name.groupBy(F.lower("company_name").alias("company_key"))
        .agg(
            F.sort_array(F.collect_list("company_name")).alias("names"),
            F.min("score").alias("min_split_score"),
            F.max("score").alias("max_split_score"),
            _pooled_score(F.collect_list(F.struct("top")), top_k).alias("risk_score"),
            F.sum("event_count").alias("event_count"),
        )
        .filter(F.size("names") > 1)
        .select(
            "company_key",
            "names",
            "min_split_score",
            "max_split_score",
            *_rating_columns("risk_score", "risk_level"),
            "event_count",
        )
    )
