"""Reports on the current scores of events and companies."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.dates import utc_month
from riskframe.functions.scoring import from_cents, to_cents
from riskframe.functions.text import or_empty
from riskframe.operators.scoring import build_company_profiles
from riskframe.operators.search import get_company_countries
from riskframe.operators.skew import top_n_per_group
from riskframe.storage.scratch import materialize


def summarize_scores(profiles: DataFrame) -> DataFrame:
    """Return the mean, median, population standard deviation and 90th percentile of company scores.

    Empty input produces no rows. Exact percentiles are cheap here because Spark keeps one counter
    per distinct value and there are only 10,001 possible scores.
    """
    summary = profiles.agg(
        F.avg("risk_score").alias("mean"),
        F.stddev_pop("risk_score").alias("std_dev"),
        F.percentile("risk_score", [0.5, 0.9]).alias("percentiles"),
    )
    return summary.filter(F.col("mean").isNotNull()).select(
        F.round("mean", 2).alias("mean"),
        F.round(F.col("percentiles")[0], 2).alias("median"),
        F.round("std_dev", 2).alias("std_dev"),
        F.round(F.col("percentiles")[1], 2).alias("percentile_90"),
    )


def compute_score_percentiles(scored_events: DataFrame) -> DataFrame:
    """Compute the median, p90 and p99 of event scores per category and of company scores.

    Uses the nearest-rank method on a histogram of scores, which is as compact as a quantile
    sketch but exact.
    """
    company_scores = build_company_profiles(scored_events).select(
        F.lit("companies"), "risk_score"
    )
    scores = scored_events.select("category", "event_risk_score").union(company_scores)
    population_window = Window.partitionBy("population")
    ranked = (
        scores.toDF("population", "score")
        .groupBy("population", "score")
        .count()
        .withColumn("rank", F.sum("count").over(population_window.orderBy("score")))
        .withColumn("score_count", F.sum("count").over(population_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("rank") >= percent * F.col("score_count"), F.col("score")
            )
        )

    return ranked.groupBy("population", "score_count").agg(
        percentile(50).alias("median"),
        percentile(90).alias("percentile_90"),
        percentile(99).alias("percentile_99"),
    )


def top_companies(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk companies with their ``risk_rank``, breaking ties by name."""
    output_cols = ("company_name", "risk_score", "risk_level")
    sorted_by_risk = F.sort_array(
        F.collect_list(F.struct(-F.col("risk_score"), *output_cols))
    )
    return (
        profiles.orderBy(F.desc("risk_score"), "company_name")
        .limit(limit)
        .agg(sorted_by_risk.alias("top"))
        .select(F.posexplode("top"))
        .select(
            (F.col("pos") + 1).alias("risk_rank"),
            *(f"col.{name}" for name in output_cols),
        )
    )


def get_top_events(
    scored_events: DataFrame,
    top_k: int = rules.TOP_EVENTS,
    id_column: str = "stored_id",
) -> DataFrame:
    """Return the ``top_k`` events averaged into each company's score, with their ``event_rank``."""
    order_by = [F.desc("event_risk_score"), id_column]
    return top_n_per_group(
        scored_events, ["company_name"], order_by, top_k, "event_rank"
    ).select("company_name", "event_rank", "event_risk_score", id_column)


def rank_categories(events: DataFrame) -> DataFrame:
    """Rank each company's categories by frequency, with their event counts and shares."""
    company_window = Window.partitionBy("company_name")
    rank = F.row_number().over(
        company_window.orderBy(F.desc("event_count"), "category")
    )
    return (
        events.groupBy("company_name", "category")
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "share", F.col("event_count") / F.sum("event_count").over(company_window)
        )
        .withColumn("category_rank", rank)
        .withColumn("is_top", F.col("category_rank") <= rules.TOP_CATEGORIES)
    )


def rank_among_peers(profiles: DataFrame) -> DataFrame:
    """Rank each company overall and among companies with the same main category.

    Ranks depend only on the number of companies per score. Computing them from those counts (at
    most 10,001 rows for each of the six categories) avoids sorting the companies themselves.
    """
    main_category = F.col("top_categories")[0].alias("main_category")
    companies = materialize(
        profiles.select("company_name", "risk_score", main_category)
    )
    score_counts = companies.groupBy("risk_score", "main_category").count()

    def count_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("count").over(preceding_window), F.lit(0))

    score_cents = to_cents(F.col("risk_score"))
    global_window = Window.partitionBy(F.lit(0))
    peer_window = Window.partitionBy("main_category")
    other_count = F.greatest(F.sum("count").over(global_window) - 1, F.lit(1))
    ranks = score_counts.select(
        "risk_score",
        "main_category",
        (count_preceding(global_window.orderBy(score_cents.desc())) + 1).alias(
            "overall_rank"
        ),
        (count_preceding(peer_window.orderBy(score_cents.desc())) + 1).alias(
            "peer_rank"
        ),
        (count_preceding(global_window.orderBy(score_cents)) / other_count).alias(
            "percentile"
        ),
    )
    return companies.join(F.broadcast(ranks), ["risk_score", "main_category"]).select(
        *companies.columns, "overall_rank", "peer_rank", "percentile"
    )


def compute_country_exposure(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate, per country, the ratings of the companies that have an event there."""
    levels = ("HIGH", "MEDIUM", "LOW")
    risk_sort_key = F.struct(-F.col("risk_score"), "company_name")
    return (
        get_company_countries(events)
        .join(profiles, "company_name")
        .groupBy("country")
        .agg(
            F.count("*").alias("companies"),
            *(
                F.count_if(F.col("risk_level") == level).alias(level.lower())
                for level in levels
            ),
            F.avg("risk_score").alias("mean_score"),
            F.min(risk_sort_key)["company_name"].alias("top_company"),
        )
    )


def roll_up_scores(scored_events: DataFrame) -> DataFrame:
    """Roll up event counts and scores by country, category and month.

    Includes subtotals and a grand total. ``depth`` is the number of dimensions a row is grouped by.
    """
    dims = ["country", "category", "published_month"]
    # The distinct count needs one row per company, so pre-aggregate to that grain for the rollup.
    by_company = scored_events.groupBy(
        or_empty("country").alias("country"),
        "category",
        utc_month("published_at").alias("published_month"),
        "company_name",
    ).agg(
        F.count("*").alias("events"),
        F.sum(to_cents(F.col("event_risk_score"))).alias("cents"),
        F.max("event_risk_score").alias("max_score"),
    )
    totals = by_company.rollup(*dims).agg(
        (len(dims) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("events").alias("event_count"),
        F.count_distinct("company_name").alias("companies"),
        from_cents(F.sum("cents") / F.sum("events")).alias("mean_score"),
        F.max("max_score").alias("max_score"),
    )
    return totals.select(
        "depth", *dims, "event_count", "companies", "mean_score", "max_score"
    )
