"""Approximate reports that use fixed-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cleaning import company_key
from riskframe.functions.dates import utc_date
from riskframe.functions.reuse import pushdown_barrier
from riskframe.operators.dedupe import with_event_key
from riskframe.operators.skew import find_heavy_hitters

COVERAGE_SKETCH_SCHEMA = "source string, period string, record_count bigint, company_sketch binary, event_sketch binary"

# With 2**13 registers, a distinct count has a standard error of 1.1%.
_HLL_LG_CONFIG_K = 13


def build_coverage_sketches(valid_records: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of companies and events per source and month received."""
    month = F.date_format(utc_date("received_at"), "yyyy-MM")
    return (
        with_event_key(valid_records)
        .groupBy("source", month.alias("period"))
        .agg(
            F.count("*").alias("record_count"),
            # Hash first: HLL sketches ignore the empty string, which is a valid company key.
            F.hll_sketch_agg(F.xxhash64("company_key"), _HLL_LG_CONFIG_K).alias(
                "company_sketch"
            ),
            F.hll_sketch_agg("event_key", _HLL_LG_CONFIG_K).alias("event_sketch"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies and events per source, by month and overall (``'all'``)."""
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("source", "period")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("company_sketch")).alias("companies"),
            F.hll_sketch_estimate(F.hll_union_agg("event_sketch")).alias(
                "distinct_events"
            ),
        )
    )


def find_heavy_hitter_companies(
    records: DataFrame, min_share: float = 0.0045, relative_error: float = 0.0003
) -> DataFrame:
    """Find companies with an estimated ``min_share`` or more of the records with a company key."""
    keys = records.select(
        pushdown_barrier(company_key("company_name")).alias("key")
    ).filter("key != ''")
    heavy_hitters = find_heavy_hitters(keys, F.col("key"), min_share, relative_error)
    return heavy_hitters.toDF("company_key", "estimated_records", "total_records")
