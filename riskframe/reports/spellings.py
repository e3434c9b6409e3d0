"""Reports on the frequency and normalized form of each spelling in the raw records.

Spellings are aggregated first, so each distinct value is normalized only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import cleaning
from riskframe.functions.reuse import pushdown_barrier


def _count_spellings(records: DataFrame, field: str, alias: str) -> DataFrame:
    non_null = records.filter(F.col(field).isNotNull())
    return non_null.groupBy(F.col(field).alias(alias)).agg(
        F.count("*").alias("record_count")
    )


def company_spellings(records: DataFrame) -> DataFrame:
    """Count records per raw company name, with its display name and match key."""
    return (
        _count_spellings(records, "company_name", "raw_name")
        .withColumn("company_name", cleaning.clean_company("raw_name"))
        .select(
            "raw_name",
            "company_name",
            F.lower("company_name").alias("company_key"),
            "record_count",
        )
    )


def company_key_counts(records: DataFrame) -> DataFrame:
    """Return the ``record_count`` for each non-empty ``company_key``."""
    return (
        _count_spellings(records, "company_name", "raw_name")
        .withColumn("company_key", pushdown_barrier(cleaning.company_key("raw_name")))
        .filter(F.col("company_key") != "")
        .groupBy("company_key")
        .agg(F.sum("record_count").alias("record_count"))
    )


def category_spellings(records: DataFrame) -> DataFrame:
    """Count records per raw category, with its canonical form and match type (``matched_by``)."""
    raw_category = F.col("raw_category")
    matched_by = (
        F.when(F.col("category").isNull(), "none")
        .when(cleaning.is_category_alias(raw_category), "alias")
        .otherwise("partial")
    )
    return (
        _count_spellings(records, "category", "raw_category")
        .withColumn("category", cleaning.clean_category(raw_category))
        .select(
            raw_category, "category", matched_by.alias("matched_by"), "record_count"
        )
    )


def country_spellings(records: DataFrame) -> DataFrame:
    """Count records per raw country, with its normalized name and a ``known`` flag."""
    return _count_spellings(records, "country", "raw_country").select(
        "raw_country",
        cleaning.clean_country("raw_country").alias("country"),
        cleaning.lookup_country("raw_country").isNotNull().alias("known"),
        "record_count",
    )
