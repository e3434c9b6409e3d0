"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split a text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def document_key(*extra_cols: Column) -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text and any extra columns.

    The key distinguishes documents even if IDs are null or reused; only duplicate rows share it.
    """
    # Match the persisted type so that joins need no cast and preserve the partitioning.
    key = F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id long, content long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` (one row per ``key``) to the documents, avoiding column name collisions.

    Returns the documents with the results in an added struct column, and that column's name.
    """
    key_name = unique_column_name(docs, "key")
    result_name = unique_column_name(docs, "findings")
    result_struct = F.struct(*results.drop("key").columns)
    keyed_results = results.select(
        F.col("key").alias(key_name), result_struct.alias(result_name)
    )
    return (
        docs.withColumn(key_name, key)
        .join(keyed_results, key_name, how)
        .drop(key_name),
        result_name,
    )
