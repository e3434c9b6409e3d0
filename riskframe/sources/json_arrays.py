"""Split files that each contain one JSON array, so that no task has to load an entire file.

Files are read as *fragments* delimited by closing braces, which works with or without line breaks.
Running counts of quotes and brackets then identify the braces that close a top-level element.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.skew import sum_preceding
from riskframe.storage.scratch import materialize

_BLOCK_KEYS = ["file_id", "block"]
# An element must be followed by a comma and another element, or by the end of the array.
_ELEMENT_DELIMITER_PATTERN = r"\A[ \t\r\n]*+(?:,(?![ \t\r\n]*+\])|(?=\]))"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def with_preceding_count(df: DataFrame, name: str, count: Column) -> DataFrame:
    """Add the sum of ``count`` over a file's preceding rows, ordered by ``block`` and ``serial``.

    The per-file window processes only one aggregated row per block.
    """
    df = materialize(df.withColumn(name, count.cast("long")))
    totals = df.groupBy(*_BLOCK_KEYS).agg(F.sum(name).alias(name))
    offsets = totals.select(
        *_BLOCK_KEYS, sum_preceding(name, ["file_id"], "block").alias("earlier")
    )
    preceding_count = F.col("earlier") + sum_preceding(name, _BLOCK_KEYS, "serial")
    return (
        df.join(offsets, _BLOCK_KEYS).withColumn(name, preceding_count).drop("earlier")
    )


def _with_part_numbers(df: DataFrame) -> DataFrame:
    """Add each fragment's ``part``: the number of top-level objects closed before it."""
    tokens = F.regexp_replace("text", r'(?s)\\.|[^"\\\[\]{]++', "")
    df = with_preceding_count(df, "quotes", F.regexp_count(tokens, F.lit('"')))

    # Strip string literals, so the fragment's closing brace remains only if it is outside a string.
    open_quote = F.when(F.col("quotes") % 2 == 1, '"').otherwise("")
    brackets = F.regexp_replace(
        F.concat(open_quote, tokens, F.lit("}")), r'"[^"]*+"?', ""
    )
    opened, closed = (
        F.regexp_count("brackets", F.lit(regex)) for regex in (r"[\[{]", r"[\]}]")
    )
    df = with_preceding_count(
        df.withColumn("brackets", brackets), "depth", opened - closed
    )

    closes_element = F.col("brackets").endswith("}") & (
        F.col("depth") + opened - closed == 1
    )
    return with_preceding_count(
        df.withColumn("closes", closes_element), "part", F.col("closes")
    )


def split_json_arrays(
    spark: SparkSession, paths: Sequence[str], file_id: Column
) -> DataFrame:
    """Split each file after every top-level object and wrap each part as a standalone JSON array.

    Each part has a ``file_id``, a position (``block`` and ``serial``), a ``body`` and an
    ``is_tail`` flag marking the text after the last object. A file is a valid JSON array if and
    only if it has a tail and every part's body is a valid array.
    """
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    fragments = spark.read.text(list(paths), lineSep="}").select(
        file_id.alias("file_id"),
        F.when(is_uncompressed, F.col("_metadata.file_size")).alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "serial", "text")))
    parts = (
        _with_part_numbers(fragments)
        .groupBy("file_id", "file_size", "part")
        .agg(sorted_fragments.alias("pieces"), (~F.bool_or("closes")).alias("is_tail"))
        .withColumns({name: F.col("pieces")[0][name] for name in ("block", "serial")})
        .withColumn("text", F.array_join("pieces.text", "}"))
        .drop("pieces")
    )
    text, size = F.col("text"), F.octet_length("text")
    parts = with_preceding_count(parts, "offset", size + 1)

    bracketed = F.when(
        text.rlike(_ELEMENT_DELIMITER_PATTERN),
        F.regexp_replace(text, _ELEMENT_DELIMITER_PATTERN, "["),
    )
    content = F.when(F.col("part") == 0, text).otherwise(bracketed)
    # The reader strips the delimiter, so use the file size to detect a trailing brace.
    ends_in_brace = F.col("offset") + size + 1 == F.col("file_size")
    suffix = F.when(~F.col("is_tail"), "}]").when(ends_in_brace, "}").otherwise("")
    return parts.select(
        *_BLOCK_KEYS, "serial", "is_tail", F.concat(content, suffix).alias("body")
    )
