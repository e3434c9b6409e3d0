"""Read delivered files as rows, so files on disk and archived contents can share parsers."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.storage import filesystem

log = logging.getLogger(__name__)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths or glob patterns that have a match, logging a warning for the rest."""
    existing_paths = []
    for path in map(str, paths):
        if filesystem.exists(spark, path):
            existing_paths.append(path)
        else:
            log.warning("nothing was delivered at %s", path)
    return existing_paths


def input_file_id(name: str) -> Column:
    """Return the ID of each row's source file as a column called ``name``.

    The ID defaults to a hash of the full file path. To override it, put the file alone in a
    directory named ``<name>=123``.
    """
    path = F.col("_metadata.file_path")
    explicit_id = F.regexp_substr(
        path, F.lit(rf"(?<=/{name}=)-?\d+(?=/[^/]+\z)")
    ).try_cast("bigint")
    return F.coalesce(explicit_id, F.xxhash64(path)).alias(name)


def as_lines(text_files: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file_id`` and split offset (``block``)."""
    block = F.col("_metadata.file_block_start").alias("block")
    return text_files.select(
        input_file_id("file_id"), block, F.col("value").alias("line")
    )


def watch_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving under ``folder``. A file never spans micro-batches."""
    reader = spark.readStream.options(recursiveFileLookup=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_lines(reader.text(str(folder)))
