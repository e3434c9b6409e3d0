"""Read the Parquet input tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from riskframe import schemas
from riskframe.storage import filesystem

# Spark's minimum input split size, which suits cheap per-row processing.
_MIN_SPLIT_BYTES = 4 * 2**20
# Below this size a shuffle costs more than it saves.
_MIN_REPARTITION_BYTES = 2**19


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<name>.parquet``, which may be a file or a directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def _has_too_few_splits(spark: SparkSession, path: str, num_cores: int) -> bool:
    """Return whether the table is one file with too few splits, given its size and row groups."""
    if not filesystem.is_file(spark, path):
        return False
    size = filesystem.size_in_bytes(spark, path)
    num_splits = min(
        filesystem.count_row_groups(spark, path), ceil(size / _MIN_SPLIT_BYTES)
    )
    return size > _MIN_REPARTITION_BYTES and num_splits <= num_cores / 2


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table, using its schema from :data:`riskframe.schemas.TABLES` if one is defined.

    Set ``spread`` before expensive per-row processing to repartition a single file with too few
    splits across all cores. Other tables are never shuffled. Raises an error if the table is
    missing.
    """
    path = table_path(data_dir, name)
    df = spark.read.load(path, "parquet", schemas.TABLES.get(name))
    num_cores = spark.sparkContext.defaultParallelism
    if spread and _has_too_few_splits(spark, path, num_cores):
        return df.repartition(num_cores, df.columns[0])
    return df
