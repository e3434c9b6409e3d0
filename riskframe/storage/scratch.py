"""Scratch space on shared storage, where intermediate data survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from riskframe.storage import filesystem

_created_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that folder would be
    invisible to other machines, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _created_folders:
        app_dir = filesystem.join(checkpoint_dir, f"riskframe-{uuid4().hex}")
        fs, hadoop_path = filesystem.resolve(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _created_folders[key] = app_dir
    return _created_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return filesystem.join(_get_application_dir(spark), f"{prefix}-{uuid4().hex}")


def materialize(
    frame: DataFrame,
    options: Mapping[str, object] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch table once and return a DataFrame that reads from it.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream reads get
    column pruning, and Spark plans joins using the table's actual size. The table is kept until the
    application exits, unless it is created inside :func:`short_lived_tables` or passed to
    :func:`release_tables`. ``options`` and ``partition_by`` are passed to the Parquet writer.
    """
    if frame in _materialized_paths:
        return frame
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    table = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[table] = path
    if (current_scope := _scoped_tables.get()) is not None:
        current_scope.append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = filesystem.resolve(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_tables() -> Iterator[list[DataFrame]]:
    """Track the tables this thread materializes in the ``with`` block and delete them on exit."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        release_tables(*tables)


def frees_scratch(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete the tables it materializes, except those its result reads."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with short_lived_tables() as tables:
            result = build(*args, **kwargs)
            input_segments = {
                segment for file in result.inputFiles() for segment in file.split("/")
            }
            unreleased = filter(_materialized_paths.__contains__, tables)
            referenced = [
                table
                for table in unreleased
                if _materialized_paths[table].split("/")[-1] in input_segments
            ]
            tables[:] = set(tables).difference(referenced)
        if (outer_scope := _scoped_tables.get()) is not None:
            outer_scope.extend(referenced)
        return result

    return wrapper


def materialized_bytes(table: DataFrame) -> int:
    """Return the on-disk size of a DataFrame returned by :func:`materialize`."""
    return filesystem.size_in_bytes(table.sparkSession, _materialized_paths[table])
