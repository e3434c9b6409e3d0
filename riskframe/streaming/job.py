"""Base class, sinks and helpers for checkpointed streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.session import settings, get_shuffle_partitions
from riskframe.storage import filesystem
from riskframe.storage.tables import AppendTable, UpsertTable

_BatchSink = Callable[[DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late records are always accepted, so state is never evicted and must not be limited by heap size.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in one directory.

    When restarted on the same directory, it resumes from the checkpoint without losing or
    duplicating rows. Its result does not depend on batch boundaries or batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._path("checkpoint")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        has_custom_provider = (
            self._spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
        )
        with settings(self._spark, {} if has_custom_provider else _ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _path(self, name: str) -> str:
        return filesystem.join(self._folder, name)


def _make_stateful_sink(
    write_batch: _BatchSink, is_committed: Callable[[int], bool]
) -> _BatchSink:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # A batch replayed after a crash must still be executed so that Spark commits its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, batch_id)

    return process_batch


def append_to(table: AppendTable, stream_df: DataFrame) -> DataStreamWriter:
    """Return a writer that appends a stream to a table, one version per batch."""
    return stream_df.writeStream.foreachBatch(
        _make_stateful_sink(table.append, table.has_reached)
    )


def upsert_into(table: UpsertTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate into a table, one version per batch."""
    sink = _make_stateful_sink(table.upsert, table.has_reached)
    return aggregated_df.writeStream.outputMode("update").foreachBatch(sink)


def deduplicate_with_salt(
    stream_df: DataFrame, key: str, salt_expr: Column
) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    ``dropDuplicates`` sends all rows for a key to one task. To limit skew, a first pass over salted
    keys reduces each key to at most as many rows as there are shuffle partitions.
    """
    num_salts = get_shuffle_partitions(stream_df.sparkSession)
    salted_df = stream_df.withColumn("_salt", F.pmod(salt_expr, F.lit(num_salts)))
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])
