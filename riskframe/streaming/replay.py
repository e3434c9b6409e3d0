"""Replay archived data through a streaming job, as in a backfill."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import estimate_num_partitions, settings
from riskframe.sources.deliveries import watch_deliveries
from riskframe.storage import filesystem
from riskframe.storage.scratch import new_scratch_path
from riskframe.streaming.job import StreamJob

NUM_BATCHES = 3


class Replay:
    """Replays archived data by moving one batch at a time into a stream's input directory."""

    def __init__(
        self,
        spark: SparkSession,
        save: Callable[[str], None],
        read_stream: Callable[[str], DataFrame],
    ):
        self._spark = spark
        self._watch = read_stream
        self._archive = new_scratch_path(spark, "archive")
        self._inbox = new_scratch_path(spark, "inbox")
        save(self._archive)
        filesystem.make_folder(spark, self._inbox)

    @classmethod
    def of_table(cls, df: DataFrame, num_batches: int = NUM_BATCHES) -> "Replay":
        """Create a replay that streams a table's rows unchanged."""
        spark = df.sparkSession
        writer = _assign_batches(df, num_batches).write.partitionBy("batch")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        return cls(spark, writer.parquet, reader.parquet)

    @classmethod
    def of_files(
        cls, deliveries_df: DataFrame, num_batches: int = NUM_BATCHES
    ) -> "Replay":
        """Create a replay of archived deliveries, writing each ``body`` to a separate file."""
        spark = deliveries_df.sparkSession
        bodies_df = deliveries_df.select("file_id", "body")
        writer = _assign_batches(bodies_df, num_batches).write.partitionBy(
            "batch", "file_id"
        )
        return cls(spark, writer.text, partial(watch_deliveries, spark))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the input directory."""
        return self._watch(self._inbox)

    def run(self, job: StreamJob, stream_df: DataFrame | None = None) -> DataFrame:
        """Replay all batches and return the job's result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        stream_df = self.stream() if stream_df is None else stream_df
        batch_paths = filesystem.glob_paths(
            self._spark, filesystem.join(self._archive, "batch=*")
        )
        with settings(self._spark, self._fitted_settings()):
            for index, batch_path in enumerate(sorted(batch_paths)):
                filesystem.rename(
                    self._spark, batch_path, filesystem.join(self._inbox, str(index))
                )
                job.catch_up(stream_df)
        return job.result()

    def _fitted_settings(self) -> dict[str, int]:
        """Return Spark parallelism settings sized to the archive and the available cores.

        Each state store and file listing task adds per-batch overhead, so use no more than needed.
        """
        num_cores = self._spark.sparkContext.defaultParallelism
        archive_bytes = filesystem.size_in_bytes(self._spark, self._archive)
        return {
            "spark.sql.shuffle.partitions": estimate_num_partitions(
                self._spark, archive_bytes
            ),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        }


def _assign_batches(df: DataFrame, num_batches: int) -> DataFrame:
    return df.withColumn("batch", F.monotonically_increasing_id() % num_batches)
