"""Parquet tables with atomic, idempotent commits.

Each commit writes new directories, which readers ignore until the commit is marked complete. A job
that fails midway therefore leaves the table unchanged, and writing an already committed version is
a no-op, so a stream can safely replay a batch. A table supports only one writer at a time.
"""

from collections.abc import Collection, Iterable, Sequence
from itertools import chain
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.skew import top_n_per_group
from riskframe.storage import files, filesystem
from riskframe.storage.journal import Journal

TARGET_BUCKET_BYTES = 256 * 2**20
# Compaction rewrites a whole partition once its deltas exceed this fraction of its base segment.
REWRITE_RATIO = 0.5


class _Segment(NamedTuple):
    """The files written to one partition by one commit."""

    folder: str
    size: int


_SegmentsByPartition = dict[int, list[_Segment]]


class _Snapshot(NamedTuple):
    """A table version: each partition's segments, oldest first, and the segments it ``added``."""

    version: int | None
    buckets: int
    partitions: _SegmentsByPartition
    added: list[_Segment]


def _total_size(segments: Iterable[_Segment]) -> int:
    return sum(segment.size for segment in segments)


def _flatten_segments(partitions: _SegmentsByPartition) -> list[_Segment]:
    return list(chain.from_iterable(partitions.values()))


class _PartitionedTable:
    """Base class for tables whose commits read, write and compact only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, max_pending: int):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._max_pending = max_pending
        self._journal = Journal(spark, filesystem.join(path, "versions"))

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits yet."""
        return self._state().version

    def has_reached(self, version: int) -> bool:
        """Return whether this version, or a later one, has been committed."""
        latest = self.version()
        return latest is not None and latest >= version

    def size_in_bytes(self) -> int:
        """Return the on-disk size of the current version."""
        return _total_size(_flatten_segments(self._state().partitions))

    def superseded(self) -> list[str]:
        """List the data directories that the current version does not reference."""
        snapshot = self._state()
        referenced = {
            segment.folder
            for segment in _flatten_segments(snapshot.partitions) + snapshot.added
        }
        paths = filesystem.glob_paths(
            self._spark, filesystem.join(self._path, "data/*/_part=*")
        )
        return [
            path for path in paths if "/".join(path.split("/")[-3:]) not in referenced
        ]

    def _state(self, version: int | None = None) -> _Snapshot:
        for entry in reversed(self._journal):
            if version is None or entry["version"] <= version:
                items = entry["partitions"].items()
                partitions = {
                    int(part): list(map(_Segment._make, segs)) for part, segs in items
                }
                added = list(map(_Segment._make, entry["added"]))
                return _Snapshot(entry["version"], entry["buckets"], partitions, added)
        return _Snapshot(None, 1, {}, [])

    def _load(self, segments: Iterable[_Segment]) -> DataFrame:
        paths = [filesystem.join(self._path, segment.folder) for segment in segments]
        if not paths:
            return files.create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, partition: Column | int) -> _SegmentsByPartition:
        """Write one new segment per non-empty partition, or one for the given partition number."""
        folder = f"data/{uuid4().hex}"
        path = filesystem.join(self._path, folder)
        if isinstance(partition, int):
            df.write.parquet(filesystem.join(path, f"_part={partition}"))
        else:
            rebalanced_df = df.withColumn("_part", partition).hint("rebalance", "_part")
            rebalanced_df.write.parquet(path, partitionBy="_part")
        written = {}
        for part_path in filesystem.glob_paths(
            self._spark, filesystem.join(path, "_part=*")
        ):
            part = int(part_path.split("=")[-1])
            size = filesystem.size_in_bytes(self._spark, part_path)
            written[part] = [_Segment(f"{folder}/_part={part}", size)]
        return written

    def _partition(self, num_buckets: int) -> Column | int:
        raise NotImplementedError

    def _folded(self, partitions: _SegmentsByPartition, from_oldest: bool) -> DataFrame:
        """Return the rows to write when compacting the given segments."""
        return self._load(_flatten_segments(partitions))

    def _with_rows(self, snapshot: _Snapshot, df: DataFrame, version: int) -> _Snapshot:
        """Write a commit's rows and compact the partitions that have too many segments.

        The large base (oldest) segment is rewritten only if the deltas exceed ``REWRITE_RATIO`` of
        its size.
        """
        partition = self._partition(snapshot.buckets)
        added = self._write(df, partition)
        updated = {
            part: snapshot.partitions.get(part, []) + segs
            for part, segs in added.items()
        }
        to_compact = {
            part: segs
            for part, segs in updated.items()
            if len(segs) > self._max_pending
        }
        major = {
            p: segs
            for p, segs in to_compact.items()
            if _total_size(segs[1:]) > REWRITE_RATIO * segs[0].size
        }
        minor = {
            part: segs[1:] for part, segs in to_compact.items() if part not in major
        }
        for num_retained, selected in enumerate((major, minor)):
            if selected:
                compacted = self._write(
                    self._folded(selected, from_oldest=not num_retained), partition
                )
                updated |= {
                    part: updated[part][:num_retained] + compacted.get(part, [])
                    for part in selected
                }
        return _Snapshot(
            version,
            snapshot.buckets,
            snapshot.partitions | updated,
            _flatten_segments(added),
        )


class AppendTable(_PartitionedTable):
    """An append-only table that writes each batch exactly once.

    Batches go to the last bucket, where small ones are compacted. A bucket that has reached
    ``bucket_bytes`` is never written again, so the cost of an append does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_pending: int = 16,
        bucket_bytes: int = TARGET_BUCKET_BYTES,
    ):
        super().__init__(spark, path, schema, max_pending)
        self._bucket_bytes = bucket_bytes

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows, unless the table has already reached ``version``."""
        if not self.has_reached(version):
            snapshot = self._state()
            if (
                _total_size(snapshot.partitions.get(snapshot.buckets - 1, []))
                >= self._bucket_bytes
            ):
                snapshot = snapshot._replace(buckets=snapshot.buckets + 1)
            self._journal.append(self._with_rows(snapshot, df, version)._asdict())

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._load(_flatten_segments(self._state().partitions))

    def _partition(self, num_buckets: int) -> int:
        return num_buckets - 1

    def _folded(self, partitions: _SegmentsByPartition, from_oldest: bool) -> DataFrame:
        return super()._folded(partitions, from_oldest).hint("rebalance")


class PartitionedLog(_PartitionedTable):
    """An append-only table partitioned by an integer column, such as a day number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        max_pending: int = 16,
    ):
        super().__init__(spark, path, schema, max_pending)
        self._column = partition_col

    def _partition(self, num_buckets: int) -> Column:
        return F.col(self._column)

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows, unless the table has already reached ``version``."""
        if not self.has_reached(version):
            self._journal.append(self._with_rows(self._state(), df, version)._asdict())

    def appended(self, version: int) -> DataFrame:
        """Return the rows appended by ``version``."""
        return self._load(self._state(version).added)

    def appended_values(self, version: int) -> set[int]:
        """Return the partition values written by ``version``, using only metadata."""
        return {
            int(segment.folder.split("=")[-1]) for segment in self._state(version).added
        }

    def read(self, values: Collection[int]) -> DataFrame:
        """Return the rows with any of the given partition values."""
        partitions = self._state().partitions
        return self._load(
            chain.from_iterable(partitions.get(value, []) for value in set(values))
        )


class UpsertTable(_PartitionedTable):
    """A table with one row per key, hash-bucketed by that key.

    An upsert writes only the changed rows, and a lookup reads only the buckets of its keys. When
    the average bucket exceeds twice ``bucket_bytes``, the table is rehashed into more buckets.
    Earlier versions stay readable until the caller removes the :meth:`superseded` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_pending: int = 16,
        bucket_bytes: int = TARGET_BUCKET_BYTES,
    ):
        super().__init__(
            spark, path, f"{schema}, _deleted boolean, _version bigint", max_pending
        )
        self._key = list(key)
        self._bucket_bytes = bucket_bytes

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``, unless it has already reached ``version``."""
        if not self.has_reached(version):
            self._change(
                self._state()._replace(partitions={}), df, version, F.lit(False)
            )

    def upsert(
        self, df: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Insert or replace rows by key, unless the table has already reached ``version``.

        Rows that match ``delete_where`` delete their key instead.
        """
        if not self.has_reached(version):
            is_deleted = (
                F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            self._change(self._state(), df, version, is_deleted)

    def upserted(self, version: int) -> DataFrame:
        """Return the rows inserted or replaced by ``version``."""
        return self._live(self._load(self._state(version).added))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._live(self._newest(self._state(version).partitions))

    def buckets_of(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Read only the buckets that can contain these keys, for the caller to join against."""
        snapshot = self._state(version)
        bucket_ids = snapshot.partitions.keys()
        if snapshot.buckets > 1:
            key_buckets = (
                keys_df.select(self._partition(snapshot.buckets)).distinct().collect()
            )
            bucket_ids &= {bucket for (bucket,) in key_buckets}
        return self._live(
            self._newest({bucket: snapshot.partitions[bucket] for bucket in bucket_ids})
        )

    def _partition(self, num_buckets: int) -> Column | int:
        return F.pmod(F.xxhash64(*self._key), num_buckets) if num_buckets > 1 else 0

    def _change(
        self, snapshot: _Snapshot, df: DataFrame, version: int, is_deleted: Column
    ) -> None:
        metadata_cols = {
            "_deleted": is_deleted,
            "_version": F.lit(version).cast("long"),
        }
        snapshot = self._with_rows(snapshot, df.withColumns(metadata_cols), version)
        num_buckets = ceil(
            _total_size(_flatten_segments(snapshot.partitions)) / self._bucket_bytes
        )
        if num_buckets > 2 * snapshot.buckets:
            rebucketed = self._write(
                self._folded(snapshot.partitions, True), self._partition(num_buckets)
            )
            snapshot = snapshot._replace(buckets=num_buckets, partitions=rebucketed)
        self._journal.append(snapshot._asdict())

    def _newest(self, partitions: _SegmentsByPartition) -> DataFrame:
        """Return the latest row for each key, including tombstones.

        Buckets without deltas are scanned directly, with no merge.
        """
        base_only_df = self._load(
            segs[0] for segs in partitions.values() if len(segs) == 1
        )
        changed_buckets = [segs for segs in partitions.values() if len(segs) > 1]
        if not changed_buckets:
            return base_only_df
        deltas_df = latest_df = self._load(
            segment for segs in changed_buckets for segment in segs[1:]
        )
        if any(len(segs) > 2 for segs in changed_buckets):
            latest_df = top_n_per_group(
                deltas_df, self._key, [F.desc("_version")], 1, "_rank"
            ).drop("_rank")
        unchanged_df = self._load(segs[0] for segs in changed_buckets).join(
            deltas_df, self._key, "left_anti"
        )
        return base_only_df.unionByName(unchanged_df).unionByName(latest_df)

    def _folded(self, partitions: _SegmentsByPartition, from_oldest: bool) -> DataFrame:
        latest_df = self._newest(partitions)
        return latest_df.filter(~F.col("_deleted")) if from_oldest else latest_df

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_deleted")).drop("_deleted", "_version")
