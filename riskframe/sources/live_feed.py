"""Ingest live paginated feeds by fetching pages in parallel on the executors.

Fetching only produces a response log. Record extraction and snapshot fallback then follow the same
logic as for a recorded log.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe import rules
from riskframe.sources import feed_client
from riskframe.sources.collect import collect_feed_records
from riskframe.sources.feed_client import FeedClient
from riskframe.sources.feed_log import OK, has_more_pages, parse_page_envelope
from riskframe.storage.scratch import materialize

# Serialize the client module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(feed_client)

_ATTEMPT_SCHEMA = pa.schema(
    {
        "pull_id": pa.int64(),
        "page": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "retry_after": pa.int32(),
        "body": pa.string(),
    }
)

# Cap the growth in total pages requested per wave, in case a feed overstates its page count.
_WAVE_GROWTH_FACTOR = 100
_PAGES_PER_CHUNK = 1_000


def _fetch(requests: DataFrame, client: FeedClient, max_connections: int) -> DataFrame:
    """Fetch each (``pull_id``, ``page``, ``url``), materializing attempts to avoid refetching."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                rows = [
                    {**request, **response._asdict(), "requested_at": requested_at}
                    for requested_at, response in client.attempts(
                        request["url"], request["page"]
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _ATTEMPT_SCHEMA)

    repartitioned = requests.repartition(max_connections, "pull_id", "page")
    attempts = repartitioned.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    )
    return materialize(
        attempts.select(F.monotonically_increasing_id().alias("response_id"), "*")
    )


def _get_next_pages(wave: DataFrame) -> DataFrame:
    """Return the next pages to fetch for pulls with ``has_more`` set on every page in this wave."""
    envelope = F.col("outline")
    pulls = (
        wave.withColumn(
            "outline", F.when(F.col("http_status") == OK, parse_page_envelope("body"))
        )
        .groupBy("pull_id")
        .agg(
            F.min("page").alias("first"),
            F.max("page").cast("long").alias("last"),
            F.count_if(has_more_pages(envelope)).alias("leads"),
            F.max(envelope.total_pages.try_cast("int")).alias("announced"),
        )
        .where("leads = last - first + 1")
    )
    last = F.col("last")
    total_pages = F.col("announced")
    start = last + 1
    end = F.when(
        total_pages > last, F.least(total_pages, last * _WAVE_GROWTH_FACTOR)
    ).otherwise(2 * last)
    chunks = pulls.select(
        "pull_id",
        end.alias("end"),
        F.explode(F.sequence(start, end, F.lit(_PAGES_PER_CHUNK))).alias("start"),
    )
    pages = F.sequence("start", F.least("end", F.col("start") + _PAGES_PER_CHUNK - 1))
    return chunks.select("pull_id", F.explode(pages.cast("array<int>")).alias("page"))


def fetch_responses(
    pulls: DataFrame,
    client: FeedClient | None = None,
    max_connections: int | None = None,
) -> DataFrame:
    """Run every pull (``pull_id``, ``url``, ``health_url``) and return the response log.

    Requests are sent in waves: health checks, first pages, then the remaining pages reported by
    ``total_pages``. Without a total, each wave doubles the number of pages requested so far.
    ``max_connections`` limits concurrent requests and defaults to one per core.
    """
    client = client or FeedClient()
    max_connections = (
        max_connections or pulls.sparkSession.sparkContext.defaultParallelism
    )
    health_checks = pulls.select(
        "pull_id",
        F.lit(rules.HEALTH_CHECK_PAGE).alias("page"),
        F.col("health_url").alias("url"),
    )
    waves = [_fetch(health_checks, client, max_connections)]
    pages = (
        waves[0]
        .where(F.col("http_status") == OK)
        .select("pull_id", F.lit(1).alias("page"))
    )
    while not pages.isEmpty():
        requests = pages.join(pulls.select("pull_id", "url"), "pull_id")
        waves.append(_fetch(requests, client, max_connections))
        pages = materialize(_get_next_pages(waves[-1]))

    # Response IDs are only unique within a wave; interleave them to make them globally unique.
    renumbered = (
        wave.withColumn("response_id", F.col("response_id") * len(waves) + index)
        for index, wave in enumerate(waves)
    )
    return reduce(DataFrame.unionByName, renumbered)


def fetch_records(
    pulls: DataFrame,
    snapshots: DataFrame,
    client: FeedClient | None = None,
    max_connections: int | None = None,
) -> DataFrame:
    """Fetch records from live feeds, falling back to a pull's snapshot if any part of it fails."""
    client = client or FeedClient()
    return collect_feed_records(
        fetch_responses(pulls, client, max_connections), snapshots, client.max_attempts
    )
