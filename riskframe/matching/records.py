"""Record linkage by content or by sender-assigned event id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.matching.components import with_component
from riskframe.operators.dedupe import with_event_key
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize


def cluster_records(valid_records: DataFrame) -> DataFrame:
    """Cluster valid records transitively linked by event key, or by event id within a company.

    Graph nodes are events rather than records, and events that share an id link to the lowest event
    key. Duplicates therefore do not grow the graph, and a heavily reused id adds one edge per event.
    """
    sender_id_cols = ["company_key", "event_id"]
    records = materialize(
        with_event_key(valid_records).select("record_id", "event_key", *sender_id_cols)
    )

    records_with_id = records.filter(F.col("event_id") != "")
    shared_ids = (
        records_with_id.groupBy(*sender_id_cols)
        .agg(F.min("event_key").alias("left_id"), F.max("event_key").alias("last"))
        .filter("left_id != last")
        .drop("last")
    )
    edges = (
        join_skewed(records_with_id, shared_ids, sender_id_cols, spread_by="record_id")
        .withColumnsRenamed({"company_key": "block", "event_key": "right_id"})
        .select("block", "left_id", "right_id")
        .filter("left_id != right_id")
        .distinct()
    )

    clustered = with_component(records, "event_key", edges, spread_by="record_id")
    clusters = (
        clustered.groupBy("component")
        .agg(
            F.min("record_id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.count_distinct("event_key").alias("event_count"),
        )
        .filter("cluster_size > 1")
    )
    return join_skewed(
        clustered, clusters, ["component"], "left", spread_by="record_id"
    ).select(
        "record_id",
        F.coalesce("cluster_id", "record_id").alias("cluster_id"),
        *(
            F.coalesce(name, F.lit(1)).alias(name)
            for name in ("cluster_size", "event_count")
        ),
    )
