"""Hot key handling that connects similar texts without enumerating all near-duplicate pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.matching.components import connected_components
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize


class HotKeyGroups:
    """Join keys with more than ``hot_key_threshold`` indexed texts, each with one text as its hub.

    Texts with a hot key are first compared with its hub. Those in the hub's connected component are
    then compared only with texts outside it. This preserves the connected components.

    ``index_df`` is read several times, so it should come from a materialized table.
    """

    def __init__(
        self, probe_df: DataFrame, index_df: DataFrame, hot_key_threshold: int
    ):
        self._seeking = probe_df
        self._offering = index_df
        self._hubs = materialize(
            self._offering.groupBy("key")
            .agg(F.count("*").alias("texts"), F.min("partner_text_id").alias("hub"))
            .filter(F.col("texts") > hot_key_threshold)
        )

    def exist(self) -> bool:
        """Return whether there are any hot keys."""
        return not self._hubs.isEmpty()

    def first_offers(self) -> DataFrame:
        """Return the first-pass index: hub rows for hot keys, and all rows for other keys."""
        index_df = self._offering
        with_hubs = join_skewed(
            index_df, self._hubs, ["key"], "left", spread_by="partner_text_id"
        )
        return with_hubs.filter("hub IS NULL OR hub = partner_text_id").select(
            *index_df.columns
        )

    def still_to_meet(
        self, edges: DataFrame, by_majority: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the hot keys' probe and index rows left to compare, given the first-pass edges.

        Set ``by_majority`` if the edges were found using other join keys. Each key's largest
        component is then used instead of its hub's component.
        """
        components = materialize(connected_components(edges))
        if by_majority:
            index_nodes = self._offering.select(
                "key", F.col("partner_text_id").alias("node")
            )
            sizes = (
                index_nodes.join(components, "node").groupBy("key", "component").count()
            )
            largest = sizes.groupBy("key").agg(
                F.max_by("component", "count").alias("component")
            )
            hub_components = self._hubs.join(largest, "key", "left")
        else:
            hub_components = self._hubs.join(
                components, F.col("hub") == F.col("node"), "left"
            )
        hub_components = materialize(
            hub_components.select("key", F.col("component").alias("of_hub"))
        )

        def rekey_by_side(texts: DataFrame, id_column: str, side: Column) -> DataFrame:
            nodes = texts.withColumn("node", F.col(id_column))
            nodes = join_skewed(nodes, hub_components, ["key"], spread_by="node")
            nodes = join_skewed(nodes, components, ["node"], "left", spread_by="key")
            rekeyed = nodes.withColumn("side", side).withColumn(
                "key", F.xxhash64("key", "side")
            )
            return rekeyed.select(*texts.columns)

        # Split each key in two, indexing texts by whether they are in the hub's component.
        in_hub_component = (F.col("component") == F.col("of_hub")).eqNullSafe(True)
        side_to_probe = F.explode(
            F.when(in_hub_component, F.lit([False])).otherwise(F.lit([False, True]))
        )
        probe_df = rekey_by_side(self._seeking, "text_id", side_to_probe)
        return probe_df, rekey_by_side(
            self._offering, "partner_text_id", in_hub_component
        )
