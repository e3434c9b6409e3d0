"""Deduplication of event descriptions, so that each distinct text is compared only once."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.reuse import pushdown_barrier
from riskframe.functions.text import has_words, words
from riskframe.matching.components import with_component
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize

# Two independent hashes of a text, 96 bits in total, serve as its join key.
_TEXT_KEY = ("text_hash", "text_check")


def company_and_category() -> Column:
    """Return the standard blocking key: reports of one event share a company and category."""
    return F.concat_ws("|", "category", F.lower("company_name"))


class Corpus:
    """The distinct texts of stored events. Texts are only compared within the same ``block``.

    Events in a block have the same text if they have the same words in any order (with
    ``count_repeats``, also the same word counts) and match on the ``differ_by`` columns. Events
    without words have no text.

    ``texts`` has each text's ``block``, its sorted word hashes as ``terms``, the number of
    ``copies``, and their minimum and maximum ``stored_id`` as ``text_id`` and ``last_id``.
    ``measures`` are additional aggregates over the copies.
    """

    def __init__(
        self,
        events: DataFrame,
        block: Column,
        count_repeats: bool = False,
        differ_by: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
    ):
        terms = F.transform(words("description"), lambda word: F.xxhash64(word))
        terms = F.sort_array(terms if count_repeats else F.array_distinct(terms))
        dedup_columns = ("block", "terms", *differ_by)
        self._count_repeats = count_repeats
        self._columns = events.columns
        self._events = events.withColumns({"block": block, "terms": terms}).withColumns(
            {
                "text_hash": F.xxhash64(*dedup_columns),
                "text_check": F.hash(*dedup_columns),
            }
        )
        self.texts = materialize(
            self._events.filter(has_words("description"))
            .groupBy(*_TEXT_KEY, *dedup_columns)
            .agg(
                F.min("stored_id").alias("text_id"),
                F.max("stored_id").alias("last_id"),
                F.count("*").alias("copies"),
                *(measure.alias(name) for name, measure in (measures or {}).items()),
            )
        )

    @cached_property
    def copied(self) -> DataFrame:
        """The ids and counts of the texts shared by more than one event."""
        counts = self.texts.select(*_TEXT_KEY, "text_id", "last_id", "copies")
        return materialize(counts.filter("copies > 1"))

    def largest_block_share(self) -> float:
        """Return the fraction of all texts that are in the largest block."""
        block_sizes = self.texts.groupBy("block").count()
        return block_sizes.agg(F.max("count") / F.sum("count")).first()[0] or 1.0

    def members(self) -> DataFrame:
        """Return the events with ``text_id`` and ``copies``. Events without words are singletons."""
        joined_df = join_skewed(
            self._events, self.copied, _TEXT_KEY, "left", spread_by="stored_id"
        )
        return joined_df.select(
            *self._columns,
            F.coalesce("text_id", "stored_id").alias("text_id"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )

    def chained_by(self, pairs: DataFrame) -> DataFrame:
        """Return the events with their connected ``component`` in the graph of text ``pairs``."""
        components_df = with_component(
            self.members(), "text_id", pairs, spread_by="stored_id"
        )
        return components_df.select(*self._columns, "component")

    def occurrences(self, counted_from: int = 2) -> DataFrame:
        """Return each text's terms with their ``count`` in it and ``frequency`` across all events.

        Frequencies below ``counted_from`` are reported as 1, which keeps the lookup table small.
        """
        text_terms = self._counted_terms().select(
            "text_id",
            "copies",
            F.xxhash64("block").alias("block_hash"),
            "term",
            "count",
        )
        frequencies = (
            text_terms.groupBy("term")
            .agg(F.sum("copies").alias("frequency"))
            .filter(F.col("frequency") >= counted_from)
        )
        joined_df = join_skewed(
            text_terms, frequencies, ["term"], "left", spread_by="text_id"
        )
        return joined_df.fillna(1, ["frequency"])

    def _counted_terms(self) -> DataFrame:
        if not self._count_repeats:
            return self.texts.withColumns(
                {"term": F.explode("terms"), "count": F.lit(1)}
            )
        # Terms are sorted, so a term's count is the distance to the start of the next distinct term.
        starts = F.filter(
            F.sequence(F.lit(0), F.size("terms") - 1),
            lambda index: ~F.get("terms", index).eqNullSafe(F.get("terms", index - 1)),
        )
        next_start = F.coalesce(F.get("starts", F.col("number") + 1), F.size("terms"))
        return (
            self.texts.withColumn("starts", pushdown_barrier(starts))
            .select("*", F.posexplode("starts").alias("number", "start"))
            .withColumns(
                {"term": F.get("terms", "start"), "count": next_start - F.col("start")}
            )
        )
