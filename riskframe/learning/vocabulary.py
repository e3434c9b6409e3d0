"""Find frequent words in descriptions, filtering out rare tokens such as names and numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import words

_MIN_SHARE = 0.0005
# Incidents are reported several times, so in a small dataset even names can exceed _MIN_SHARE.
_MIN_EVENTS = 6


def explode_distinct_words(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``stored_id`` and distinct ``word`` in its description."""
    word = F.explode(F.array_distinct(words("description"))).alias("word")
    return events.select("stored_id", *columns, word)


def find_frequent_words(events: DataFrame) -> DataFrame:
    """Return each ``word`` that appears in at least six descriptions and at least 0.05% of them."""
    min_events = max(_MIN_EVENTS, int(events.count() * _MIN_SHARE))
    counts = explode_distinct_words(events).groupBy("word").count()
    return counts.filter(F.col("count") >= min_events).select("word")
