"""Prefix filtering signatures: join keys that match all similar text pairs and few others.

Each term is assigned a fraction of its text's weight, and terms are sorted from rare to common.
Two texts can only be similar if enough weight remains from their first shared term onwards, so
joining on the rarest terms produces no false negatives (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). Candidate pairs are then
verified with a full comparison.

In a large corpus even names are frequent. A frequent first term is therefore combined with the
second shared term into a composite key, which keeps the number of texts per key small.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize

# A term is frequent if it occurs in more than this many events.
FREQUENT_ABOVE = 100
# Texts with more distinct terms than this have too many term pairs, so they use single-term keys.
LONG_ABOVE = 64

# Tolerance applied to bounds so that rounding errors cannot drop a pair.
EPSILON = 1e-9

_PositionFn = Callable[[Column], Column]


def sort_terms_by_frequency(
    occurrences: DataFrame, *fields: str, **measures: Column
) -> DataFrame:
    """Return one row per text with its sorted ``terms``, their ``size`` and the ``rare`` count.

    Each of ``fields`` becomes an array in the same order. ``measures`` are additional aggregates.
    """
    return (
        occurrences.groupBy("text_id", "block_hash")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "term", *fields))).alias(
                "words"
            ),
            F.count("*").cast("int").alias("size"),
            F.count_if(F.col("frequency") <= FREQUENT_ABOVE).alias("rare"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .withColumns(
            {f"{field}s": F.col("words")[field] for field in ("term", *fields)}
        )
        .drop("words")
    )


def build_signatures(
    texts: DataFrame,
    share: _PositionFn,
    rest: _PositionFn,
    least: float,
    uncrowded: _PositionFn = lambda _: F.lit(False),
) -> DataFrame:
    """Build each text's probe keys (``seeks``) and index keys (``offers``).

    ``share`` returns the weight of the term at a position, and ``rest`` an upper bound on the weight
    from that position onwards. ``reach`` is an upper bound on the weight shared with any text
    matched on the key. Keys whose ``reach`` is below ``least`` are dropped.

    Where ``uncrowded`` is true, a frequent term is not paired with a second one. All matching texts
    can still find the text on that key, but it only finds those that also use the term alone.
    """
    first_pos = F.col("first")
    second_pos = F.col("second")
    size = F.col("size")
    # Sentinel second positions for single-term keys, indicating which texts the key probes for.
    any_text = F.lit(-1)
    long_text = F.lit(-2)
    short_text = F.lit(-3)
    is_long = size > LONG_ABOVE
    second_positions = (
        F.when(first_pos < F.col("rare"), F.array(any_text))
        .when(uncrowded(first_pos), F.array(long_text))
        .when(is_long, F.array(long_text, short_text))
        # The position after the last term represents having no second shared term.
        .otherwise(F.array_prepend(F.sequence(first_pos + 1, size), long_text))
    )
    probe_suffix = F.when(second_pos >= 0, F.get("terms", second_pos)).otherwise(
        second_pos
    )
    uses_term_pairs = ~is_long & ~uncrowded(first_pos)
    index_suffix = F.when(
        (second_pos == long_text) & uses_term_pairs, short_text
    ).otherwise(probe_suffix)
    key_prefix = (F.col("block_hash"), F.get("terms", first_pos))
    upper_bound = F.when(
        second_pos >= 0, share(first_pos) + rest(second_pos)
    ).otherwise(rest(first_pos))
    return (
        texts.withColumn("first", F.explode(F.sequence(F.lit(0), size - 1)))
        .filter(rest(first_pos) >= least - EPSILON)
        .withColumn("second", F.explode(second_positions))
        .withColumn("reach", upper_bound + EPSILON)
        .filter(F.col("reach") >= least)
        .withColumns(
            {
                "seeks": F.xxhash64(*key_prefix, probe_suffix),
                "offers": F.when(
                    second_pos != short_text, F.xxhash64(*key_prefix, index_suffix)
                ),
            }
        )
    )


def split_probe_and_index(
    signatures: DataFrame, index_threshold: float, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and index sides by ``key``. Other index columns get a ``partner_`` prefix.

    Every similar pair has a text with ``reach >= index_threshold``, so only those are indexed.
    """
    columns = ("text_id", "reach", *extra_cols)
    probe_df = signatures.select(F.col("seeks").alias("key"), *columns)
    index_df = signatures.filter(
        F.isnotnull("offers") & (F.col("reach") >= index_threshold)
    ).select(
        F.col("offers").alias("key"),
        *(F.col(name).alias(f"partner_{name}") for name in columns),
    )
    return probe_df, index_df


def candidates(seeking: DataFrame, offering: DataFrame, plausible: Column) -> DataFrame:
    """Return distinct pairs that share a key and satisfy ``plausible``; ``left_id`` is the lower id."""
    id_cols = ("text_id", "partner_text_id")
    return materialize(
        join_skewed(seeking, offering, ["key"], spread_by="text_id")
        .filter((F.col("text_id") != F.col("partner_text_id")) & plausible)
        .select(
            F.least(*id_cols).alias("left_id"), F.greatest(*id_cols).alias("right_id")
        )
        .distinct()
    )
