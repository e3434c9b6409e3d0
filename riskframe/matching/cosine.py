"""Cosine similarity between texts represented as weighted term vectors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arrays import array_sum, suffix_sums
from riskframe.functions.reuse import let, pushdown_barrier
from riskframe.matching import signatures
from riskframe.matching.word_counts import CROWD, FEW, OWN
from riskframe.operators.pairs import join_pair_details
from riskframe.operators.skew import top_n_per_group, join_skewed
from riskframe.storage.scratch import materialize

# Floating-point error can lower a cosine that is exactly at the threshold by this much.
_FLOAT_TOLERANCE = 1e-12
# Maximum number of suffix sums per text. Longer texts store one every few terms, which
# overestimates the remaining weight in between. That adds candidates but never drops a match.
_MAX_STEPS = 64
# Number of top-ranked candidates per key in the first pass of the nearest neighbor search.
INITIAL_CANDIDATES = 16
# A term is heavy relative to a hot term if it has at least this fraction of its squared weight.
_HEAVY_TERM_THRESHOLD = 0.02

# Maps a term's frequency to its weight.
WeightFunction = Callable[[Column], Column]


def _squared_norm(weights: Column | str) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)


def build_vectors(term_counts: DataFrame, weight_fn: WeightFunction) -> DataFrame:
    """Build each text's ``terms``, ``weights`` and squared norm from its term counts.

    Terms unique to one text in a block contribute to its norm but not to any dot product, so they
    are omitted from the arrays. Texts with only such terms cannot match and are dropped.
    """
    weights = F.zip_with(
        "counts", "frequencies", lambda count, freq: count * weight_fn(freq)
    )
    entries = F.arrays_zip("terms", "weights", "frequencies", "spreads")
    rare_frequencies = F.filter(
        "listed.frequencies", lambda freq: freq <= signatures.FREQUENT_ABOVE
    )
    return materialize(
        term_counts.withColumn("weights", pushdown_barrier(weights))
        .withColumn(
            "listed",
            pushdown_barrier(F.filter(entries, lambda entry: entry.spreads != OWN)),
        )
        .select(
            "text_id",
            "block_hash",
            "period",
            *(
                F.col("listed")[name].alias(name)
                for name in ("terms", "weights", "spreads")
            ),
            F.size("listed").alias("size"),
            F.size(rare_frequencies).alias("rare"),
            _squared_norm("weights").alias("square"),
        )
        .filter("size > 0")
    )


def _count_before_hot_term() -> Column:
    """Count the terms that precede a text's first hot term."""
    return (
        F.array_position(F.array_append("spreads", F.lit(CROWD).cast("byte")), CROWD)
        - 1
    )


def filter_hot_term_candidates(
    texts: DataFrame, threshold: float, weight_fn: WeightFunction | None = None
) -> DataFrame:
    """Keep texts that can reach ``threshold`` when the first shared term is a hot term.

    ``texts`` holds vectors, or term counts if ``weight_fn`` is set. See :func:`filter_similar_pairs`.
    """

    def can_reach_threshold(weights: Column) -> Column:
        suffix = F.slice(
            weights, _count_before_hot_term().cast("int") + 1, F.size(weights)
        )
        squared_norm = F.col("square") if weight_fn is None else _squared_norm(weights)
        return _squared_norm(suffix) >= squared_norm * (
            threshold**2 - signatures.EPSILON
        )

    weights = (
        F.col("weights") if weight_fn is None else F.transform("frequencies", weight_fn)
    )
    return texts.filter(
        (F.array_max("spreads") == CROWD) & let(weights, can_reach_threshold)
    )


def _build_signatures(
    vectors: DataFrame, threshold: float, use_single_key: Callable[[Column], Column]
) -> DataFrame:
    step = F.col("step")
    starts = F.sequence(F.lit(1), "size", step)
    step_sums = F.transform(
        starts, lambda start: array_sum(F.slice("squares", start, step))
    )
    return signatures.build_signatures(
        vectors.withColumn("step", F.ceil(F.col("size") / _MAX_STEPS).cast("int"))
        .withColumn("squares", F.transform("weights", lambda value: value * value))
        .withColumn(
            "rests",
            suffix_sums(F.when(step > 1, step_sums).otherwise(F.col("squares"))),
        ),
        share=lambda pos: F.get("squares", pos) / F.col("square"),
        rest=lambda pos: F.get("rests", (pos / step).cast("int")) / F.col("square"),
        least=threshold**2,
        uncrowded=use_single_key,
    )


def build_join_keys(
    vectors: DataFrame, threshold: float, by_period: bool = False
) -> DataFrame:
    """Build vector signatures. The product of two ``reach`` values bounds the squared cosine.

    Keys depend on how many texts could join on a term, regardless of its frequency elsewhere. A
    term yields no key if none could, and a single key if only a few could. When terms are counted
    ``by_period``, those that follow a hot term keep their more selective keys.
    """

    def use_single_key(pos: Column) -> Column:
        return (
            pos < F.col("before_crowd") if by_period else F.get("spreads", pos) != CROWD
        )

    keys = _build_signatures(
        vectors.withColumn("before_crowd", _count_before_hot_term()),
        threshold,
        use_single_key,
    )
    return keys.filter(F.get("spreads", "first") >= FEW)


def build_hot_term_keys(vectors: DataFrame, threshold: float) -> DataFrame:
    """Build one join key per hot term. The vectors must not contain repeated terms.

    ``marks`` is a bitmask of the heavy terms that follow the hot term. Texts with disjoint bitmasks
    share none of these terms, so the tighter ``light_reach`` bound applies instead of ``reach``.
    """
    keys = _build_signatures(
        filter_hot_term_candidates(vectors, threshold), threshold, lambda _: F.lit(True)
    )
    first_pos = F.col("first")
    hot_squared_weight = F.get("squares", "first")

    def build_summary(bitmask: Column, light_bound: Column) -> Column:
        return F.struct(
            bitmask.cast("long").alias("marks"), light_bound.alias("light_reach")
        )

    def accumulate_term(acc: Column, entry: Column) -> Column:
        bit_index = F.pmod(entry.terms, F.lit(64)).cast("int")
        bitmask = acc.marks.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
        return (
            F.when(entry.spreads < FEW, acc)
            .when(
                entry.squares >= hot_squared_weight * _HEAVY_TERM_THRESHOLD,
                build_summary(bitmask, acc.light_reach),
            )
            .otherwise(
                build_summary(
                    acc.marks, acc.light_reach + entry.squares / F.col("square")
                )
            )
        )

    suffix = F.slice(
        F.arrays_zip("terms", "squares", "spreads"), first_pos + 2, F.col("size")
    )
    short_text_summary = F.aggregate(
        suffix,
        build_summary(F.lit(0), hot_squared_weight / F.col("square")),
        accumulate_term,
    )
    is_short = F.col("size") <= signatures.LONG_ABOVE
    summary = F.when(is_short, short_text_summary).otherwise(
        build_summary(F.lit(-1), F.col("reach"))
    )
    return materialize(
        keys.filter(F.get("spreads", first_pos) == CROWD)
        .select(
            "text_id", "period", "reach", "seeks", "offers", F.inline(F.array(summary))
        )
        .withColumn("light_reach", F.col("light_reach") + signatures.EPSILON)
    )


def hot_term_upper_bound() -> Column:
    """Return an upper bound on the squared cosine of two texts whose first shared term is hot."""
    masks_overlap = F.col("marks").bitwiseAND(F.col("partner_marks")) != 0
    light_bound = F.col("light_reach") * F.col("partner_light_reach")
    return F.when(masks_overlap, F.col("reach") * F.col("partner_reach")).otherwise(
        light_bound
    )


def _dot_product() -> Column:
    """Compute a sparse dot product by sorting both vectors together so shared terms are adjacent."""

    def sum_products(entries: Column) -> Column:
        def multiply_adjacent(entry: Column, pos: Column) -> Column:
            next_entry = F.get(entries, pos + 1)
            is_shared = entry.term == next_entry.term
            return F.when(is_shared, entry.weight * next_entry.weight).otherwise(0)

        return array_sum(F.transform(entries, multiply_adjacent))

    sides = (
        F.arrays_zip(f"{side}_terms", f"{side}_weights") for side in ("left", "right")
    )
    sides = (side.cast("array<struct<term long, weight double>>") for side in sides)
    return let(F.sort_array(F.concat(*sides)), sum_products)


def filter_similar_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    threshold: float,
    weight_fn: WeightFunction | None = None,
) -> DataFrame:
    """Return the pairs whose cosine ``similarity`` is at least ``threshold``, with their ``block``.

    ``texts`` holds vectors. If ``weight_fn`` is set, it holds term counts without repeated terms,
    and each pair keeps both sides' ``terms`` and ``frequencies`` to avoid a downstream join.
    """
    detail_cols = ["weights", "square"] if weight_fn is None else ["frequencies"]
    pair_details = join_pair_details(
        pairs, texts.select("text_id", "block_hash", "terms", *detail_cols)
    )
    extra_cols = []
    if weight_fn is not None:
        for side in ("left", "right"):
            weights = F.transform(f"{side}_frequencies", weight_fn)
            pair_details = pair_details.withColumn(
                f"{side}_weights", pushdown_barrier(weights)
            )
            pair_details = pair_details.withColumn(
                f"{side}_square", _squared_norm(f"{side}_weights")
            )
            extra_cols += [f"{side}_terms", f"{side}_frequencies"]
    cosine = _dot_product() / F.sqrt(F.col("left_square") * F.col("right_square"))
    # As a filter, this would be pushed into the second join's keys and shuffle the texts again.
    is_same_block = F.col("left_block_hash") == F.col("right_block_hash")
    return (
        pair_details.withColumn(
            "similarity",
            pushdown_barrier(F.when(is_same_block, F.least(cosine, F.lit(1.0)))),
        )
        .filter(F.col("similarity") >= threshold - _FLOAT_TOLERANCE)
        .select(
            F.col("left_block_hash").alias("block"),
            "left_id",
            "right_id",
            "similarity",
            *extra_cols,
        )
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    directed_pairs = F.array(
        F.struct(
            F.col("left_id").alias("text_id"), F.col("right_id").alias("other_id")
        ),
        F.struct(
            F.col("right_id").alias("text_id"), F.col("left_id").alias("other_id")
        ),
    )
    nearest_id = F.min_by("other_id", F.struct(-F.col("similarity"), "other_id"))
    return (
        pairs.select("similarity", F.inline(directed_pairs))
        .groupBy("text_id")
        .agg(F.max("similarity").alias("similarity"), nearest_id.alias("other_id"))
    )


def _search_nearest(vectors: DataFrame, threshold: float) -> DataFrame:
    """Score each key's top candidates by ``reach``, then any that could beat the best match."""
    probe_df, index_df = signatures.split_probe_and_index(
        build_join_keys(vectors, threshold), threshold**2
    )
    rank_order = [F.desc("partner_reach"), "partner_text_id"]
    top_candidates = materialize(
        top_n_per_group(index_df, ["key"], rank_order, INITIAL_CANDIDATES + 1, "place")
    )
    bound = F.col("reach")
    partner_bound = F.col("partner_reach")
    is_candidate = bound * partner_bound >= threshold**2

    initial_pairs = signatures.candidates(
        probe_df,
        top_candidates.filter(F.col("place") <= INITIAL_CANDIDATES),
        is_candidate,
    )
    initial_matches = materialize(
        filter_similar_pairs(initial_pairs, vectors, threshold)
    )
    best_unscored = top_candidates.filter(F.col("place") > INITIAL_CANDIDATES).select(
        "key", "partner_reach"
    )
    if best_unscored.isEmpty():
        return _select_best_matches(initial_matches)

    # Only hot keys still have unscored candidates.
    vectors = materialize(filter_hot_term_candidates(vectors, threshold))
    probe_df, index_df = signatures.split_probe_and_index(
        build_join_keys(vectors, threshold), threshold**2
    )
    max_similarity = F.sqrt(
        (bound - signatures.EPSILON) * (partner_bound - signatures.EPSILON)
    )
    can_improve = is_candidate & (
        max_similarity > F.coalesce("similarity", F.lit(0.0)) + _FLOAT_TOLERANCE
    )
    unresolved_probes = (
        join_skewed(probe_df, best_unscored, ["key"], spread_by="text_id")
        .join(_select_best_matches(initial_matches), "text_id", "left")
        .filter(can_improve)
        .drop("partner_reach")
    )
    extra_matches = filter_similar_pairs(
        signatures.candidates(unresolved_probes, index_df, can_improve),
        vectors,
        threshold,
    )
    return _select_best_matches(initial_matches.union(extra_matches))


def find_nearest_neighbors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find the nearest ``other_id`` per ``text_id``, with a ``similarity`` of at least ``threshold``.

    Texts that differ only in terms unique to them, such as notices with a serial number, have the
    same dot product with every other text. Among such duplicates, the one with the smallest norm is
    the nearest to any text, so only it is searched and the other results are derived from it.

    Terms must have been counted with :data:`INITIAL_CANDIDATES` as the hot term threshold.
    """
    dedupe_keys = ["block_hash", "twin_hash", "twin_check"]
    vectors = vectors.withColumns(
        {
            "twin_hash": F.xxhash64("terms", "weights"),
            "twin_check": F.hash("terms", "weights"),
        }
    )
    smallest_vectors = materialize(
        top_n_per_group(vectors, dedupe_keys, ["square", "text_id"], 2, "place")
    )
    nearest = _search_nearest(
        smallest_vectors.filter("place = 1").drop("place"), threshold
    )

    # ``pull`` is the scalar projection of a text onto a neighbor: their cosine times the text's norm.
    def build_neighbor(projection: Column, id_column: str) -> Column:
        return F.struct(projection.alias("pull"), F.col(id_column).alias("other_id"))

    norm = F.sqrt("square")
    shared_squared_norm = F.col("in_common")
    projections = F.array(
        build_neighbor(shared_squared_norm / norm, "text_id"),
        build_neighbor(F.col("similarity") * norm, "other_id"),
    )
    neighbors = (
        smallest_vectors.select(
            "text_id",
            "square",
            *dedupe_keys,
            _squared_norm("weights").alias("in_common"),
        )
        .join(nearest, "text_id", "left")
        .groupBy(*dedupe_keys)
        .agg(F.flatten(F.collect_list(projections)).alias("partners"))
    )
    best_match = F.array_max(
        F.filter("partners", lambda neighbor: neighbor.other_id != F.col("text_id"))
    )
    texts = vectors.select("text_id", "square", *dedupe_keys)
    return (
        join_skewed(texts, neighbors, dedupe_keys, spread_by="text_id")
        .select(
            "text_id", F.least(best_match.pull / norm, F.lit(1.0)), best_match.other_id
        )
        .toDF("text_id", "similarity", "other_id")
        .filter(
            F.isnotnull("other_id")
            & (F.col("similarity") >= threshold - _FLOAT_TOLERANCE)
        )
    )
