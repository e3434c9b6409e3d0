"""Semantic deduplication of reports that describe the same incident in different words."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.arrays import dot_product
from riskframe.learning.embeddings import Embedder, embed_terms, learn_synonym_vectors
from riskframe.matching import cosine, signatures
from riskframe.matching.corpus import Corpus
from riskframe.matching.crowds import HotKeyGroups
from riskframe.matching.word_counts import count_terms
from riskframe.operators.dedupe import select_best_with_count
from riskframe.operators.pairs import filter_paired_events, join_pair_details
from riskframe.schemas import EVENT_FIELDS
from riskframe.storage.scratch import frees_scratch, materialize

CROWDED_ABOVE = 30

# Pairs with at least this lexical similarity are treated as paraphrases when learning synonyms.
_SAME_INCIDENT_THRESHOLD = 0.3
# Added to the IDF document count, because a small store gives unreliable estimates of rarity.
_IDF_SMOOTHING = 1000
# Number of periods that share a join key, so that few texts have to probe two buckets.
_PERIODS_PER_BUCKET = 8

_SIDES = ("left", "right")


def _build_idf_weight(corpus: Corpus) -> cosine.WeightFunction:
    """Build a function that maps a term's document frequency to its smoothed IDF weight.

    Each company and period counts as one document, so repeated reports of an incident do not lower
    the weight of its terms.
    """
    num_documents = (
        corpus.texts.select("block", "period").distinct().count() + _IDF_SMOOTHING
    )
    return lambda frequency: 1 + F.ln(num_documents / frequency)


def _bucket_probe_side(probe_df: DataFrame, bucket_size: int) -> DataFrame:
    """Key probe rows by each time bucket that contains their own or an adjacent period."""
    first_bucket, last_bucket = (
        F.floor((F.col("period") + offset) / bucket_size) for offset in (-1, 1)
    )
    bucketed = probe_df.withColumn(
        "span", F.explode(F.sequence(first_bucket, last_bucket))
    )
    return bucketed.withColumn("key", F.xxhash64("key", "span")).drop("span")


def _bucket_index_side(index_df: DataFrame, bucket_size: int) -> DataFrame:
    """Key index rows by their ``words_key`` and their time bucket of ``bucket_size`` periods."""
    bucket = F.floor(F.col("partner_period") / bucket_size)
    return index_df.withColumn("key", F.xxhash64("words_key", bucket))


def _build_join_sides(
    keys: DataFrame, threshold: float, *extra_cols: str
) -> tuple[DataFrame, HotKeyGroups]:
    """Return the probe side and the per-period hot key groups of the index side."""
    probe_df, index_df = signatures.split_probe_and_index(
        keys, threshold**2, "period", *extra_cols
    )
    index_df = _bucket_index_side(index_df.withColumnRenamed("key", "words_key"), 1)
    return probe_df, HotKeyGroups(
        _bucket_probe_side(probe_df, 1), index_df, CROWDED_ABOVE
    )


@frees_scratch
def label_incidents(
    events: DataFrame,
    embed: Embedder | None = None,
    min_meaning: float = 0.4,
    min_particulars: float = 0.2,
    max_gap: timedelta = timedelta(days=7),
) -> DataFrame:
    """Label stored events with a ``component`` shared by all reports of the same incident.

    Two reports about a company, in any category, match if three conditions hold. They were
    published at most ``max_gap`` apart, which applies even to identical texts. Their lexical
    similarity is at least ``min_particulars``: this is the cosine with cubed IDF weights, which is
    dominated by places, people and figures. And their semantic similarity, the cosine of their
    embeddings, is at least ``min_meaning``. Both measures use all terms.

    Semantic similarity alone would merge two strikes at different depots. Lexical matching also
    provides the join keys, so only texts with a candidate match are embedded, which matters if
    ``embed`` is a large model. By default, embeddings are learned from the events.
    """
    published_seconds = F.unix_seconds("published_at")
    max_gap_seconds = max_gap // timedelta(seconds=1)
    corpus = Corpus(
        events.withColumn("period", F.floor(published_seconds / (max_gap_seconds + 1))),
        F.lower("company_name"),
        differ_by=["period"],
        measures={"from": F.min(published_seconds), "until": F.max(published_seconds)},
    )
    idf = _build_idf_weight(corpus)

    def lexical_weight(frequency: Column) -> Column:
        return idf(frequency) ** 3

    def semantic_weight(frequency: Column) -> Column:
        # A term seen in only one company and period identifies the incident rather than describing it.
        return idf(frequency) * frequency / (frequency + 2)

    term_counts = materialize(count_terms(corpus.texts, CROWDED_ABOVE, by_period=True))
    vectors = cosine.build_vectors(term_counts, lexical_weight)
    keys = cosine.build_join_keys(vectors, min_particulars, by_period=True)
    keys = materialize(keys.select("text_id", "period", "reach", "seeks", "offers"))

    def find_lexical_matches(
        texts: DataFrame, upper_bound: Column, probe_df: DataFrame, index_df: DataFrame
    ) -> DataFrame:
        within_one_period = F.abs(F.col("period") - F.col("partner_period")) <= 1
        is_candidate = within_one_period & (upper_bound >= min_particulars**2)
        pairs = signatures.candidates(
            probe_df, index_df.drop("words_key"), is_candidate
        )
        time_ranges = join_pair_details(
            pairs, corpus.texts.select("text_id", "from", "until")
        )
        gap_seconds = F.expr(
            "greatest(left_from - right_until, right_from - left_until)"
        )
        pairs_within_gap = time_ranges.filter(gap_seconds <= max_gap_seconds).select(
            *pairs.columns
        )
        return materialize(
            cosine.filter_similar_pairs(
                pairs_within_gap, texts, min_particulars, lexical_weight
            )
        )

    probe_df, hot_keys = _build_join_sides(keys, min_particulars)
    pairs = find_lexical_matches(
        term_counts,
        F.col("reach") * F.col("partner_reach"),
        _bucket_probe_side(probe_df, _PERIODS_PER_BUCKET),
        _bucket_index_side(hot_keys.first_offers(), _PERIODS_PER_BUCKET),
    )
    if embed is None:
        synonym_vectors = learn_synonym_vectors(
            pairs.filter(F.col("similarity") >= _SAME_INCIDENT_THRESHOLD)
        )

    def filter_semantic_matches(pairs: DataFrame) -> DataFrame:
        edge_cols = ("block", "left_id", "right_id")
        if embed is None:
            weights = {
                f"{side}_weights": F.transform(f"{side}_frequencies", semantic_weight)
                for side in _SIDES
            }
            terms = pairs.withColumns(weights).select(
                *edge_cols, "left_terms", "right_terms", *weights
            )
            embedded_pairs = embed_terms(terms, synonym_vectors, _SIDES)
        else:
            vector = embed(F.col("description")).alias("vector")
            embeddings = filter_paired_events(events, pairs).select("stored_id", vector)
            embedded_pairs = join_pair_details(
                pairs.select(*edge_cols), materialize(embeddings)
            )
        matches = embedded_pairs.filter(
            dot_product("left_vector", "right_vector") >= min_meaning
        )
        return materialize(matches.select(*edge_cols))

    edges = filter_semantic_matches(pairs)
    if hot_keys.exist():
        # The first pass found every pair except those whose first shared term is a hot term.
        hot_term_texts = materialize(
            cosine.filter_hot_term_candidates(
                term_counts, min_particulars, lexical_weight
            )
        )
        keys = cosine.build_hot_term_keys(vectors, min_particulars)
        _, hot_keys = _build_join_sides(keys, min_particulars, "marks", "light_reach")
        remaining_sides = hot_keys.still_to_meet(edges, by_majority=True)
        pairs = find_lexical_matches(
            hot_term_texts, cosine.hot_term_upper_bound(), *remaining_sides
        )
        edges = edges.union(filter_semantic_matches(pairs))
    return corpus.chained_by(edges).drop("period")


def deduplicate_semantically(
    events: DataFrame, embed: Embedder | None = None
) -> DataFrame:
    """Return the best report for each incident, with the incident's total ``report_count``."""
    incidents = label_incidents(events, embed)
    best_reports = select_best_with_count(
        incidents, "component", ["stored_id", *EVENT_FIELDS], ["stored_id"]
    )
    return best_reports.drop("component")
