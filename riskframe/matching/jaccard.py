"""Jaccard similarity self-join over the term sets of texts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.reuse import pushdown_barrier
from riskframe.matching import signatures
from riskframe.matching.corpus import Corpus
from riskframe.matching.crowds import HotKeyGroups
from riskframe.operators.pairs import join_pair_details
from riskframe.storage.scratch import materialize

# A join key is hot if it has more than this many indexed texts.
CROWDED_ABOVE = 200


class JaccardJoin:
    """Finds pairs of texts whose Jaccard similarity is at least ``threshold``.

    Results have the columns ``block``, ``left_id``, ``right_id`` and ``similarity``.
    """

    def __init__(self, corpus: Corpus, threshold: float):
        self._corpus = corpus
        self._threshold = threshold
        occurrences = corpus.occurrences(counted_from=signatures.FREQUENT_ABOVE // 10)
        # Texts are only compared within a block, so use each term's estimated frequency there.
        block_frequency = (F.col("frequency") * corpus.largest_block_share()).cast(
            "float"
        )
        occurrences = occurrences.withColumn("frequency", block_frequency)
        bitmask = F.bit_xor(F.expr("shiftleft(1L, int(pmod(term, 64)))"))
        texts = materialize(
            signatures.sort_terms_by_frequency(occurrences, bits=bitmask)
        )

        size = F.col("size")
        keys = signatures.build_signatures(
            texts,
            share=lambda _: 1 / size,
            rest=lambda pos: (size - pos) / size,
            least=threshold,
        )
        # Index the smaller text of each pair, which must share at least this fraction of its terms.
        index_threshold = 2 * threshold / (1 + threshold)
        self._seeking, index_df = signatures.split_probe_and_index(
            keys, index_threshold, "size", "bits"
        )
        self._offering = materialize(index_df)

    def pairs(self) -> DataFrame:
        """Return all similar pairs."""
        return self._similar(self._seeking, self._offering)

    def links(self) -> DataFrame:
        """Return a subset of the similar pairs that yields the same connected components."""
        hot_keys = HotKeyGroups(self._seeking, self._offering, CROWDED_ABOVE)
        if not hot_keys.exist():
            return self.pairs()
        edges = materialize(self._similar(self._seeking, hot_keys.first_offers()))
        return edges.union(self._similar(*hot_keys.still_to_meet(edges)))

    def _similar(self, probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        size = F.col("size")
        partner_size = F.col("partner_size")
        min_overlap = (
            self._threshold / (1 + self._threshold) * (size + partner_size)
            - signatures.EPSILON
        )
        max_overlap = F.least(
            F.col("reach") * size, F.col("partner_reach") * partner_size
        )
        # Each term flips one bit, so the Hamming distance is a lower bound on the differing terms.
        hamming_distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("partner_bits")))
        is_candidate = (
            (partner_size <= size)
            & (max_overlap >= min_overlap)
            & (hamming_distance <= size + partner_size - 2 * min_overlap)
        )
        pairs = join_pair_details(
            signatures.candidates(probe_df, index_df, is_candidate),
            self._corpus.texts.select("text_id", "block", "terms"),
        )

        overlap = F.col("shared").cast("long")
        union_size = F.size("left_terms") + F.size("right_terms") - overlap
        exact_threshold = Fraction(self._threshold).limit_denominator()
        return (
            pairs.filter("left_block = right_block")
            .withColumn(
                "shared",
                pushdown_barrier(
                    F.size(F.array_intersect("left_terms", "right_terms"))
                ),
            )
            .filter(
                overlap * exact_threshold.denominator
                >= union_size * exact_threshold.numerator
            )
            .withColumns(
                {"block": F.col("left_block"), "similarity": overlap / union_size}
            )
            .select("block", "left_id", "right_id", "similarity")
        )
