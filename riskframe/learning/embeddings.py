"""Text embeddings learned from event descriptions, with no pretrained model to download.

When an incident is paraphrased, the removed and added words tend to be synonyms. Spark counts
these substitutions across all paraphrase pairs. Each word's hash defines a random vector, which is
combined with the vectors of its substitutes, so synonyms end up close while other words stay
apart. The model is a table of the words that have synonyms, so no vocabulary has to fit in memory.
"""

from collections.abc import Callable, Sequence
from itertools import permutations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize

# Maps a text column to a column of unit-length ``array<float>`` vectors.
Embedder = Callable[[Column], Column]

DIMENSIONS = 128

# Word associations below this threshold are treated as noise.
_MIN_ASSOCIATION = 0.2
# A paraphrase that both removes and adds more words than this is too ambiguous to align.
_MAX_SWAPPED = 32
# Approximate number of words per embedding batch.
BATCH_WORDS = 250_000


def learn_synonym_vectors(paraphrases: DataFrame) -> DataFrame:
    """Learn synonyms from the ``left_terms`` and ``right_terms`` (word hashes) of paraphrase pairs.

    Returns each ``term`` that has synonyms, with the components of its unit vector in ``parts``:
    a term hash (``direction``) and its weight (``share``). A synonym is weighted by how often the
    two words replace each other, relative to their total substitution counts.
    """
    removed, added = (
        F.array_except(*cols) for cols in permutations(["left_terms", "right_terms"])
    )
    edits = materialize(paraphrases.select(removed.alias("gone"), added.alias("come")))
    edits = edits.union(edits.select("come", "gone"))
    counts = materialize(
        edits.select(F.explode("gone").alias("term")).groupBy("term").count()
    )
    pairs = (
        edits.filter(F.least(F.size("gone"), F.size("come")) <= _MAX_SWAPPED)
        .withColumn("term", F.explode("gone"))
        .select("term", F.explode("come").alias("direction"))
        .groupBy("term", "direction")
        .agg(F.count("*").alias("share"))
    )
    for key, other_key in permutations(["term", "direction"]):
        pairs = join_skewed(
            pairs, counts.withColumnRenamed("term", key), [key], spread_by=other_key
        )
        pairs = pairs.withColumn(
            "share", F.col("share") / F.sqrt(F.col("count") + 1)
        ).drop("count")

    def normalize(component: Column) -> Column:
        return component.withField(
            "share", component.share / F.sqrt(1 + F.col("square"))
        )

    self_component = F.struct(
        F.col("term").alias("direction"), F.lit(1.0).alias("share")
    )
    return materialize(
        pairs.filter(F.col("share") >= _MIN_ASSOCIATION)
        .groupBy("term")
        .agg(
            F.collect_list(F.struct("direction", "share")).alias("parts"),
            F.sum(F.col("share") ** 2).alias("square"),
        )
        .select(
            "term",
            F.transform(F.array_append("parts", self_component), normalize).alias(
                "parts"
            ),
        )
    )


def _sum_term_vectors(
    terms: pa.ListArray, weights: pa.ListArray, components: pa.Table
) -> pa.ListArray:
    """Return the L2-normalized weighted sum of term vectors for each text.

    ``components`` holds the ``signs`` and ``share`` of each component of each ``term``.
    """
    vocab, component_term_idx = np.unique(
        components["term"].to_numpy(), return_inverse=True
    )
    signs = pc.list_flatten(components["signs"]).to_numpy()
    share = components["share"].to_numpy()
    text_idx = pc.list_parent_indices(terms).to_numpy()
    weight = weights.flatten().to_numpy()
    term_idx = np.searchsorted(vocab, terms.flatten().to_numpy())
    sums = []
    for byte in signs.view(np.uint8).reshape(len(components), -1).T:
        for sign_bits in np.unpackbits(byte[np.newaxis], axis=0):
            term_values = np.bincount(component_term_idx, (sign_bits - 0.5) * share)
            sums.append(
                np.bincount(text_idx, term_values[term_idx] * weight, len(terms))
            )
    sums = np.array(sums).T
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    offsets = np.arange(len(terms) + 1) * DIMENSIONS
    return pa.ListArray.from_arrays(offsets, sums.astype(np.float32).ravel())


def embed_terms(
    terms: DataFrame, synonyms: DataFrame, sides: Sequence[str] = ()
) -> DataFrame:
    """Compute a unit ``vector`` per ``stored_id`` by summing its ``term`` vectors by ``weight``.

    With ``sides``, each row holds one full text per side. ``<side>_terms`` and ``<side>_weights``
    are replaced by ``<side>_vector``, and the remaining columns must uniquely identify the row.
    Texts embedded in the same row can be compared without shuffling their vectors.
    """
    prefixes = [f"{side}_" for side in sides] or [""]
    if not sides:
        weighted_terms = F.collect_list(F.struct("term", "weight")).alias("words")
        terms = terms.groupBy("stored_id").agg(weighted_terms)
        terms = terms.selectExpr(
            "stored_id", "words.term AS terms", "words.weight AS weights"
        )
    inputs = {
        f"{prefix}vector": (f"{prefix}terms", f"{prefix}weights") for prefix in prefixes
    }
    id_cols = [
        name
        for name in terms.columns
        if not any(name in cols for cols in inputs.values())
    ]

    all_terms = F.concat(*(f"{prefix}terms" for prefix in prefixes))
    n_terms = terms.agg(F.sum(F.size(all_terms))).first()[0] or 0
    n_batches = max(
        terms.sparkSession.sparkContext.defaultParallelism, ceil(n_terms / BATCH_WORDS)
    )
    batch_id = F.pmod(F.xxhash64(*id_cols), F.lit(n_batches))
    batched = terms.withColumn("batch", batch_id).repartition(n_batches, "batch")

    # Look up each distinct term's vector components once per batch.
    self_only = F.array(
        F.struct(F.col("term").alias("direction"), F.lit(1.0).alias("share"))
    )
    signs = F.array(
        [F.xxhash64("direction", F.lit(n)) for n in range(DIMENSIONS // 64)]
    )
    components = (
        batched.select(
            F.col("batch").alias("asked_by"), F.explode(all_terms).alias("term")
        )
        .distinct()
        .join(synonyms, "term", "left")
        .repartition(n_batches, "asked_by")
        .select("asked_by", "term", F.inline(F.coalesce("parts", self_only)))
        .select("asked_by", "term", "share", signs.alias("signs"))
    )

    def embed_batch(batch: pa.Table, batch_components: pa.Table) -> pa.Table:
        vectors = {
            vector_col: _sum_term_vectors(
                *(batch[name].combine_chunks() for name in cols), batch_components
            )
            for vector_col, cols in inputs.items()
        }
        return pa.table({name: batch[name] for name in id_cols} | vectors)

    fields = [StructField(name, terms.schema[name].dataType) for name in id_cols]
    fields += [StructField(vector_col, ArrayType(FloatType())) for vector_col in inputs]
    cogrouped = batched.groupBy("batch").cogroup(components.groupBy("asked_by"))
    return cogrouped.applyInArrow(embed_batch, StructType(fields))
