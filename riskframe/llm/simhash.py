"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.bk_trees import find_near_duplicate_links
from riskframe.llm.documents import document_key, unique_column_name, text_or_empty
from riskframe.llm.udfs import make_text_udf
from riskframe.matching.components import with_component
from riskframe.operators.skew import top_n_per_group, join_skewed
from riskframe.storage.scratch import frees_scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def _simhash_text(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(_simhash_text(text, shingle_words) for text in texts.to_pylist())
    return pa.array(np.frombuffer(packed, np.int64))


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long whose bits are those set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each sequence of ``shingle_words``
    words is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. Null
    texts and texts without words hash to zero.
    """
    simhash_udf = make_text_udf(
        partial(_simhash_batch, shingle_words=shingle_words), "long"
    )
    return simhash_udf(text_or_empty(text).cast("binary"))


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``fingerprint``, ``component``) rows and each component's ``first`` key."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("key"), fingerprint))
    edges = find_near_duplicate_links(fingerprints, max_distance).withColumn(
        "block", F.lit(0)
    )
    members = materialize(
        with_component(fingerprints, "fingerprint", edges, spread_by="key")
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    return members, members.groupBy("component").agg(min_key.alias("first"))


@frees_scratch
def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Exact duplicates are searched
    only once, so a large group costs no more than a small one. Null texts and texts without words
    are duplicates of each other. Each input row yields one output row. ``component_id`` is null
    only if every id in the component is null. Other columns are ignored.
    """
    members, representatives = _cluster_near_duplicates(
        docs, shingle_words, max_distance
    )
    return join_skewed(members, representatives, ["component"], spread_by="key").select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_groups` group, unchanged.

    Ties are broken by the lowest hash, and only one row is kept even among exact duplicates.
    """
    _, representatives = _cluster_near_duplicates(docs, shingle_words, max_distance)
    key_col, hash_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "draw", "rank")
    )
    metadata = F.struct(
        *(F.col(f"`{name}`") for name in docs.columns if name != "text")
    )
    keyed = docs.withColumns(
        {key_col: document_key(), hash_col: F.xxhash64(metadata.cast("string"))}
    )
    deduped = top_n_per_group(keyed, [key_col], [hash_col], 1, rank_col)
    return deduped.join(
        representatives.select(F.col("first").alias(key_col)), key_col
    ).drop(key_col, hash_col, rank_col)
