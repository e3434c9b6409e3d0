"""Distributed byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk that starts
inside a pre-token is misaligned at first, but agrees with the previous chunk from their first
shared boundary onward, so the two are stitched together there. The spans between stitch points are
then encoded, also in parallel. The token ids are identical to those from encoding the whole text
in a single pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.bpe_ranks import ID, Vocabulary
from riskframe.llm.documents import document_key, text_or_empty
from riskframe.llm.udfs import make_text_udf

CHUNK_CHARS = 2**15
OVERLAP_CHARS = 2**9

# Size of each task's pre-token cache, and bytes of text to pre-tokenize per batch of lookups.
_CACHED_PIECES = 300_000
_LOOKUP_BYTES = 2**20


def _pretoken_boundaries(texts: pa.Array, pattern: str) -> pa.Array:
    """Return each text's pre-token start offsets, followed by the final end offset."""
    pretokenize = regex.compile(pattern).findall
    offsets = [
        arrays.sizes_to_offsets(list(map(len, pretokenize(text))))
        for text in texts.to_pylist()
    ]
    return pa.array(offsets, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    pretokenize = regex.compile(vocabulary.pattern).findall
    cache: dict[str, bytes] = {}
    for batch in batches:
        for rows in arrays.slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _LOOKUP_BYTES
        ):
            sub_batch = batch[rows]
            pieces = [
                (
                    pretokenize(text)
                    if boundaries is None
                    else [text[start:end] for start, end in pairwise(boundaries)]
                )
                for text, boundaries in zip(
                    sub_batch["text"].to_pylist(), sub_batch["cuts"].to_pylist()
                )
            ]
            if len(cache) > _CACHED_PIECES:
                cache.clear()
            cache |= vocabulary.encode_pieces(set().union(*pieces).difference(cache))
            packed = [
                b"".join(map(cache.__getitem__, text_pieces)) for text_pieces in pieces
            ]
            offsets = arrays.sizes_to_offsets(list(map(len, packed))) // ID.itemsize
            ids = pa.ListArray.from_arrays(
                offsets.astype(ID), np.frombuffer(b"".join(packed), ID)
            )
            yield sub_batch.drop_columns(["text", "cuts"]).append_column("ids", ids)


def _encode_pieces(spans: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` and its pre-token boundaries (``cuts``, null if unknown) with ``ids``."""
    schema = (
        spans.drop("text", "cuts")
        .withColumn("ids", F.lit(None).cast("array<int>"))
        .schema
    )
    return spans.mapInArrow(partial(_encode_batches, vocabulary=vocabulary), schema)


def _collect_in_chunk_order(column: Column | str) -> Column:
    """Collect a column's values into an array ordered by chunk number."""
    return F.sort_array(
        F.collect_list(F.struct("number", F.col(column).alias("value")))
    )["value"]


def _split_into_chunks(texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split texts into numbered chunks shuffled across tasks, counting duplicates in ``copies``."""
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{1,{chunk_size + overlap}}})).{{1,{chunk_size}}}"), 1
    )
    return (
        texts.withColumn("key", document_key())
        .select("key", F.posexplode_outer(chunks).alias("number", "text"))
        .groupBy("key", "number", "text")
        .agg(F.count("*").alias("copies"))
    )


def _reconcile_chunk_boundaries(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Trim each chunk's ``cuts`` to the range between its stitch points with adjacent chunks.

    Truncation can distort a chunk's last two pre-tokens, so a stitch point is never placed after
    their start. If two chunks share no boundary because one pre-token spans the whole overlap, the
    rest of the text falls back to a single span with null ``cuts``.
    """
    doc_window = Window.partitionBy("key").orderBy("number")
    stable_boundaries = F.slice("cuts", 1, F.size("cuts") - 2)
    overlap_boundaries = F.transform(
        F.filter(stable_boundaries, lambda pos: pos >= chunk_size),
        lambda pos: pos - chunk_size,
    )
    stitch_point = F.array_min(F.array_intersect(overlap_boundaries, "next_cuts"))
    stitched = (
        chunks.withColumn("next_cuts", F.lead("cuts").over(doc_window))
        .withColumn(
            "end",
            F.when(F.isnull("next_cuts"), F.length("text")).otherwise(
                stitch_point + chunk_size
            ),
        )
        .withColumn("start", F.lag("end", 1, chunk_size).over(doc_window) - chunk_size)
        .withColumn(
            "torn", F.min(F.when(F.isnull("end"), F.col("number"))).over(doc_window)
        )
    )
    is_aligned = F.isnull("torn")
    skip_chars = F.when(F.col("number") == F.col("torn"), F.col("start")).otherwise(0)
    trimmed_text = F.col("text").substr(skip_chars + 1, chunk_size - skip_chars)
    trimmed_boundaries = F.filter(
        "cuts", lambda pos: pos.between(F.col("start"), F.col("end"))
    )
    return (
        stitched.withColumn(
            "text", F.when(is_aligned, F.col("text")).otherwise(trimmed_text)
        )
        .withColumn("cuts", F.when(is_aligned, trimmed_boundaries))
        .groupBy("key", "copies", F.coalesce("torn", "number").alias("span"))
        .agg(
            F.array_join(_collect_in_chunk_order("text"), "").alias("text"),
            F.first("cuts").alias("cuts"),
        )
        .withColumnRenamed("span", "number")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id`` and token ``ids`` without special tokens.

    Null or empty text produces an empty array. Each input row produces one output row, including
    duplicate rows and rows with null or duplicate ids. Other columns are ignored. Texts that fit in
    one chunk need no stitching and are encoded without a shuffle.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_long = F.octet_length("text") > chunk_chars + overlap_chars
    short_texts = texts.filter(~is_long).withColumn(
        "cuts", F.lit(None).cast("array<int>")
    )

    boundaries_udf = make_text_udf(
        partial(_pretoken_boundaries, pattern=vocabulary.pattern), "array<int>"
    )
    chunks = _split_into_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
    spans = _reconcile_chunk_boundaries(
        chunks.withColumn("cuts", boundaries_udf("text")), chunk_chars
    )
    reassembled = (
        _encode_pieces(spans.repartition("key", "number"), vocabulary)
        .groupBy("key", "copies")
        .agg(F.flatten(_collect_in_chunk_order("ids")).alias("ids"))
        .select(
            F.explode(F.array_repeat("key.doc_id", F.col("copies").cast("int"))), "ids"
        )
    )
    return _encode_pieces(short_texts, vocabulary).union(reassembled)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which are valid UTF-8 if the ids encode a complete text.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = []
        for rows in arrays.slice_by_size(sizes):
            flat_ids = id_lists[rows].flatten().fill_null(unknown_id).to_numpy()
            token_bytes = tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
            offsets = arrays.sizes_to_offsets(sizes[rows]).astype(np.int32)
            token_lists = pa.ListArray.from_arrays(
                offsets, token_bytes, mask=id_lists[rows].is_null()
            )
            decoded.append(pc.binary_join(token_lists, b""))
        return pa.concat_arrays(decoded)

    return F.arrow_udf(decode_batch, "binary")(ids)
