"""Remove passages duplicated across documents using a depth-limited suffix sort.

Suffixes that are equal in their first n bytes correspond exactly to duplicate n-byte windows
(based on Lee et al., "Deduplicating training data makes language models better", 2022). The sort
is a most-significant-digit radix sort. The first pass is a Spark shuffle keyed on each window's
anchor rather than its leading bytes. This keeps adjacent suffixes together, so the shuffle volume
is about four times the text size instead of n times. Later passes compare raw bytes within each
bucket. Hashes only determine where a window is compared, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.blocks import (
    Block,
    BlockOutput,
    ShardPartitioner,
    concat_field,
    plan_partitioning,
    probes,
    reduce_blocks,
    store,
    take_rows,
    to_blocks,
)
from riskframe.llm.documents import join_results, unique_column_name, text_or_empty
from riskframe.llm.suffixes import MARK_FIELDS, RUN_FIELDS, Windows, deduplicate_runs
from riskframe.llm.udfs import make_text_udf
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import release_tables

WINDOW_BYTES = 50
RUNS_PER_BUCKET = 2**17

_HOT_KEY_SHARE = 1 / 2
_MAX_RANK = 2**63 - 1
_BLOCK_SCHEMA = "shard long, " + ", ".join(
    f"{name} binary" for name in sorted({"to", *RUN_FIELDS, *MARK_FIELDS})
)
_MARK_SCHEMA = "rank long, variant long, start int, count int, distance int"
_REMOVAL_SCHEMA = "spans array<struct<start int, end int>>, kept binary"


def _extract_runs(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[Block]:
    for batch in batches:
        for row_slice in arrays.slice_texts(batch["text"]):
            doc_keys = {
                name: batch[name][row_slice].to_numpy() for name in ("rank", "variant")
            }
            yield from windows.cut_runs(
                *arrays.to_utf8_bytes(batch["text"][row_slice]), doc_keys
            )


def _drain_to_block(blocks: list[Block]) -> Block:
    """Concatenate blocks of runs into a single block and clear the input list."""
    runs = {name: concat_field(blocks, name) for name in RUN_FIELDS}
    blocks.clear()
    return runs


def _batch_runs(blocks: Iterable[Block], batch_size: int) -> Iterator[Block]:
    buffer, num_runs = [], 0
    for block in blocks:
        buffer.append(block)
        num_runs += len(block["count"])
        if num_runs >= batch_size:
            yield _drain_to_block(buffer)
            num_runs = 0
    if buffer:
        yield _drain_to_block(buffer)


def _sample_anchor_keys(
    batches: Iterator[pa.RecordBatch], windows: Windows, per_bucket: int
) -> BlockOutput:
    for runs in _extract_runs(batches, windows):
        yield {"probes": probes(windows.anchor_keys(runs), per_bucket)}


def _partition_runs(
    batches: Iterator[pa.RecordBatch],
    windows: Windows,
    placement: ShardPartitioner,
    per_bucket: int,
) -> BlockOutput:
    """Partition runs into buckets by anchor key.

    To mitigate skew, runs with a hot key are split into windows, each keyed on all of its bytes.
    """
    partition_id = TaskContext.get().partitionId()

    def route_runs(keys: np.ndarray, block: Block) -> BlockOutput:
        return placement.send(partition_id, placement.home(keys), block)

    def route_marks(marks: Block) -> BlockOutput:
        return placement.send(
            partition_id,
            np.full(len(marks["rank"]), partition_id % placement.shards),
            marks,
        )

    for runs in _batch_runs(_extract_runs(batches, windows), 3 * per_bucket):
        keep_mask, marks = deduplicate_runs(runs)
        yield from route_marks(marks)
        keys = windows.anchor_keys(runs)
        is_hot_key = placement.is_crowded(keys)
        hot_runs = take_rows(runs, keep_mask & is_hot_key)
        regular_mask = keep_mask & ~is_hot_key
        yield from route_runs(keys[regular_mask], take_rows(runs, regular_mask))
        for row_slice in arrays.slice_by_size(hot_runs["count"], 3 * per_bucket):
            single_window_runs, keys = windows.split(take_rows(hot_runs, row_slice))
            keep_mask, marks = deduplicate_runs(single_window_runs)
            yield from route_marks(marks)
            yield from route_runs(
                keys[keep_mask], take_rows(single_window_runs, keep_mask)
            )


def _sort_bucket(
    _: int, group: Iterator[Block], windows: Windows, per_bucket: int
) -> BlockOutput:
    """Sort a bucket and yield marks for its duplicate windows.

    Runs are deduplicated incrementally, so identical runs sent by many tasks do not accumulate.
    """
    buffer = []
    num_runs = 0
    dedup_threshold = 2 * per_bucket
    for block in group:
        if "distance" in block:
            yield pa.record_batch({name: block[name] for name in MARK_FIELDS})
            continue
        buffer.append(block | {"text": block["text"].reshape(-1, windows.row_bytes)})
        num_runs += len(block["count"])
        if num_runs > dedup_threshold:
            runs = _drain_to_block(buffer)
            keep_mask, marks = deduplicate_runs(runs)
            yield pa.record_batch(marks)
            buffer = [take_rows(runs, keep_mask)]
            num_runs = np.count_nonzero(keep_mask)
            dedup_threshold = max(dedup_threshold, 2 * num_runs)
    if buffer:
        runs = _drain_to_block(buffer)
        keep_mask, marks = deduplicate_runs(runs)
        yield pa.record_batch(marks)
        yield pa.record_batch(windows.mark_repeats(take_rows(runs, keep_mask)))


def _merge_marked_windows(
    num_bytes: int, marks: list[list[int]], length: int
) -> np.ndarray:
    """Merge a text's marked windows into maximal spans and return their start and end offsets."""
    is_repeat = np.zeros(num_bytes, bool)
    for start, count, distance in marks:
        source_flags = is_repeat[start - distance : start][:count]
        is_repeat[start : start + count] = (
            np.resize(source_flags, count) if distance else True
        )
    starts = np.flatnonzero(is_repeat)
    is_span_start = np.diff(starts, prepend=-2 * length) > length
    return np.column_stack(
        [starts[is_span_start], starts[np.roll(is_span_start, -1)] + length]
    )


def _remove_spans(
    texts: pa.Array, marks: pa.Array, length: int, whole_characters: bool
) -> pa.Array:
    mark_offsets = arrays.sizes_to_offsets(
        pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    flat_marks = np.column_stack(marks.flatten().flatten()).tolist()
    spans, cleaned_texts = [], []
    for text, (marks_start, marks_end) in zip(
        texts.to_pylist(), pairwise(mark_offsets)
    ):
        doc_marks = flat_marks[marks_start:marks_end]
        span_bounds = (
            _merge_marked_windows(len(text), doc_marks, length).ravel().tolist()
            if doc_marks
            else []
        )
        segment_bounds = [0, *span_bounds, len(text)]
        segments = (
            text[start:end]
            for start, end in zip(segment_bounds[::2], segment_bounds[1::2])
        )
        if whole_characters and span_bounds:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        spans.append(span_bounds)
        cleaned_texts.append(b"".join(segments))
    start, end = (
        np.array([offset for span_bounds in spans for offset in span_bounds], np.int32)
        .reshape(-1, 2)
        .T
    )
    span_lists = arrays.to_struct_lists(
        arrays.sizes_to_offsets([len(x) // 2 for x in spans]), start=start, end=end
    )
    return pa.StructArray.from_arrays(
        [span_lists, pa.array(cleaned_texts, pa.binary())], ["spans", "kept"]
    )


def _with_document_key(docs: DataFrame, key: str) -> DataFrame:
    """Add a struct column ``key`` with the document's ``rank`` and ``variant``.

    The variant distinguishes texts that share an id. It is shuffled with every run, so for unique
    ids it is set to zero, which takes no space.
    """
    rank_col = unique_column_name(docs, "rank")
    is_duplicate_col = unique_column_name(docs, "reused")
    ranked_df = docs.withColumn(
        rank_col, F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    )
    duplicate_ids_df = (
        ranked_df.groupBy(rank_col)
        .agg((F.count("*") > 1).alias(is_duplicate_col))
        .filter(is_duplicate_col)
    )
    variant = F.when(F.col(is_duplicate_col), F.xxhash64(text_or_empty())).otherwise(0)
    return (
        join_skewed(ranked_df, duplicate_ids_df, [rank_col], "left", spread_by="text")
        .withColumn(
            key, F.struct(F.col(rank_col).alias("rank"), variant.alias("variant"))
        )
        .drop(rank_col, is_duplicate_col)
    )


def _prepare_span_removal(
    docs: DataFrame, length: int, per_bucket: int, whole_characters: bool
) -> tuple[DataFrame, Column, list[str]]:
    """Return the marked documents, the span removal expression and the temporary columns to drop."""
    if length < 1:
        raise ValueError("a window has at least one byte")
    key = unique_column_name(docs, "document")
    text_bytes = text_or_empty().cast("binary")
    keyed_df = _with_document_key(docs, key)
    texts_df = keyed_df.select(f"{key}.*", text_bytes.alias("text"))
    shared_kwargs = {"windows": Windows(length), "per_bucket": per_bucket}

    samples_df = store(
        to_blocks(
            texts_df,
            partial(_sample_anchor_keys, **shared_kwargs),
            "probes array<long>",
        )
    )
    placement = plan_partitioning(samples_df, per_bucket, _HOT_KEY_SHARE)
    release_tables(samples_df)
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    sorted_df = texts_df.sortWithinPartitions("rank", "variant")
    partition_fn = partial(_partition_runs, placement=placement, **shared_kwargs)
    partitioned_df = placement.deliver(
        to_blocks(sorted_df, partition_fn, _BLOCK_SCHEMA)
    )
    marks_df = store(
        reduce_blocks(
            [partitioned_df],
            "shard",
            partial(_sort_bucket, **shared_kwargs),
            _MARK_SCHEMA,
        )
    )

    sorted_marks = F.sort_array(F.collect_list(F.struct("start", "count", "distance")))
    marks_by_doc = marks_df.groupBy(F.struct("rank", "variant").alias("key"))
    marked_df, result_col = join_results(
        keyed_df, F.col(key), marks_by_doc.agg(sorted_marks.alias("marks"))
    )
    removal_udf = make_text_udf(
        partial(_remove_spans, length=length, whole_characters=whole_characters),
        _REMOVAL_SCHEMA,
    )
    return (
        marked_df,
        removal_udf(text_bytes, F.col(result_col)["marks"]),
        [key, result_col],
    )


def find_repeats(
    docs: DataFrame, length: int = WINDOW_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Add ``spans`` (byte ranges duplicated from earlier documents) and ``kept`` (remaining bytes).

    A byte of the UTF-8 text is in a span if it is covered by a ``length``-byte window that also
    occurs in a document with a smaller id. Spans are maximal; ``start`` and ``end`` are zero-based
    byte offsets.

    Null, empty and short texts have no spans, and ``kept`` is empty for a null text. Duplicates
    within a document or between rows with the same id are ignored, so duplicate rows get the same
    result. Null ids sort last. Existing ``spans`` and ``kept`` columns are overwritten.
    ``runs_per_bucket`` bounds per-task memory and does not affect the result.
    """
    marked_df, removal, temp_cols = _prepare_span_removal(
        docs, length, runs_per_bucket, whole_characters=False
    )
    return marked_df.withColumns(
        {"spans": removal["spans"], "kept": removal["kept"]}
    ).drop(*temp_cols)


def remove_repeats(
    docs: DataFrame, length: int = WINDOW_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return all rows with the spans found by :func:`find_repeats` removed from ``text``.

    A character is removed if any of its bytes is in a span, so the text stays valid UTF-8. A null
    text stays null, and a fully duplicated text becomes empty.
    """
    marked_df, removal, temp_cols = _prepare_span_removal(
        docs, length, runs_per_bucket, whole_characters=True
    )
    cleaned_text = F.when(F.col("text").isNotNull(), removal["kept"].cast("string"))
    return marked_df.withColumn("text", cleaned_text).drop(*temp_cols)
