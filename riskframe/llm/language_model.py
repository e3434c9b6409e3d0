"""Score documents with a hierarchical Pitman-Yor bigram model of the whole corpus.

The model uses the Chinese restaurant representation: each context is a restaurant, each distinct
bigram a *dish*, and each training occurrence a *customer* seated at a *table*.

The model is fully distributed. Texts are tokenised once into *chunks* of word IDs. A chunk's
distinct bigrams are partitioned into *shards* by context. To limit skew, they are partitioned by
the second word if the context is a hot key, and by the whole bigram if both words are hot keys.

Most bigrams occur once and so always have exactly one table. Their contribution to a word's totals
is aggregated once, on the word's *home* shard, and only repeated bigrams take part in the Gibbs
sweeps. In a sweep, every shard resamples their table counts given the previous sweep's totals. Each
home shard then aggregates the new totals and resamples its words' root table counts. Finally, the
shards send the bigram probabilities, averaged over the post-burn-in sweeps, back to the chunks.

Words are identified by 64-bit hashes. Only four totals per sweep and the bounded list of hot
contexts are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.blocks import (
    Block,
    BlockOutput,
    ShardPartitioner,
    concat_field,
    map_blocks,
    plan_partitioning,
    probes,
    reduce_blocks,
    store,
    take_rows,
    to_blocks,
)
from riskframe.llm.documents import text_or_empty
from riskframe.llm.seating import PitmanYor, RootCounts, sample_table_counts
from riskframe.storage.scratch import release_tables

TOKENS_PER_SHARD = 2**20
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.5

# End-of-text token, which also serves as the context of the next text's first word.
_END_TOKEN = np.uint64(0)
_HOT_KEY_SHARE = 1 / 16

# Per-word counts: its tables as a context, and its customers and tables in the root.
_WORD_SUM_FIELDS = ("context_tables", "root_customers")
_WORD_TOTAL_FIELDS = (*_WORD_SUM_FIELDS, "root_tables")


def _columns(base_schema: str, *binary_cols: str) -> str:
    return ", ".join([base_schema, *(f"{name} binary" for name in binary_cols)])


_CHUNK_SCHEMA = _columns(
    "doc_ids array<long>, probes array<long>", "trains", "lengths", "words", "tokens"
)
_MESSAGE_SCHEMA = "shard long, to binary, senders binary"
_BIGRAM_MESSAGE_SCHEMA = _columns(_MESSAGE_SCHEMA, "contexts", "followers", "customers")
_BIGRAM_FIELDS = ("words", "contexts", "followers", "customers")
_BIGRAM_SCHEMA = _columns("shard long", *_BIGRAM_FIELDS, "chunks", "steps")
_REPEATED_BIGRAM_SCHEMA = _columns("shard long", *_BIGRAM_FIELDS)
_STATIC_COUNT_FIELDS = ("words", "occurrences", *_WORD_SUM_FIELDS)
_WORD_MESSAGE_SCHEMA = _columns(_MESSAGE_SCHEMA, *_STATIC_COUNT_FIELDS)
_VOCABULARY_SCHEMA = _columns("shard long", *_STATIC_COUNT_FIELDS, "users", "steps")
_SEATING_SCHEMA = _columns(
    _MESSAGE_SCHEMA, "tables", "kept_tables", "words", *_WORD_SUM_FIELDS
)
_ROOT_SCHEMA = "root struct<tokens long, words long, customers long, tables long>"
_TOTALS_SCHEMA = _columns(f"{_MESSAGE_SCHEMA}, {_ROOT_SCHEMA}", *_WORD_TOTAL_FIELDS)
_SAMPLE_SCHEMA = _columns(_MESSAGE_SCHEMA, "occurrences", *_WORD_TOTAL_FIELDS)
_PREDICTION_SCHEMA = _columns(_MESSAGE_SCHEMA, "log_probabilities", "occurrences")
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _send_messages(
    placement: ShardPartitioner, sender: int, targets: np.ndarray, rows: Block
) -> BlockOutput:
    return placement.send(
        sender, targets, rows | {"senders": np.full(len(targets), sender)}
    )


def _split_state_and_messages(group: Iterator[Block]) -> tuple[Block, list[Block]]:
    """Split a group's blocks into its stored state and its incoming messages."""
    state, messages = {}, []
    for block in group:
        if "senders" in block:
            messages.append(block)
        else:
            state |= block
    return state, messages


def _concat_messages(messages: Iterable[Block]) -> Block:
    """Concatenate received rows, stably sorted by sender so that responses align with requests."""
    messages = list(messages)
    order = np.argsort(concat_field(messages, "senders"), kind="stable")
    names = messages[0].keys() - {"shard"}
    return {
        name: concat_field(messages, name).reshape(len(order), -1)[order].ravel()
        for name in names
    }


def _tokenize(batch: pa.RecordBatch) -> Block:
    data, offsets = arrays.to_utf8_bytes(pc.ascii_lower(batch["text"]))
    starts, ends = arrays.find_token_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    return {
        "doc_ids": batch["doc_id"].to_pylist(),
        "trains": batch["train"].to_numpy(zero_copy_only=False),
        "lengths": np.diff(word_offsets) + 1,
        "hashes": np.insert(
            arrays.hash_spans(data, starts, ends), word_offsets[1:], _END_TOKEN
        ),
    }


def _build_chunk(parts: list[Block], per_shard: int) -> Block:
    """Build a chunk, assigning word IDs by descending frequency for the best token compression."""
    hashes = concat_field(parts, "hashes")
    words, tokens = arrays.distinct(hashes)
    frequency_order = np.argsort(-np.bincount(tokens), kind="stable")
    return {
        "doc_ids": [doc_id for part in parts for doc_id in part["doc_ids"]],
        "probes": probes(hashes, per_shard),
        "trains": concat_field(parts, "trains"),
        "lengths": concat_field(parts, "lengths"),
        "words": words[frequency_order],
        "tokens": np.argsort(frequency_order).astype(np.int32)[tokens],
    }


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], per_shard: int
) -> BlockOutput:
    parts, n_tokens = [], 0
    for batch in batches:
        for row_slice in arrays.slice_texts(batch["text"]):
            parts.append(_tokenize(batch[row_slice]))
            n_tokens += len(parts[-1]["hashes"])
            if n_tokens >= 2 * per_shard:
                yield _build_chunk(parts, per_shard)
                parts, n_tokens = [], 0
    if parts:
        yield _build_chunk(parts, per_shard)


def _pairs(
    chunk: Block, placement: ShardPartitioner
) -> tuple[np.ndarray, Block, np.ndarray]:
    """Return each distinct bigram's shard and word hashes, and each token's bigram index."""
    words, rank = arrays.distinct(chunk["words"])
    tokens = rank[chunk["tokens"]]
    codes, bigram_ids = arrays.distinct(np.roll(tokens, 1) * len(words) + tokens)
    contexts, followers = np.divmod(codes, len(words))
    is_hot = placement.is_crowded(words)
    first = words[contexts]
    second = words[followers]
    fallback_keys = np.where(
        is_hot[followers], first * arrays.GOLDEN_GAMMA + second, second
    )
    shards = placement.home(np.where(is_hot[contexts], fallback_keys, first))
    return shards, {"contexts": first, "followers": second}, bigram_ids


def _send_bigrams(chunk: Block, placement: ShardPartitioner) -> BlockOutput:
    shards, bigrams, bigram_ids = _pairs(chunk, placement)
    train_bigram_ids = bigram_ids[np.repeat(chunk["trains"], chunk["lengths"])]
    bigrams["customers"] = np.bincount(train_bigram_ids, minlength=len(shards)).astype(
        np.int32
    )
    return _send_messages(placement, chunk["shard"], shards, bigrams)


def _aggregate_bigrams(shard: int, group: Iterator[Block]) -> BlockOutput:
    """Sum bigram counts across chunks, and record which probabilities each chunk will need."""
    received = _concat_messages(group)
    word_hashes = np.concatenate([received["contexts"], received["followers"]])
    words, word_ids = arrays.distinct(word_hashes)
    contexts, followers = np.split(word_ids, 2)
    codes, bigram_ids = arrays.distinct(contexts * len(words) + followers)
    contexts, followers = np.divmod(codes, len(words))
    yield {
        "shard": shard,
        "words": words,
        "contexts": contexts,
        "followers": followers,
        "customers": _sum_by_group(bigram_ids, received["customers"], len(codes)),
        "chunks": received["senders"],
        "steps": np.diff(bigram_ids, prepend=0).astype(np.int32),
    }


def _sum_tables_by_word(dishes: Block, tables: np.ndarray) -> Block:
    """Sum the table counts for each word, separately as a context and as a following word."""
    sums = (
        _sum_by_group(dishes[name], tables, len(dishes["words"]))
        for name in ("contexts", "followers")
    )
    return dict(zip(_WORD_SUM_FIELDS, sums))


def _send_static_counts(dishes: Block, placement: ShardPartitioner) -> BlockOutput:
    """Send the counts that are constant across sweeps to each word's home shard."""
    words = dishes["words"]
    customers = dishes["customers"]
    counts = {
        "words": words,
        "occurrences": _sum_by_group(dishes["contexts"], customers, len(words)),
    }
    counts |= _sum_tables_by_word(dishes, customers == 1)
    return _send_messages(placement, dishes["shard"], placement.home(words), counts)


def _build_vocabulary(home: int, group: Iterator[Block]) -> BlockOutput:
    """Aggregate the static counts by word, and record which word totals each shard will need."""
    received = _concat_messages(group)
    words, word_ids = arrays.distinct(received["words"])
    yield {
        "shard": home,
        "words": words,
        "users": received["senders"],
        "steps": np.diff(word_ids, prepend=0).astype(np.int32),
    } | {
        name: _sum_by_group(word_ids, received[name], len(words))
        for name in ("occurrences", *_WORD_SUM_FIELDS)
    }


def _select_repeated_bigrams(dishes: Block) -> BlockOutput:
    """Yield a shard's bigrams with a count above one, if any, keeping only the words they use."""
    repeated = np.flatnonzero(dishes["customers"] > 1)
    if len(repeated):
        word_ids = np.concatenate(
            [dishes["contexts"][repeated], dishes["followers"][repeated]]
        )
        used_ids, remapped_ids = arrays.distinct(word_ids)
        contexts, followers = np.split(remapped_ids, 2)
        yield {
            "shard": dishes["shard"],
            "words": dishes["words"][used_ids],
            "contexts": contexts,
            "followers": followers,
            "customers": dishes["customers"][repeated],
        }


def _sample_seating(
    state: Block, totals: Block, root: RootCounts, model: PitmanYor, sweep: int
) -> np.ndarray:
    contexts = state["contexts"]
    followers = state["followers"]
    tables = state["tables"]

    def new_table_weight(dishes: np.ndarray, count: np.ndarray) -> np.ndarray:
        delta = count - tables[dishes]
        context = contexts[dishes]
        word = followers[dishes]
        root_counts = (
            totals["root_customers"][word] + delta,
            totals["root_tables"][word],
        )
        backoff = model.strength + model.discount * (
            totals["context_tables"][context] + delta
        )
        return backoff * model.root_probability(root, *root_counts)

    keys = model.keys(state["words"], sweep)[contexts] + state["words"][followers]
    return sample_table_counts(
        state["customers"], tables, new_table_weight, model.discount, keys
    )


def _resample_contexts(
    shard: int,
    group: Iterator[Block],
    placement: ShardPartitioner,
    root: RootCounts,
    model: PitmanYor,
    sweep: int,
) -> BlockOutput:
    """Resample a shard's table counts and send the per-word sums to the words' home shards.

    Sweep 0 initialises each bigram with one table.
    """
    state, messages = _split_state_and_messages(group)
    if sweep:
        tables = _sample_seating(state, _concat_messages(messages), root, model, sweep)
    else:
        tables = np.minimum(state["customers"], 1)
    accumulated = (
        {"kept_tables": state.get("kept_tables", 0) + tables}
        if sweep > model.burn_in
        else {}
    )
    yield {"shard": shard, "tables": tables} | accumulated

    words = state["words"]
    sums = {"words": words} | _sum_tables_by_word(state, tables)
    yield from _send_messages(placement, shard, placement.home(words), sums)


def _resample_root(
    home: int,
    group: Iterator[Block],
    placement: ShardPartitioner,
    root: RootCounts,
    model: PitmanYor,
    sweep: int,
) -> BlockOutput:
    """Aggregate a home shard's word totals, resample their root tables, and reply to the senders.

    After burn-in, the totals of all the shard's words are also retained as a sample.
    """

    def new_table_weight(dishes: np.ndarray, count: np.ndarray) -> np.ndarray:
        return model.root_opening(root, count - 1)

    state, messages = _split_state_and_messages(group)
    words, totals = state["words"], {name: state[name] for name in _WORD_SUM_FIELDS}
    if messages:
        received = _concat_messages(messages)
        word_ids = np.searchsorted(words, received["words"])
        totals = {
            name: state[name] + _sum_by_group(word_ids, received[name], len(words))
            for name in totals
        }
    customers = totals["root_customers"]
    tables = known = np.minimum(customers, 1)
    if sweep:
        keys = arrays.mix64(model.keys(words, sweep))
        tables = sample_table_counts(
            customers, known, new_table_weight, model.root_discount, keys
        )
    totals["root_tables"] = tables
    subtotals = RootCounts(
        *(int(x.sum()) for x in (state["occurrences"], known, customers, tables))
    )
    yield {"shard": home, "root": asdict(subtotals)} | (
        totals if sweep > model.burn_in else {}
    )
    if messages:
        yield from _send_messages(
            placement, home, received["senders"], take_rows(totals, word_ids)
        )


def _send_samples(
    home: int, group: Iterator[Block], placement: ShardPartitioner
) -> BlockOutput:
    """Send each shard the totals of all its words, with one column per post-burn-in sweep."""
    state, *samples = sorted(group, key=lambda block: block.get("sweep", 0))
    totals = {
        name: np.column_stack([sample[name] for sample in samples])
        for name in _WORD_TOTAL_FIELDS
    }
    totals["occurrences"] = state["occurrences"]
    return _send_messages(
        placement, home, state["users"], take_rows(totals, state["steps"].cumsum())
    )


def _predict(
    shard: int,
    group: Iterator[Block],
    placement: ShardPartitioner,
    roots: Sequence[RootCounts],
    model: PitmanYor,
) -> BlockOutput:
    """Send the chunks each bigram's predictive probability, averaged over post-burn-in sweeps."""
    state, messages = _split_state_and_messages(group)
    received = _concat_messages(messages)
    contexts = state["contexts"]
    followers = state["followers"]
    customers = state["customers"]
    tables = len(roots) * customers
    tables[customers > 1] = state.get("kept_tables", 0)
    weight = len(roots) * customers - model.discount * tables
    for sample, root in enumerate(roots):
        totals = {
            name: received[name][sample :: len(roots)] for name in _WORD_TOTAL_FIELDS
        }
        root_probs = model.root_probability(
            root, totals["root_customers"], totals["root_tables"]
        )
        backoff = model.strength + model.discount * totals["context_tables"]
        weight += backoff[contexts] * root_probs[followers]
    occurrences = received["occurrences"][contexts]
    log_probs = np.log10(weight / len(roots) / (model.strength + occurrences)).astype(
        np.float32
    )
    predictions = {"log_probabilities": log_probs, "occurrences": occurrences}
    return _send_messages(
        placement,
        shard,
        state["chunks"],
        take_rows(predictions, state["steps"].cumsum()),
    )


def _sum_document_scores(
    _: int, group: Iterator[Block], placement: ShardPartitioner, root: RootCounts
) -> BlockOutput:
    """Sum the predictions by document.

    A document's contexts are a permutation of its tokens, so context counts serve as token counts.
    """
    chunk, messages = _split_state_and_messages(group)
    received = _concat_messages(messages)
    shards, _, bigram_ids = _pairs(chunk, placement)
    bigram_to_row = np.empty(len(shards), np.int64)
    bigram_to_row[np.argsort(shards, kind="stable")] = np.arange(len(shards))
    token_to_row = bigram_to_row[bigram_ids]
    starts = arrays.sizes_to_offsets(chunk["lengths"])[:-1]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[token_to_row], starts, dtype=float)

    counts = received["occurrences"]
    smoothed = (counts + BASE_SMOOTHING) / (
        root.tokens + BASE_SMOOTHING * (root.words + 1)
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "held_out": ~chunk["trains"],
            "n_tokens": chunk["lengths"],
            "n_known": sum_by_document(counts > 0),
            "train_tokens": np.full(len(starts), root.tokens),
            "base_score": sum_by_document(np.log10(smoothed)),
            "score": sum_by_document(received["log_probabilities"]),
        }
    )


def _deliver_messages(step_output: DataFrame, placement: ShardPartitioner) -> DataFrame:
    return placement.deliver(step_output.filter("senders is not null").drop("root"))


def _select_state(step_output: DataFrame, *columns: str) -> DataFrame:
    return step_output.filter("senders is null").select("shard", *columns)


def _run_sweeps(
    repeated_bigrams: DataFrame,
    static_counts: DataFrame,
    placement: ShardPartitioner,
    model: PitmanYor,
) -> tuple[DataFrame, list[DataFrame], list[RootCounts]]:
    """Run the Gibbs sweeps over the repeated bigrams.

    Returns their final seating, and the word totals and root counts of each post-burn-in sweep.
    Each sweep is persisted, so losing an executor only reruns tasks of the current sweep.
    """
    root, state, to_release = RootCounts(), [], []
    samples, roots = [], []
    for sweep in range(1 + model.burn_in + model.samples):
        sweep_kwargs = {
            "placement": placement,
            "root": root,
            "model": model,
            "sweep": sweep,
        }
        inputs = [repeated_bigrams, *state]
        seating = store(
            reduce_blocks(
                inputs,
                "shard",
                partial(_resample_contexts, **sweep_kwargs),
                _SEATING_SCHEMA,
            )
        )
        release_tables(*to_release)
        inputs = [static_counts, _deliver_messages(seating, placement)]
        totals = store(
            reduce_blocks(
                inputs, "shard", partial(_resample_root, **sweep_kwargs), _TOTALS_SCHEMA
            )
        )
        sums = totals.agg(
            *(F.sum(f"root.{field.name}") for field in fields(RootCounts))
        ).first()
        root = RootCounts(*(value or 0 for value in sums))
        state = [
            _select_state(seating, "tables", "kept_tables"),
            _deliver_messages(totals, placement),
        ]
        to_release = [seating, totals]
        if sweep > model.burn_in:
            samples.append(to_release.pop())
            roots.append(root)
    return seating, samples, roots


def _sample_and_predict(
    dishes: DataFrame, placement: ShardPartitioner, model: PitmanYor
) -> tuple[DataFrame, RootCounts]:
    """Run the Gibbs sweeps, and return the chunks' predictions and the corpus totals."""
    bigrams = dishes.select("shard", *_BIGRAM_FIELDS)
    word_messages = placement.deliver(
        map_blocks(
            bigrams,
            partial(_send_static_counts, placement=placement),
            _WORD_MESSAGE_SCHEMA,
        )
    )
    vocabulary = store(
        reduce_blocks([word_messages], "shard", _build_vocabulary, _VOCABULARY_SCHEMA)
    )
    static_counts = vocabulary.select("shard", *_STATIC_COUNT_FIELDS)
    repeated_bigrams = store(
        map_blocks(bigrams, _select_repeated_bigrams, _REPEATED_BIGRAM_SCHEMA)
    )
    seating, samples, roots = _run_sweeps(
        repeated_bigrams, static_counts, placement, model
    )
    release_tables(repeated_bigrams)

    inputs = [vocabulary.select("shard", "occurrences", "users", "steps")]
    for sweep, totals in enumerate(samples, 1 + model.burn_in):
        inputs.append(
            _select_state(totals, *_WORD_TOTAL_FIELDS).withColumn("sweep", F.lit(sweep))
        )
    sample_messages = reduce_blocks(
        inputs, "shard", partial(_send_samples, placement=placement), _SAMPLE_SCHEMA
    )
    inputs = [
        dishes.drop("words"),
        _select_state(seating, "kept_tables"),
        placement.deliver(sample_messages),
    ]
    predict = partial(_predict, placement=placement, roots=roots, model=model)
    predictions = store(reduce_blocks(inputs, "shard", predict, _PREDICTION_SCHEMA))
    release_tables(vocabulary, seating, *samples)
    return predictions, roots[-1]


def score_documents(
    docs: DataFrame,
    train: Column,
    model: PitmanYor = PitmanYor(),
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train on all rows where ``train`` is true, and score every row's full text.

    Tokens are the words split on ASCII whitespace, with A to Z lower-cased, plus one end token. The
    result has each row's ``doc_id``, whether it was ``held_out``, its ``n_tokens``, how many of
    those were seen in training (``n_known``), and the number of ``train_tokens``. ``score`` is the
    model's log10 probability of the text, ``perplexity`` is derived from it, and ``base_score`` is
    the score under a smoothed unigram model. To score one corpus against another, pass their union.

    A null or empty text has only the end token, and a null ``train`` is treated as false. Duplicate
    rows and rows with null IDs each produce a result and count in training like any other. Without
    training rows, all words map to a single unknown word and all scores are 0. Other columns are
    ignored. The result is independent of partitioning and of ``tokens_per_shard``, which bounds
    per-task memory.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), F.coalesce(train, F.lit(False))
    )
    split_chunks = partial(_split_into_chunks, per_shard=tokens_per_shard)
    chunks = to_blocks(
        texts.toDF("doc_id", "text", "train"), split_chunks, _CHUNK_SCHEMA
    )
    chunks = store(chunks.withColumn("shard", F.monotonically_increasing_id()))
    placement = plan_partitioning(chunks, tokens_per_shard, _HOT_KEY_SHARE)

    send = partial(_send_bigrams, placement=placement)
    bigram_messages = placement.deliver(
        map_blocks(chunks.drop("doc_ids", "probes"), send, _BIGRAM_MESSAGE_SCHEMA)
    )
    bigrams = store(
        reduce_blocks([bigram_messages], "shard", _aggregate_bigrams, _BIGRAM_SCHEMA)
    )
    predictions, root = _sample_and_predict(bigrams, placement, model)
    release_tables(bigrams)

    sum_scores = partial(_sum_document_scores, placement=placement, root=root)
    inputs = [chunks.drop("probes"), placement.deliver(predictions)]
    scores = store(reduce_blocks(inputs, "shard", sum_scores, _SCORE_SCHEMA))
    release_tables(chunks, predictions)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
