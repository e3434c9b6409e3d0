"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labeled good or bad. Emission scores use the features of the line and its two
neighbors, and a learned transition weight favors the same label on adjacent lines (Lafferty,
McCallum and Pereira, 2001). Forward-backward gives each line's marginal probability of being good.
The document score is the mean of these probabilities, weighted by line length.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.documents import text_or_empty
from riskframe.llm.training import sample_labeled_documents, minimize
from riskframe.llm.udfs import make_text_udf
from riskframe.storage.scratch import short_lived_tables

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 100_000

FEATURES = (
    "share of spaces",
    "share of lower-case letters",
    "share of capitals",
    "share of digits",
    "share of full stops",
    "share of other punctuation",
    "share of symbols",
    "share of short words",
    "share of word triples that the line repeats",
    "logarithm of the length",
    "logarithm of the mean word length",
    "starts with a capital",
    "ends with a full stop",
    "occurs again in the text",
)

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
# Sentence terminators, and other punctuation common in prose.
_STOPS = ".?。？"
_PROSE_MARKS = ",;:'\"()-‘’“”«»–—，、"
_SHORT_WORD = 3
_RIDGE = 1e-4
_RESULT_SCHEMA = "score double, lines array<struct<start int, end int, good double>>"


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return (
        _STOP
        if character in _STOPS
        else _PUNCTUATION if character in _PROSE_MARKS else _SYMBOL
    )


class _Lines(NamedTuple):
    """Offsets and features of the trimmed, non-blank lines in a batch of texts."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def _extract_line_features(texts: pa.Array, kind_of: np.ndarray) -> _Lines:
    code_points, text_offsets = arrays.to_code_points(texts)
    char_classes = kind_of[code_points]
    word_starts, word_ends = arrays.find_token_spans(
        char_classes != _SPACE, text_offsets
    )
    line_breaks = np.concatenate(
        [np.flatnonzero(code_points == ord("\n")), text_offsets]
    )
    word_offsets = np.unique(np.searchsorted(word_starts, line_breaks))
    first_words = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    starts = word_starts[first_words]
    ends = word_ends[word_offsets[1:] - 1]
    line_offsets = np.searchsorted(starts, text_offsets)
    text_ids = arrays.offsets_to_segment_ids(line_offsets)
    lengths = ends - starts

    class_counts = [
        np.add.reduceat(char_classes == kind, starts, dtype=np.int32)
        for kind in _KINDS[1:]
    ]
    low_bytes = code_points.astype(np.uint8)
    salt = arrays.mix64(text_ids.view(np.uint64))
    trigram_hashes = arrays.hash_spans(low_bytes, word_starts, word_ends)
    trigram_hashes += arrays.offsets_to_segment_ids(word_offsets).view(np.uint64)
    for _ in range(2):
        prev_hashes = np.roll(trigram_hashes, 1)
        prev_hashes[first_words] = 0
        trigram_hashes = arrays.mix64(trigram_hashes) + prev_hashes
    word_flags = (
        word_ends - word_starts <= _SHORT_WORD,
        arrays.is_repeated(trigram_hashes),
    )
    ratios = [
        *(count / lengths for count in (lengths - sum(class_counts), *class_counts)),
        *(
            np.add.reduceat(flag, first_words, dtype=np.int32) / word_counts
            for flag in word_flags
        ),
    ]
    features = [
        *np.sqrt(ratios),
        np.log(lengths),
        np.log(sum(class_counts) / word_counts),
        char_classes[starts] == _UPPER,
        char_classes[ends - 1] == _STOP,
        arrays.is_repeated(arrays.hash_spans(low_bytes, starts, ends) + salt),
    ]
    text_starts = text_offsets[text_ids]
    return _Lines(
        line_offsets,
        starts - text_starts,
        ends - text_starts,
        np.column_stack(features),
    )


def _with_neighbor_features(features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
    """Stack a bias term with the features of the current, previous and next lines.

    A line's own features are used in place of a missing neighbor's.
    """
    idx = np.arange(len(features))
    prev_idx = idx - has_prev
    next_idx = idx + np.roll(has_prev, -1)
    return np.column_stack(
        [np.ones(len(idx)), features, features[prev_idx], features[next_idx]]
    )


def _forward_pass(
    scores: np.ndarray, has_prev: np.ndarray, transition_weight: float
) -> np.ndarray:
    """Compute each line's log-odds of being good, given the lines up to and including it.

    Vectorized message passing is repeated until convergence. This matches the sequential forward
    recursion, but takes a few dozen iterations regardless of sequence length.
    """
    log_odds = scores.copy()
    pending = np.flatnonzero(has_prev)
    has_next = np.roll(has_prev, -1)
    while len(pending):
        prev = log_odds[pending - 1]
        message = np.logaddexp(prev + transition_weight, 0) - np.logaddexp(
            prev, transition_weight
        )
        updated = scores[pending] + message
        changed = np.abs(updated - log_odds[pending]) > 1e-12
        log_odds[pending] = updated
        pending = pending[changed & has_next[pending]] + 1
    return log_odds


def forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float, float]:
    """Return P(good) for each line, the expected number of same-label transitions, and log Z.

    ``scores`` are emission scores for the good label. ``has_prev`` flags lines that have a
    predecessor in their sequence.
    """
    has_next = np.roll(has_prev, -1)
    forward = _forward_pass(scores, has_prev, transition_weight)
    backward = _forward_pass(scores[::-1], has_next[::-1], transition_weight)[::-1]
    left = forward[has_next]
    right = backward[has_prev]
    p_same = arrays.sigmoid(
        transition_weight + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    log_z = np.logaddexp(forward, transition_weight * has_next).sum()
    return arrays.sigmoid(forward + backward - scores), p_same.sum(), log_z


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF: feature scaling, emission weights and transition weight (``stickiness``)."""

    kind_of: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stickiness: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's quality score and the probability that each of its lines is good."""
        lines = _extract_line_features(texts, self.kind_of)
        text_ids = arrays.offsets_to_segment_ids(lines.bounds)
        lengths = lines.ends - lines.starts
        has_prev = ~arrays.is_group_start(text_ids)
        inputs = _with_neighbor_features(
            (lines.features - self.centre) / self.spread, has_prev
        )
        p_good, _, _ = forward_backward(
            inputs @ self.weights, has_prev, self.stickiness
        )
        total_lengths = np.maximum(np.bincount(text_ids, lengths, len(texts)), 1)
        doc_scores = np.bincount(text_ids, lengths * p_good, len(texts)) / total_lengths
        start = lines.starts.astype(np.int32)
        end = lines.ends.astype(np.int32)
        scored_lines = arrays.to_struct_lists(
            lines.bounds, start=start, end=end, good=p_good
        )
        return pa.StructArray.from_arrays(
            [doc_scores, scored_lines], ["score", "lines"]
        )


def _extract_flat_features(texts: pa.Array, kind_of: np.ndarray) -> pa.Array:
    lines = _extract_line_features(texts, kind_of)
    offsets = (lines.bounds * len(FEATURES)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, lines.features.ravel())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Fit the CRF on document ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Uses at most ``max_documents`` distinct texts and ``max_lines`` lines in total. Lines inherit
    their document's label. Documents are concatenated into one sequence in random order, so their
    boundaries provide examples of label transitions. With no training data, every line scores 0.5.
    """
    kind_of = np.array(
        [_classify_character(chr(code)) for code in range(arrays.CODE_POINTS)], np.uint8
    )
    features_udf = make_text_udf(
        partial(_extract_flat_features, kind_of=kind_of), "array<double>"
    )
    with short_lived_tables():
        line_count = F.size(F.split("text", "\n"))
        sample = sample_labeled_documents(
            docs, labels, max_documents, line_count, max_lines
        )
        table = sample.select(
            "draw", "label", features_udf("text").alias("features")
        ).toArrow()
    table = table.sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    n_weights = 3 * len(FEATURES) + 1
    if not len(features):
        return QualityModel(kind_of, np.zeros(1), np.ones(1), np.zeros(n_weights), 0.0)

    lines_per_doc = pc.list_value_length(table["features"]).to_numpy() // len(FEATURES)
    targets = np.repeat(table["label"].to_numpy(), lines_per_doc).astype(float)
    observed_same = np.count_nonzero(targets[1:] == targets[:-1])
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    has_prev = np.arange(len(targets)) > 0
    inputs = _with_neighbor_features((features - mean) / scale, has_prev)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = inputs @ parameters[:-1]
        transition_weight = parameters[-1]
        p_good, expected_same, log_z = forward_backward(
            scores, has_prev, transition_weight
        )
        nll = (log_z - scores @ targets - transition_weight * observed_same) / len(
            targets
        )
        gradient = np.append(
            (p_good - targets) @ inputs, expected_same - observed_same
        ) / len(targets)
        return (
            nll + _RIDGE * parameters @ parameters,
            gradient + 2 * _RIDGE * parameters,
        )

    parameters = minimize(loss, n_weights + 1)
    return QualityModel(kind_of, mean, scale, parameters[:-1], float(parameters[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each document's ``score`` from 0 (bad) to 1 (good), and its non-blank ``lines``.

    Each line has zero-based ``start`` and ``end`` character offsets and its probability of being
    ``good``. Rows of any length are scored independently, without a shuffle. Null, empty and blank
    texts have no lines and score 0. Existing columns with these names are overwritten.
    """
    result = make_text_udf(model.judge, _RESULT_SCHEMA)(text_or_empty())
    return docs.withColumns({"score": result["score"], "lines": result["lines"]})
