"""Toxic passage detection using maximal scoring segments of token log-odds.

1. Each token is scored with the log-odds of toxic versus clean text, under a mixture of two
   Dirichlet priors: most words are neutral, and a few occur almost only in toxic text. A word's stem
   sets its prior probability of being toxic, so unseen inflections inherit from known ones.
2. One linear scan finds all maximal scoring segments (Ruzzo and Tompa, "A linear time algorithm for
   finding all maximal scoring subsequences", 1999).
3. In clean text the top segment scores follow an extreme value distribution (Karlin and Altschul,
   1990), which is fitted to the clean examples. It gives the expected number of such segments
   (E-value) in a clean text of the same length. The surprise scores of the significant segments are
   summed into the document's evidence, which logistic calibration converts to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.documents import text_or_empty
from riskframe.llm.training import sample_labeled_documents, minimize
from riskframe.llm.udfs import make_text_udf
from riskframe.storage.scratch import materialize, short_lived_tables

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_CHARS = 64 * 2**20
THRESHOLD = 0.5

# Lengths of the prefixes used as stems. Estimates propagate through them to the full word.
STEM_LENGTHS = (4, 6)
# The prior for a toxic word, as (clean, toxic) pseudo-counts, and the total pseudo-count for a
# neutral word, which is split according to the overall class proportions.
TOXIC_PRIOR = (1.0, 19.0)
NEUTRAL_PRIOR_WEIGHT = 50.0
# Prior probability that a word is toxic: the base rate, and the increase if its stem is toxic.
TOXIC_WORD_RATE = 1e-4
INHERITANCE = 0.1
# Subtracted from every token's log-odds so that ordinary text scores below zero and ends a segment.
TOKEN_COST = 0.1
# A segment is significant if its expected count in a clean text of the same length is below this.
MAX_EXPECTED = 0.05

_MIN_USES = 2
_RESULT_SCHEMA = "score double, passages array<struct<start int, end int, score double, expected double>>"


class Segments(NamedTuple):
    """Maximal scoring segments of a batch of texts; ``start`` and ``end`` are character offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    score: np.ndarray


def _build_alphabet() -> np.ndarray:
    """Build a case-insensitive code point to byte lookup table; non-alphanumerics map to zero."""
    folded = (
        ord(c.lower()[0]) if c.isalnum() else 0
        for c in map(chr, range(arrays.CODE_POINTS))
    )
    return np.array(
        [code if code < 128 else 128 + code % 128 for code in folded], np.uint8
    )


class _Tokens:
    """A tokenized batch of texts. ``terms`` holds the hashes of each distinct word and its stems.

    With ``by_text``, words are deduplicated per text rather than across the batch.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray, by_text: bool):
        code_points, offsets = arrays.to_code_points(texts)
        letters = alphabet[code_points]
        starts, ends = arrays.find_token_spans(letters != 0, offsets)
        self.bounds = np.searchsorted(starts, offsets)
        self.text = arrays.offsets_to_segment_ids(self.bounds)
        self.starts, self.ends = starts - offsets[self.text], ends - offsets[self.text]

        hashes = arrays.hash_spans(letters, starts, ends)
        salts = arrays.mix64(self.text.view(np.uint64))
        unique_hashes, self.word = np.unique(
            hashes + salts if by_text else hashes, return_inverse=True
        )
        word_to_token = np.empty(len(unique_hashes), np.int64)
        word_to_token[self.word] = np.arange(len(starts))
        starts, ends, self._salts = (
            starts[word_to_token],
            ends[word_to_token],
            salts[word_to_token],
        )
        stems = [
            arrays.hash_spans(letters, starts, np.minimum(ends, starts + size))
            + np.uint64(size)
            for size in STEM_LENGTHS
        ]
        self.terms = [*stems, hashes[word_to_token]]

    def uses_in_own_text(self, terms: np.ndarray) -> np.ndarray:
        """For each distinct word, count the distinct words in its text that share its term."""
        _, inverse, counts = np.unique(
            terms + self._salts, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, omitting the constant term."""
    shifted = values + 2
    series = (shifted - 0.5) * np.log(shifted) - shifted + 1 / (12 * shifted)
    return series - np.log(values * (values + 1))


def _log_likelihood(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each column of (clean, toxic) counts under a Dirichlet prior."""

    def log_beta(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return _log_gamma(clean) + _log_gamma(toxic) - _log_gamma(clean + toxic)

    return log_beta(*(counts + prior[:, None])) - log_beta(*prior)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal scoring segment, in linear time."""
    positive_indices = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive_indices]
    lows = highs - scores[positive_indices]
    # `low` and `high` are cumulative scores; `prev` indexes the last segment with a smaller `low`.
    stack: list[tuple[float, float, int, int, int]] = []
    for index, low, high in zip(
        positive_indices.tolist(), lows.tolist(), highs.tolist()
    ):
        start, prev = index, len(stack) - 1
        while prev >= 0:
            prev_low, prev_high, prev_start, _, back_pointer = stack[prev]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev:]
            prev = back_pointer
        stack.append((low, high, start, index + 1, prev))
    return [(start, end, high - low) for low, high, start, end, _ in stack]


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes with their clean and toxic counts. Each word counts once per document."""

    alphabet: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    toxic_share: float

    def _log_odds(self, tokens: _Tokens, own_label: int | None) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(len(tokens.terms[0]))
        toxic_prior = np.array(TOXIC_PRIOR)
        base_rate = self.toxic_share
        neutral_prior = NEUTRAL_PRIOR_WEIGHT * np.array([1 - base_rate, base_rate])
        toxic_prob = 0.0
        for terms in tokens.terms:
            indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
            counts = self.counts[:, indices]
            if own_label is not None:
                counts[own_label] -= tokens.uses_in_own_text(terms)
            counts *= (self.terms[indices] == terms) & (counts.sum(axis=0) >= _MIN_USES)
            log_bayes_factor = _log_likelihood(counts, toxic_prior) - _log_likelihood(
                counts, neutral_prior
            )
            prior_prob = TOXIC_WORD_RATE + INHERITANCE * toxic_prob
            toxic_prob = arrays.sigmoid(
                np.log(prior_prob / (1 - prior_prob)) + log_bayes_factor
            )
        rate_if_toxic = (counts[1] + toxic_prior[1]) / (
            counts.sum(axis=0) + toxic_prior.sum()
        )
        rate = toxic_prob * rate_if_toxic + (1 - toxic_prob) * base_rate
        return np.log(rate / base_rate) - np.log((1 - rate) / (1 - base_rate))

    def scan(
        self, texts: pa.Array, own_label: int | None = None
    ) -> tuple[Segments, np.ndarray]:
        """Return the maximal scoring segments and the token count of each text.

        For training texts, pass ``own_label`` to exclude each text's own counts (leave-one-out).
        """
        tokens = _Tokens(texts, self.alphabet, by_text=own_label is not None)
        scores = (self._log_odds(tokens, own_label) - TOKEN_COST)[tokens.word]
        token_spans = [
            (text_start + start, text_start + end - 1, score)
            for text_start, text_end in pairwise(tokens.bounds.tolist())
            for start, end, score in find_maximal_segments(scores[text_start:text_end])
        ]
        *endpoints, score = np.array(token_spans, float).reshape(-1, 3).T
        first, last = np.array(endpoints, np.int64)
        segments = Segments(
            tokens.text[first], tokens.starts[first], tokens.ends[last], score
        )
        return segments, np.diff(tokens.bounds)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Clean score tail: ``rate`` segments per token exceed ``level``, with mean excess ``scale``."""

    level: float
    rate: float
    scale: float

    def surprise(self, score: np.ndarray | Column, log_tokens: np.ndarray | Column):
        """Return the log ratio of ``MAX_EXPECTED`` to a segment's expected count in clean text."""
        offset = float(np.log(MAX_EXPECTED / self.rate))
        return (score - self.level) / self.scale - log_tokens + offset


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the clean segment score distribution, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability and its significant passages."""
        segments, token_counts = self.lexicon.scan(texts)
        surprise = self.law.surprise(
            segments.score, np.log(token_counts[segments.text])
        )
        text_indices, start, end, score, surprise = (
            x[surprise > 0] for x in (*segments, surprise)
        )
        evidence = np.log1p(np.bincount(text_indices, surprise, len(texts)))
        passages = arrays.to_struct_lists(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            start=start.astype(np.int32),
            end=end.astype(np.int32),
            score=score,
            expected=MAX_EXPECTED * np.exp(-surprise),
        )
        probability = arrays.sigmoid(self.intercept + self.slope * evidence)
        return pa.StructArray.from_arrays(
            [probability, passages], ["score", "passages"]
        )


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            yield from ((label, texts[rows]) for rows in arrays.slice_texts(texts))


def _count_terms(
    batches: Iterator[pa.RecordBatch], alphabet: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for label, texts in _split_by_label(batches):
        all_terms = np.concatenate(_Tokens(texts, alphabet, by_text=True).terms)
        terms, counts = np.unique(all_terms.view(np.int64), return_counts=True)
        yield pa.record_batch(
            {"term": terms, "clean": counts * (1 - label), "toxic": counts * label}
        )


def _fit_lexicon(sample_df: DataFrame) -> Lexicon:
    alphabet = _build_alphabet()
    count_terms = partial(_count_terms, alphabet=alphabet)
    table = (
        sample_df.mapInArrow(count_terms, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("clean") + F.col("toxic") >= _MIN_USES)
        .toArrow()
    )
    terms = table["term"].to_numpy().view(np.uint64)
    counts = np.array([table["clean"].to_numpy(), table["toxic"].to_numpy()], np.int32)
    order = np.argsort(terms)
    toxic_share = (counts[1].sum() + 1) / (counts.sum() + 2)
    return Lexicon(alphabet, terms[order], counts[:, order], toxic_share)


def _scan_leave_one_out(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for label, texts in _split_by_label(batches):
        segments, token_counts = lexicon.scan(texts, own_label=label)
        offsets = np.searchsorted(segments.text, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        scores = pa.ListArray.from_arrays(offsets, segments.score)
        yield pa.record_batch(
            {"label": [label] * len(texts), "tokens": token_counts, "scores": scores}
        )


def _fit_extreme_value_distribution(scores_df: DataFrame) -> ExtremeValueDistribution:
    """Fit a peaks-over-threshold model to about as many clean segments as will be significant."""
    clean_df = scores_df.filter("label = 0")
    num_documents, num_tokens = clean_df.agg(F.count("*"), F.sum("tokens")).first()
    max_peaks = max(20, round(num_documents * MAX_EXPECTED))
    sorted_scores_df = clean_df.select(F.explode("scores").alias("score")).orderBy(
        F.desc("score")
    )
    peaks = np.array([row.score for row in sorted_scores_df.take(max_peaks)])
    level = float(peaks[-1]) if len(peaks) == max_peaks else 0.0
    # One pseudo-observation keeps the distribution defined when clean text has no segments.
    scale = (float((peaks - level).sum()) + TOKEN_COST) / (len(peaks) + 1)
    return ExtremeValueDistribution(
        level, (len(peaks) + 1) / ((num_tokens or 0) + 1), scale
    )


def _fit_calibration_curve(
    scores_df: DataFrame, distribution: ExtremeValueDistribution
) -> np.ndarray:
    """Fit a logistic regression of labels on evidence, adding one clean, zero-evidence example."""
    log_tokens = F.ln("tokens")
    surprise = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc
        + F.greatest(distribution.surprise(score, log_tokens), F.lit(0.0)),
    )
    table = scores_df.select("label", F.log1p(surprise).alias("evidence")).toArrow()
    table = table.sort_by([("evidence", "ascending"), ("label", "ascending")])
    labels, evidence = (np.append(column, 0.0) for column in table.columns)
    features = np.column_stack([np.ones(len(labels)), evidence])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        value = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + 0.01 * weights @ weights
        return value, features.T @ (arrays.sigmoid(log_odds) - labels) + 0.02 * weights

    return minimize(loss, 2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is clean.

    Uses at most ``max_documents`` distinct texts and ``max_chars`` characters in total, which also
    bounds the size of the model sent to tasks. Calibration uses leave-one-out counts for each
    text. Without toxic examples, the model classifies nothing as toxic.
    """
    with short_lived_tables():
        sample_df = sample_labeled_documents(
            docs, labels, max_documents, F.length("text"), max_chars
        )
        lexicon = _fit_lexicon(sample_df)
        scores_df = materialize(
            sample_df.mapInArrow(
                partial(_scan_leave_one_out, lexicon=lexicon),
                "label long, tokens long, scores array<double>",
            )
        )
        distribution = _fit_extreme_value_distribution(scores_df)
        return ToxicityModel(
            lexicon,
            distribution,
            *_fit_calibration_curve(scores_df, distribution).tolist(),
        )


def _toxicity_result(model: ToxicityModel) -> Column:
    return make_text_udf(model.judge, _RESULT_SCHEMA)(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's ``score`` (its toxicity probability) and its toxic ``passages``.

    A passage has zero-based ``start`` and ``end`` character offsets, a ``score``, and the number of
    such passages ``expected`` in a clean text of the same length. Rows are scored independently,
    regardless of length and without a shuffle. A null or empty text has no passages and scores the
    same as any other text without passages. Existing columns with these names are replaced.
    """
    result = _toxicity_result(model)
    return docs.withColumns({"score": result["score"], "passages": result["passages"]})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(_toxicity_result(model)["score"] < threshold)
