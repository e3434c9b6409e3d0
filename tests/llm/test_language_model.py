"""Tests for Pitman-Yor sampling and scoring against exact distributions and reference formulas.

Customers, tables and dishes follow Chinese restaurant process terminology.
"""

from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import blocks
from riskframe.llm.language_model import score_documents
from riskframe.llm.seating import (
    EXACT_CUSTOMERS,
    PitmanYor,
    sample_table_counts,
    log_stirling,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

FAST_PITMAN_YOR = PitmanYor(burn_in=0, samples=1)


def draw(num_customers, new_table_weight, discount, num_dishes=20_000):
    counts = np.full(num_dishes, num_customers)
    keys = np.arange(num_dishes, dtype=np.uint64)
    return sample_table_counts(
        counts, counts // 2, lambda _, n: new_table_weight(n), discount, keys
    )


def test_blocked_sampler_matches_sequential_gibbs_distribution():
    def new_table_weight(num_tables):
        return 0.4 + 0.3 * num_tables

    rng = Random(0)
    assignments = [0] * 6
    histogram = Counter()
    for step in range(1, 120_001):
        table_sizes = Counter(assignments[1:])
        weights = [
            *(size - 0.6 for size in table_sizes.values()),
            new_table_weight(len(table_sizes)),
        ]
        assignments = assignments[1:] + rng.choices([*table_sizes, step], weights)
        histogram[len(set(assignments))] += 1
    samples = draw(6, new_table_weight, 0.6)
    expected = [histogram[num_tables] / histogram.total() for num_tables in range(7)]
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.015)


@pytest.mark.parametrize("weight", [2.0, 60.0, 3_000.0])
def test_sampler_matches_exact_mean_and_std_for_large_counts(weight):
    num_customers = 2 * EXACT_CUSTOMERS
    table_counts = np.arange(num_customers + 1)
    log_weights = log_stirling(num_customers, 0.8)[
        num_customers
    ] + table_counts * np.log(weight)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = draw(num_customers, lambda count: np.full(np.shape(count), weight), 0.8)
    assert samples.mean() == pytest.approx(pmf @ table_counts, rel=0.02)
    assert samples.std() == pytest.approx(
        np.sqrt(pmf @ (table_counts - pmf @ table_counts) ** 2), rel=0.05
    )


def test_edge_case_counts_and_baseline_scores_match_reference(spark):
    rows = [*make_edge_case_rows(), (7, "KA lo unseen")]
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    train_mask = [doc_id is not None and doc_id not in (5, 7) for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            not is_train,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens, is_train in zip(rows, tokenized_docs, train_mask)
    ]
    docs = with_conflicting_columns(make_documents(rows))
    scored_df = score_documents(docs, ~F.col("doc_id").isin(5, 7), FAST_PITMAN_YOR)
    assert_same_rows(collect_rows(scored_df.drop("score", "perplexity")), expected)
    assert all(-np.inf < score < 0 for (score,) in collect_rows(scored_df, "score"))


def test_scores_match_a_valid_seating_of_training_bigrams(spark):
    """After one Gibbs sweep, the scores must match one of the few possible seating arrangements."""
    train_texts = ["a b a b", "b"]
    test_texts = ["", "a", "b a", "a b b", "unseen a"]
    bigram_counts = Counter(
        bigram
        for text in train_texts
        for bigram in pairwise([None, *text.split(), None])
    )

    def compute_scores(table_counts, root_table_counts):
        def bigram_probability(context, word):
            root_count = sum(
                n for (_, next_word), n in table_counts.items() if next_word == word
            )
            root_backoff_weight = (
                FAST_PITMAN_YOR.root_strength
                + FAST_PITMAN_YOR.root_discount * root_table_counts.total()
            )
            unigram_weight = (
                root_count
                - FAST_PITMAN_YOR.root_discount * root_table_counts[word]
                + root_backoff_weight / 4
            )
            unigram_prob = unigram_weight / (
                FAST_PITMAN_YOR.root_strength + table_counts.total()
            )
            context_bigrams = [
                bigram for bigram in bigram_counts if bigram[0] == context
            ]
            backoff_weight = FAST_PITMAN_YOR.strength + FAST_PITMAN_YOR.discount * sum(
                table_counts[bigram] for bigram in context_bigrams
            )
            discounted_count = (
                bigram_counts[context, word]
                - FAST_PITMAN_YOR.discount * table_counts[context, word]
            )
            return (discounted_count + backoff_weight * unigram_prob) / (
                FAST_PITMAN_YOR.strength + sum(map(bigram_counts.get, context_bigrams))
            )

        bigrams_per_doc = (
            pairwise([None, *text.split(), None]) for text in train_texts + test_texts
        )
        return [
            sum(log10(bigram_probability(*bigram)) for bigram in bigrams)
            for bigrams in bigrams_per_doc
        ]

    def enumerate_seatings(customer_counts):
        choices = product(*(range(1, count + 1) for count in customer_counts.values()))
        return (Counter(dict(zip(customer_counts, choice))) for choice in choices)

    candidate_scores = [
        compute_scores(table_counts, root_table_counts)
        for table_counts in enumerate_seatings(bigram_counts)
        for root_table_counts in enumerate_seatings(
            Counter(word for _, word in table_counts.elements())
        )
    ]
    scored_df = score_documents(
        make_documents_from_texts(train_texts + test_texts),
        F.col("doc_id") < len(train_texts),
        FAST_PITMAN_YOR,
    )
    actual = [score for _, score in collect_rows(scored_df, "doc_id", "score")]
    assert any(
        actual == pytest.approx(candidate, abs=1e-6) for candidate in candidate_scores
    )


def test_held_out_scores_beat_unigram_baseline_regardless_of_sharding(
    spark, monkeypatch
):
    rng = Random(0)
    phrases = [random_text(rng, 4) for _ in range(60)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(120)]
    texts.append(" ".join(rng.sample(texts[-1].split(), 80)))
    docs = make_documents_from_texts(texts)
    is_train = F.col("doc_id") < 100
    model = PitmanYor(burn_in=1, samples=2)

    scored_df = score_documents(docs, is_train, model)
    *held_out_rows, shuffled_text_row = collect_dicts(scored_df.filter("held_out"))
    assert all(row["score"] > row["base_score"] for row in held_out_rows)
    assert shuffled_text_row["perplexity"] > 1.5 * held_out_rows[-1]["perplexity"]

    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 4)
    resharded_df = score_documents(
        docs.repartition(3), is_train, model, tokens_per_shard=700
    )
    assert_same_rows(collect_rows(resharded_df), collect_rows(scored_df))


def test_all_words_are_out_of_vocabulary_without_training_rows(spark):
    scored_df = score_documents(
        make_documents_from_texts(["ka lo"]), F.lit(False), FAST_PITMAN_YOR
    )
    assert collect_rows(scored_df) == [(0, True, 3, 0, 0, 0, 0, 1)]


def test_scores_match_closed_form_when_no_bigram_repeats(spark):
    docs = make_documents_from_texts(["ka lo mi", "lo ka"])
    is_train = F.col("doc_id") == 0
    unigram_prob = (
        1
        - FAST_PITMAN_YOR.root_discount
        + (FAST_PITMAN_YOR.root_strength + 4 * FAST_PITMAN_YOR.root_discount) / 5
    ) / (FAST_PITMAN_YOR.root_strength + 4)
    unseen_prob = (
        (FAST_PITMAN_YOR.strength + FAST_PITMAN_YOR.discount)
        * unigram_prob
        / (FAST_PITMAN_YOR.strength + 1)
    )
    seen_prob = unseen_prob + (1 - FAST_PITMAN_YOR.discount) / (
        FAST_PITMAN_YOR.strength + 1
    )
    scores = [
        score
        for _, score in collect_rows(
            score_documents(docs, is_train, FAST_PITMAN_YOR), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([4 * log10(seen_prob), 3 * log10(unseen_prob)])
