"""Tests for toxic passage detection, using synthetic text and made-up insults."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_labels,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "grobnika", "grobniken", "grobnikes", "zwerch"]


def reference_maximal_segments(scores, offset=0):
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_find_maximal_segments_matches_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def make_labelled_corpus(seed, size):
    rng = Random(seed)
    tokenized_texts = [
        random_text(rng, rng.randint(5, 200)).split() for _ in range(size)
    ]
    labels = [int(n % 6 == 0) for n in range(size)]
    for words, label in zip(tokenized_texts, labels):
        for _ in range(3 * label):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return [" ".join(words) for words in tokenized_texts], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_corpus(0, 400)
    return fit_toxicity(
        with_conflicting_columns(make_documents_from_texts(texts)), make_labels(labels)
    )


def test_classifies_held_out_documents(model):
    texts, labels = make_labelled_corpus(1, 300)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            drop_toxic(make_documents_from_texts(texts), model), "doc_id"
        )
    }
    assert len(retained_ids ^ {n for n, label in enumerate(labels) if not label}) <= 3


def test_finds_all_passages_in_long_text_regardless_of_case_or_inflection(model):
    filler = random_text(Random(2), 20_000)
    passages = ["GROBNIK, ka zwerch", "grobnikus", "Zwerch"]
    text = f"{passages[0]} {filler} 🚨 “{passages[1]}” {filler} {passages[2]}"
    (row,) = score_toxicity(make_documents_from_texts([text]), model).collect()
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert (
        row.passages[0].expected < row.passages[2].expected < 0.05 and row.score > 0.5
    )


def test_scores_every_edge_case_row(model):
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents(make_edge_case_rows())), model
    )
    rows = collect_rows(scored_df, "score", "passages")
    assert (
        rows == [(rows[0][0], [])] * len(make_edge_case_rows()) and 0 < rows[0][0] < 0.1
    )
    assert_conflicting_columns_preserved(scored_df, "score")
    assert score_toxicity(make_documents_from_texts([]), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [None, 0, 0, 0, 0, 0]], ids=["none", "only clean"]
)
def test_drops_no_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents(make_edge_case_rows(100))
    assert (
        drop_toxic(docs_df, fit_toxicity(docs_df, make_labels(labels))).count()
        == docs_df.count()
    )
