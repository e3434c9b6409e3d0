"""Tests for the line-level CRF quality model, using synthetic clean and corrupted text."""

from itertools import product
from random import Random

import numpy as np
import pytest

from riskframe.llm.quality import fit_quality, forward_backward, score_quality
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


@pytest.mark.parametrize("stickiness", [-1.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(stickiness):
    scores = np.random.default_rng(0).normal(0, 2, 9)
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    label_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    same_label_counts = (label_sequences == np.roll(label_sequences, 1, axis=1))[
        :, has_previous
    ].sum(axis=1)
    weights = np.exp(label_sequences @ scores + stickiness * same_label_counts)

    marginals, expected_same_label_count, log_z = forward_backward(
        scores, has_previous, stickiness
    )
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert expected_same_label_count == pytest.approx(
        weights @ same_label_counts / weights.sum()
    )
    assert log_z == pytest.approx(np.log(weights.sum()))


def random_line(rng, is_clean):
    words = random_text(rng, rng.randint(8, 30))
    if is_clean:
        return f"{words.capitalize()}."
    return rng.choice([words.replace(" ", " | "), words.upper().replace(" ", "!! ")])


def make_labelled_corpus(seed, size):
    rng = Random(seed)
    labels = [int(n % 4 > 0) for n in range(size)]
    return [
        "\n".join(random_line(rng, label) for _ in range(rng.randint(1, 9)))
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_corpus(0, 200)
    return fit_quality(
        with_conflicting_columns(make_documents_from_texts(texts)), make_labels(labels)
    )


def test_classifies_held_out_documents(model):
    texts, labels = make_labelled_corpus(1, 200)
    scores = collect_rows(
        score_quality(make_documents_from_texts(texts), model), "doc_id", "score"
    )
    assert [round(score) for _, score in scores] == labels


def test_mixed_document_gets_per_line_labels_and_length_weighted_score(model):
    rng, labels = Random(2), [1, 1, 1, 0, 0, 0, 1, 1]
    lines = [random_line(rng, label) for label in labels]
    text = " \r\n\n".join(lines)
    (row,) = score_quality(make_documents_from_texts([text]), model).collect()
    assert [
        (text[line.start : line.end], round(line.good)) for line in row.lines
    ] == list(zip(lines, labels))
    lengths = list(map(len, lines))
    assert row.score == pytest.approx(
        np.average([line.good for line in row.lines], weights=lengths)
    )


def test_ambiguous_line_scores_higher_with_clean_neighbours(model):
    texts = [
        f"{random_line(Random(3), label)}\nka lo | mi su va\n{random_line(Random(4), label)}"
        for label in (0, 1)
    ]
    scored_df = score_quality(make_documents_from_texts(texts), model)
    (_, corrupted_doc_lines), (_, clean_doc_lines) = collect_rows(
        scored_df, "doc_id", "lines"
    )
    assert clean_doc_lines[1]["good"] > corrupted_doc_lines[1]["good"]


def test_scores_every_edge_case_row(model):
    rows = [*make_edge_case_rows(), (7, "Ka lo.\n" * 100_000)]
    scored_df = score_quality(with_conflicting_columns(make_documents(rows)), model)
    scores = collect_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert_conflicting_columns_preserved(scored_df, "score")
    assert score_quality(make_documents_from_texts([]), model).isEmpty()


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality(make_documents_from_texts([]), make_labels([]))
    assert collect_rows(
        score_quality(make_documents_from_texts(["ka\nlo"]), model), "score"
    ) == [(0.5,)]
