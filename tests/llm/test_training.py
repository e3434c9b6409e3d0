"""Tests for size-limited sampling of training documents."""

import pytest
from pyspark.sql import functions as F

from riskframe.llm.training import sample_labeled_documents
from tests.comparing import collect_rows
from tests.llm.corpora import make_labels, make_documents_from_texts

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("max_documents", "max_chars", "size"), [(7, 999, 7), (99, 25, 5)]
)
def test_sample_respects_size_limits_and_is_independent_of_partitioning(
    max_documents, max_chars, size
):
    docs_df = make_documents_from_texts(f"{n:05}" for n in range(50))
    labels_df = make_labels([1] * 50)
    samples = [
        collect_rows(
            sample_labeled_documents(
                df, labels_df, max_documents, F.length("text"), max_chars
            )
        )
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == size


def test_sample_deduplicates_texts_and_uses_majority_label():
    docs_df = make_documents_from_texts(["a", "a", "a", "b", "b", None, "unlabelled"])
    sample_df = sample_labeled_documents(
        docs_df, make_labels([0, 0, 1, 0, 1, 0, None]), 99, F.length("text"), 99
    )
    assert collect_rows(sample_df, "text", "label") == [("", 0), ("a", 0), ("b", 1)]
