"""Tests for consistent weighted sampling against exact generalized Jaccard similarity."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_terms,
    estimate_jaccard,
    word_counts,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def similarity_to_first(fingerprints):
    first_fingerprint = F.lit(collect_rows(fingerprints)[0][1])
    similarities = fingerprints.select(
        "doc_id", estimate_jaccard(F.col("fingerprint"), first_fingerprint)
    )
    return [value for _, value in collect_rows(similarities)]


def test_collision_rate_approximates_generalized_jaccard_similarity():
    rng = Random(0)
    base_bag = Counter({f"t{n}": rng.lognormvariate(0, 2) for n in range(40)})
    bags = [
        base_bag,
        Counter({term: weight * 3 for term, weight in base_bag.items()}),
        Counter({term: weight * 0.9 for term, weight in base_bag.items()}),
        Counter({term: rng.lognormvariate(0, 2) for term in base_bag}),
        Counter(dict.fromkeys(base_bag, 1.0)),
        base_bag + Counter(other=base_bag.total()),
        Counter(other=0.001),
    ]
    bags_df = make_df(
        "doc_id long, bag array<struct<term string, weight double>>",
        (
            {"doc_id": doc_id, "bag": list(bag.items())}
            for doc_id, bag in enumerate(bags)
        ),
    )
    estimates = similarity_to_first(
        fingerprint_terms(bags_df, ["doc_id"], F.col("bag"), samples=4096)
    )
    expected = [(base_bag & bag).total() / (base_bag | bag).total() for bag in bags]
    assert estimates == pytest.approx(expected, abs=0.025)


def test_words_are_weighted_by_term_frequency():
    text = random_text(Random(1), 500)
    ((weights,),) = collect_rows(
        make_documents_from_texts([f"{text}\n{text.upper()}"]).select(
            word_counts()["weight"]
        )
    )
    assert sorted(weights) == sorted(
        2 * count for count in Counter(text.split()).values()
    )


def test_fingerprints_ignore_word_order_and_do_not_truncate_text():
    long_text = random_text(Random(2), 30_000)
    texts = [
        long_text,
        " ".join(reversed(long_text.split())),
        long_text + " end" * 30_000,
        "",
        None,
        " \n",
    ]
    fingerprints = fingerprint_documents(make_documents_from_texts(texts))
    assert similarity_to_first(fingerprints) == pytest.approx(
        [1, 1, 0.5, 0, 0, 0], abs=0.15
    )
    assert fingerprints.select("fingerprint").distinct().count() == 3


def test_edge_case_rows_get_one_fingerprint_per_id_without_python_udfs():
    fingerprints = fingerprint_documents(
        with_conflicting_columns(make_documents(make_edge_case_rows()))
    )
    actual = dict(collect_rows(fingerprints))
    assert actual.keys() == dict(make_edge_case_rows()).keys() and set(
        map(len, actual.values())
    ) == {256}
    assert "Python" not in fingerprints._jdf.queryExecution().toString()
    assert fingerprint_documents(make_documents_from_texts([])).isEmpty()
