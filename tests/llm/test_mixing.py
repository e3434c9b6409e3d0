"""Tests for hierarchical token budgets and seeded per-epoch sampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.llm.documents import document_key
from riskframe.llm.mixing import (
    MixtureLevel,
    Mixture,
    _epoch_sort_key,
    compute_leaf_budgets,
    mix_sources,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

LEVELS = (
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, "books/en": 1}),
    MixtureLevel("source"),
)
LEAVES = ("web/en/a", "web/en/b", "web/de/c", "books/en/d", "books/de/e")


@pytest.mark.parametrize(
    ("available", "epochs", "expected"),
    [
        ([999] * 5, 1, [300, 300, 300, 150, 150]),
        ([100, 999, 999, 999, 999], 1, [100, 500, 300, 150, 150]),
        ([50, 100, 999, 999, 999], 2, [100, 200, 600, 150, 150]),
        ([100, 200, 100, 999, 50], 1, [100, 200, 100, 750, 50]),
        ([10, 20, 30, 40, 50], 1.5, [15, 30, 45, 60, 75]),
    ],
    ids=[
        "no shortage",
        "to a sibling",
        "to an uncle",
        "to another domain",
        "more than there is",
    ],
)
def test_budget_shortfall_is_redistributed_to_siblings_before_ancestors(
    available, epochs, expected
):
    token_counts = dict(zip(LEAVES, available)) | {"spam/en/f": 999, "web/fr/empty": 0}
    leaves = make_df(
        "path array<string>, tokens long",
        (
            {"path": path.split("/"), "tokens": tokens}
            for path, tokens in token_counts.items()
        ),
    )
    budgets = collect_rows(
        compute_leaf_budgets(leaves, Mixture(LEVELS, tokens=1_200, max_epochs=epochs))
    )
    assert {"/".join(path): budget for path, _, budget in budgets} == dict(
        zip(LEAVES, expected)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met():
    rng = Random(0)
    sources = rng.choices(["hot", "small", None], [20, 2, 1], k=3_000)
    docs = make_df(
        "doc_id long, text string, source string",
        (
            {"doc_id": doc_id, "text": "w " * (doc_id % 9), "source": source}
            for doc_id, source in enumerate(sources)
        ),
    )
    budgets = {"hot": 4_000, "small": 2_500, None: 500}
    weights = {source or "": budget for source, budget in budgets.items()}
    mixture = Mixture(
        [MixtureLevel("source", weights)], sum(budgets.values()), max_epochs=4, seed=7
    )

    epochs_df = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
    sort_key = _epoch_sort_key(
        F.xxhash64(document_key()), F.col("epoch").cast("long"), mixture.seed
    )
    expected, tokens_used = [], Counter()
    for epoch, _, doc_id, source in collect_rows(
        epochs_df.select("epoch", sort_key, "doc_id", "source")
    ):
        if tokens_used[source] < budgets[source]:
            expected.append((doc_id, epoch))
            tokens_used[source] += doc_id % 9
    assert collect_rows(
        mix_sources(docs.repartition(5), mixture), "doc_id", "epoch"
    ) == sorted(expected)


def test_edge_case_rows_appear_in_every_full_epoch():
    docs = with_conflicting_columns(make_documents(make_edge_case_rows()))
    mixture = Mixture([MixtureLevel(F.lit(None))], share=2, max_epochs=2)
    mixed_df = mix_sources(docs, mixture)
    expected = [(*row, epoch) for row in make_edge_case_rows() for epoch in (0, 1)]
    assert collect_rows(mixed_df, "doc_id", "text", "epoch") == sort_rows(expected)
    assert_conflicting_columns_preserved(mixed_df, "epoch")


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture([MixtureLevel("source", {"a": -1})])
