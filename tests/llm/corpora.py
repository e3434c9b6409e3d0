"""Builders for small test corpora. All text in these tests is synthetic, including toxic examples."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key _key findings label size draw score rank variant reused document path quota tokens epoch "
    "number cuts ids fingerprint component term weight sample hash line kept spans measures train"
).split()


def make_documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return make_df(
        "doc_id long, text string",
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
    )


def make_documents_from_texts(texts: Iterable[str | None]) -> DataFrame:
    return make_documents(enumerate(texts))


def make_labels(labels: Iterable[int | None]) -> DataFrame:
    rows = ({"doc_id": doc_id, "label": label} for doc_id, label in enumerate(labels))
    return make_df("doc_id long, label int", rows)


def random_text(rng: Random, num_words: int) -> str:
    """Generate text with a Zipf-like word frequency distribution."""
    syllables = ("ka", "lo", "mi", "ren", "su", "tö", "va", "é")

    def sample_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in f"{int(rng.paretovariate(0.3)):o}"[:5]
        )

    return " ".join(sample_word() for _ in range(num_words))


def make_edge_case_rows(
    long_text_length: int = 150_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank and very long texts; null, duplicate and extreme ids;
    and an exact duplicate row.
    """
    rng = Random(0)
    typical_text = random_text(rng, 60)
    other_text = random_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, typical_text),
        (4, typical_text),
        (5, other_text),
        (5, f"ÉCOLE İ\N{NO-BREAK SPACE}A\x1cB\x00 🚨 世界\n\n{typical_text.upper()}"),
        (None, other_text),
        (None, None),
        (-(2**63), "x"),
        (2**62, random_text(rng, long_text_length)),
        (6, "a" * long_text_length),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert result.select(*preserved_columns).distinct().collect() == [
        ("theirs",) * len(preserved_columns)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
