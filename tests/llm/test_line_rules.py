"""Tests for boilerplate line removal and text metrics."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.llm.line_rules import (
    LineLimits,
    apply_quality_rules,
    remove_frequent_lines,
    text_metrics,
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


def reference_text_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference():
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "b# ", "\r\n", "🚨<\x0b"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)] + [
        "a " * 8,
        "a " * 9,
    ]
    rows = make_edge_case_rows(20_000) + list(enumerate(texts))
    metrics_df = make_documents(rows).select("doc_id", text_metrics().alias("all"))
    expected = [(doc_id, *reference_text_metrics(text or "")) for doc_id, text in rows]
    assert collect_rows(metrics_df, "doc_id", "all.*") == sort_rows(expected)


def run_frequent_line_filter(rows, limits):
    columns = ("doc_id", "host", "text")
    docs = make_df(
        "doc_id long, host string, text string",
        (dict(zip(columns, row)) for row in rows),
    )
    return collect_rows(remove_frequent_lines(docs, limits=limits).drop("host"))


@pytest.mark.usefixtures("no_broadcasts")
def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents():
    rows = [
        (1, None, "Page 1 of 9\nthe first story is long enough\n\n---"),
        (
            2,
            None,
            "a second story, also long enough\n  PAGE 22, of 30!\r\n---\npage 3 of 4",
        ),
        (3, None, "page 5 of 6\nbrief\n---"),
        (4, "other", "Page 1 of 9"),
    ]
    assert run_frequent_line_filter(rows, LineLimits(max_documents=2)) == [
        (1, "the first story is long enough\n\n---", [0], True),
        (2, "a second story, also long enough\n---", [1, 3], True),
        (3, "brief\n---", [0], False),
        (4, "Page 1 of 9", [], True),
    ]


def test_repeated_lines_within_a_document_and_duplicate_rows_count_once():
    rows = [(1, "a", "menu\nmenu\nmenu")] * 3 + [(2, "a", "menu")]
    assert [
        row[2:] for row in run_frequent_line_filter(rows, LineLimits(max_documents=2))
    ] == [([], True)] * 4


def test_line_on_large_host_is_removed_only_above_max_share():
    rows = [
        (n, "a", "menu" if n < 6 else "quote" if n < 9 else "x" * n) for n in range(20)
    ]
    results = run_frequent_line_filter(
        rows, LineLimits(max_documents=2, max_share=0.25)
    )
    assert [doc_id for doc_id, *_, is_retained in results if not is_retained] == list(
        range(6)
    )


def test_quality_rules_evaluate_every_edge_case_row_without_python_udfs():
    docs = with_conflicting_columns(make_documents(make_edge_case_rows(100)))
    result = apply_quality_rules(docs, host=F.lit("one"))
    assert collect_rows(result, "doc_id", "text") == sort_rows(make_edge_case_rows(100))
    assert collect_rows(result.filter("kept"), "doc_id") == [
        (4,),
        (4,),
        (5,),
        (5,),
        (2**62,),
        (None,),
    ]
    assert_conflicting_columns_preserved(result, "kept", "measures")
    assert "Python" not in result._jdf.queryExecution().toString()
