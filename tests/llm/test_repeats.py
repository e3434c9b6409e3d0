"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import blocks
from riskframe.llm.repeats import find_repeats, remove_repeats
from riskframe.llm.suffixes import group_equal_prefixes
from tests.comparing import collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents,
    sort_rows,
    make_documents_from_texts,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40), st.integers(1, 20))
def test_group_equal_prefixes_returns_repeated_windows_in_sorted_order(
    byte_values, depth
):
    text = bytes(byte_values * 2)
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    suffixes, group_starts = group_equal_prefixes(
        np.frombuffer(text, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[suffix] for suffix in suffixes] == repeated
    assert [windows[suffix] for suffix in suffixes[group_starts]] == sorted(
        set(repeated)
    )


def reference_repeated_spans(rows, length):
    seen_windows = set()
    for doc_id, doc_rows in groupby(sort_rows(rows), lambda row: row[0]):
        doc_windows = set()
        for text_bytes in ((text or "").encode() for _, text in doc_rows):
            repeat_mask = bytearray(len(text_bytes))
            for start in range(len(text_bytes) - length + 1):
                doc_windows.add(window := text_bytes[start : start + length])
                if window in seen_windows:
                    repeat_mask[start : start + length] = b"x" * length
            spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
            deduplicated = bytes(
                byte
                for byte, is_repeat in zip(text_bytes, repeat_mask)
                if not is_repeat
            )
            yield doc_id, [start for start, _ in spans], [
                end for _, end in spans
            ], deduplicated
        seen_windows |= doc_windows


def assert_matches_reference(repeats_df, rows, length):
    spans = collect_rows(repeats_df, "doc_id", "spans.start", "spans.end", "kept")
    assert spans == sort_rows(reference_repeated_spans(rows, length))


@pytest.mark.parametrize(
    ("length", "runs_per_bucket"),
    [(50, 2**17), (50, 40), (21, 100), (12, 2_000), (3, 2_000)],
)
def test_find_repeats_matches_brute_force_on_skewed_corpus(
    spark, monkeypatch, length, runs_per_bucket
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 20)
    rng = Random(length)
    fragments = [random_text(rng, rng.randint(1, 25)) for _ in range(30)] + [
        "ab" * 45,
        "\x00" * 70,
    ]
    fragments += [fragments[0] + "é" * 20] * 15

    def sample_fragment():
        return rng.choice(fragments)[rng.randrange(8) :] + random_text(
            rng, rng.randrange(3)
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 6))) for _ in range(150)
    ]
    rows = [(rng.randrange(-60, 60), text) for text in texts + texts[:1] * 70]
    assert_matches_reference(
        find_repeats(make_documents(rows), length, runs_per_bucket), rows, length
    )


def test_find_repeats_matches_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows(40_000)
    rows += [
        (0, "a" * 50),
        (7, rows[-2][1][-90:]),
        (8, "a" * 49),
        (9, "ab" * 200),
        (9, "ab" * 200),
    ]
    repeats_df = find_repeats(with_conflicting_columns(make_documents(rows)))
    assert_matches_reference(repeats_df, rows, 50)
    assert_conflicting_columns_preserved(repeats_df, "spans", "kept")


def test_remove_repeats_respects_character_and_document_boundaries(spark):
    texts = ["éabcdè", "xy", "z©abcdéz", "èxyz", None, "éabcdè"]
    deduplicated = collect_rows(
        remove_repeats(make_documents_from_texts(texts).coalesce(1), length=4)
    )
    assert [text for _, text in deduplicated] == [
        "éabcdè",
        "xy",
        "zz",
        "èxyz",
        None,
        "",
    ]
