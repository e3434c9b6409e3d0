"""Tests for BPE encoding in overlapping chunks against tiktoken, and for round-trip decoding."""

from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.bpe import decode, encode
from riskframe.llm.bpe_ranks import ID, Vocabulary
from riskframe.llm.queries import load_corpus_vocabulary
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_documents_from_texts,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_tiktoken_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks, vocabulary.pattern)


def test_short_and_long_piece_merges_match_tiktoken(vocabulary):
    encode_single_piece = make_tiktoken_encoder(vocabulary.ranks, "(?s).+")

    @settings(database=None, deadline=None, max_examples=60)
    @given(st.sets(st.text("aeinst =é世🚨", min_size=1, max_size=70)))
    def assert_matches_tiktoken(pieces):
        encoded = vocabulary.encode_pieces(pieces)
        actual = {
            piece: np.frombuffer(ids, ID).tolist() for piece, ids in encoded.items()
        }
        assert actual == {piece: encode_single_piece(piece) for piece in pieces}

    assert_matches_tiktoken()


def test_in_vocabulary_piece_is_encoded_without_intermediate_merges():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    )
    assert np.frombuffer(vocabulary.encode_pieces(["abc"])["abc"], ID).tolist() == [256]


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (7, 5), (40, 24)])
def test_chunked_encoding_matches_full_text_encoding(
    vocabulary, expected_ids, chunk, overlap
):
    rng = Random(chunk)
    fragments = [
        "'",
        "'ll",
        "'s",
        "l",
        "re",
        " ",
        "  ",
        "\n",
        "\r\n",
        "12",
        "!",
        "é",
        "🚨",
        " the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [f"{text}{char * 90}{text}" for text, char in zip(texts, "a 7!\n")]
    encoded_df = encode(make_documents_from_texts(texts), vocabulary, chunk, overlap)
    assert collect_rows(encoded_df) == list(enumerate(map(expected_ids, texts)))


def test_chunked_encoding_is_exact_when_pattern_never_resynchronizes(vocabulary):
    pattern = r"\d{1,3}|\D"
    text = "a b c d e f g h i j k" + "1234567" * 30
    encoded_df = encode(
        make_documents_from_texts([text]), Vocabulary(vocabulary.ranks, pattern), 10, 10
    )
    assert collect_rows(encoded_df) == [
        (0, make_tiktoken_encoder(vocabulary.ranks, pattern)(text))
    ]


def test_edge_case_rows_round_trip_without_truncation(vocabulary, expected_ids):
    rows = make_edge_case_rows(50_000)
    rows += [rows[-2], (None, rows[-2][1]), (7, "<|endoftext|>")]
    encoded_df = encode(with_conflicting_columns(make_documents(rows)), vocabulary)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_rows(encoded_df.select("*", decode("ids", vocabulary))) == sort_rows(
        expected
    )
    assert encode(make_documents_from_texts([]), vocabulary).isEmpty()


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(vocabulary):
    id_lists = [[vocabulary.ranks[b"\xc3"]], [], None, [5, None], [-1], [10**6]]
    ids_df = make_df(
        "n int, ids array<int>",
        ({"n": n, "ids": ids} for n, ids in enumerate(id_lists)),
    )
    decoded = collect_rows(ids_df.coalesce(1).select("n", decode("ids", vocabulary)))
    assert [value for _, value in decoded] == [b"\xc3", b"", None, None, None, None]
