"""Tests for SentencePiece tokenization: library parity, brute-force comparison and round trips."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playmeter.llm.pieces import DEFAULT_MODEL, decode, encode
from playmeter.llm.viterbi import Segmenter, Vocabulary
from playmeter.sources.inline import create_local_df
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)

UNIGRAMS = {
    "a": -2.0,
    "b": -2.5,
    "c": -3.0,
    "ab": -3.25,
    "bc": -6.0,
    "abc": -7.0,
    "ca": -3.5,
    "bab": -4.0,
    "aa": -4.5,
}


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def make_unigram_segmenter() -> Segmenter:
    pieces = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(UNIGRAMS.items())
    }
    return Segmenter(Vocabulary(pieces, byte_ids=(), unknown_id=-1, by_merges=False))


def compute_best_score(word: str) -> float:
    prefixes = (piece for piece in UNIGRAMS if word.startswith(piece))
    return max(
        (
            UNIGRAMS[prefix] + compute_best_score(word[len(prefix) :])
            for prefix in prefixes
        ),
        default=0,
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.sets(st.text("abc", max_size=9), max_size=12))
def test_unigram_segmentation_is_optimal_with_one_state_per_prefix(words):
    segmenter = make_unigram_segmenter()
    pieces = list(UNIGRAMS)
    for word, token_ids in zip(
        sorted(words), list(segmenter.segment(sorted(words))), strict=True
    ):
        assert "".join(pieces[token_id] for token_id in token_ids) == word
        assert sum(
            UNIGRAMS[pieces[token_id]] for token_id in token_ids
        ) == compute_best_score(word)
    assert segmenter.states == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_consecutive_unknown_characters_map_to_one_token_without_byte_fallback():
    assert list(make_unigram_segmenter().segment(["abxyc"])) == [[3, -1, 2]]


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, data_root):
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        *"a aa in the = -- ); 1 é 語 𝔘 😀 <s>".split(),
    ]
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts = [
        *sample_texts,
        *("".join(rng.choices(fragments, k=n % 30)) for n in range(600)),
        "ab" * 50_000,
        "<0x41>",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = encode(make_documents_df(spark, rows))
    results = encoded_df.collect()
    assert to_multiset((row.doc_id, *row.token_ids) for row in results) == to_multiset(
        (n, *library.encode(t or "")) for n, t in rows
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in results)
    assert to_multiset(decode(encoded_df)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_batch_without_words_produces_no_tokens(spark):
    assert [
        tuple(row) for row in encode(make_documents_df(spark, [(1, None)])).collect()
    ] == [(1, [], 0, True)]


def test_literal_whitespace_marker_is_reported_as_failed_round_trip(spark, library):
    [row] = encode(make_documents_df(spark, [(1, "a▁b")])).collect()
    assert (row.token_ids, row.round_trip) == (library.encode("a▁b"), False)


def test_decode_handles_null_special_and_invalid_token_ids(spark, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([library.unk_id()])
    sequences = [
        None,
        [],
        [library.bos_id(), *word_ids, library.eos_id()],
        [*word_ids, None, -5, 10**6],
        [library["<0xFF>"]],
    ]
    decoded_df = decode(
        create_local_df(
            spark, enumerate(sequences), "doc_id long, token_ids array<int>"
        )
    ).orderBy("doc_id")
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        "word" + unknown_text * 3,
        "\ufffd",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(make_documents_df(spark, []))).isEmpty()
