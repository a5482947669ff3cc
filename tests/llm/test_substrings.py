"""Tests for substring deduplication and the FM-index against brute-force references."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmeter.llm.fm_index import FMIndex
from playmeter.llm.substrings import remove_repeated_substrings
from playmeter.llm.words import sizes_to_offsets
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=14)
PASSAGES = st.lists(st.tuples(SYMBOLS, st.booleans()), min_size=1, max_size=6)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_indices = {
            i + offset
            for i, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(w for i, w in enumerate(words) if i not in removed_indices),
            )
        )
    return result


@settings(max_examples=150, deadline=None, database=None)
@given(PASSAGES, st.integers(1, 3))
def test_matching_statistics_match_brute_force(passages, min_occurrences):
    texts = ["".join(map(str, symbols)) for symbols, _ in passages]

    def count_occurrences(substring: str) -> int:
        counts = [
            sum(text.startswith(substring, start) for start in range(len(text)))
            for text in texts
        ]
        return sum(
            count * (1 + is_repeated)
            for count, (_, is_repeated) in zip(counts, passages, strict=True)
        )

    symbols = np.concatenate([symbols for symbols, _ in passages])
    offsets = sizes_to_offsets(list(map(len, texts)))
    index = FMIndex(
        symbols, offsets, np.array([is_repeated for _, is_repeated in passages])
    )
    assert index.matching_statistics(symbols, offsets, min_occurrences).tolist() == [
        sum(
            count_occurrences(text[start:end]) >= min_occurrences
            for end in range(start + 1, len(text) + 1)
        )
        for text in texts
        for start in range(len(text))
    ]


def test_removes_all_and_only_repeats_meeting_min_length(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    boilerplate = generate_text(3, 60)
    rows = [
        (1, f"{generate_text(10, 20)} {at_threshold} {generate_text(11, 20)}"),
        (2, at_threshold.replace(" ", "\n\t")),
        (3, f"{below_threshold} a"),
        (4, f"{below_threshold} A"),
        (5, f"{generate_text(12, 40)} between {generate_text(12, 40)}"),
        (6, "same " * 35),
        (7, "echo " * 36),
        (8, f"{generate_text(13, 9)} {'tick tock ' * 300}{generate_text(14, 9)}"),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, n)} {boilerplate} {generate_text(200 + n, 15)}",
            )
            for n in range(80)
        ),
        *make_edge_case_rows(),
    ]
    results = remove_repeated_substrings(
        make_documents_df(spark, rows), shard_words=2_000
    ).collect()
    assert to_multiset(row[:4] for row in results) == to_multiset(
        brute_force_substring_dedup(rows, 35)
    )
    removed_spans = {row.doc_id: list(map(tuple, row.removed)) for row in results}
    assert (removed_spans[1], removed_spans[3], removed_spans[5], removed_spans[6]) == (
        [(20, 55)],
        [],
        [(0, 40), (41, 81)],
        [],
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "shard_words"), [(1, 3000, 500), (11, 2, 5_000)]
)
def test_dense_random_repeats_match_brute_force(spark, window, vocabulary, shard_words):
    rows = [(n, generate_text(n, n, vocabulary)) for n in range(60)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), window, shard_words
    ).drop("removed")
    assert to_multiset(result_df) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()
