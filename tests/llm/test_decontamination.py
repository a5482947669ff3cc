"""Tests for greedy string tiling and benchmark contamination detection against a brute-force reference."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmeter.llm import decontamination
from playmeter.llm.decontamination import (
    OverlapConfig,
    find_benchmark_matches,
    summarize_contamination,
    drop_contaminated,
)
from playmeter.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def naive_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p: int, t: int) -> int:
        can_match = p < len(pattern) and t < len(text) and pattern[p] is not None
        return (
            1 + get_match_length(p + 1, t + 1)
            if can_match and pattern[p] == text[t]
            else 0
        )

    while True:
        matches = (
            (-get_match_length(p, t), p, t)
            for p, t in product(range(len(pattern)), range(len(text)))
        )
        neg_length, p, t = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((p, t, -neg_length))


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.sampled_from([-1, 0, 1, 1, None]), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_naive_implementation(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == naive_greedy_tiling(
        pattern, text, min_length
    )


def test_flags_copied_reordered_and_reformatted_items_but_not_clean_rows(spark):
    item_words = generate_text(1, 40).split()
    chunks = [" ".join(item_words[start : start + 5]) for start in range(0, 40, 5)]
    rows = [
        (1, f"{generate_text(2, 30_000)} {' '.join(item_words)}"),
        (2, " and so ".join(reversed(chunks))),
        (3, " - ".join(f"«{word.upper()}»," for word in item_words)),
        (4, " ".join(item_words[:20])),
        (5, " ".join(item_words[:19] * 5)),
        (6, " ".join(reversed(item_words))),
        (None, " ".join(item_words)),
        (4, " ".join(item_words[:20])),
        *make_edge_case_rows(),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (8, " ".join(item_words)),
            (7, " ".join(item_words)),
            (7, " ".join(item_words)),
            (9, None),
            (None, "one"),
        ],
    )
    results = summarize_contamination(
        make_documents_df(spark, rows), benchmark_df
    ).collect()
    assert len(results) == len(rows)
    assert to_multiset(
        (r.doc_id, r.n_items, r.item_id, r.coverage, len(r.tiles))
        for r in results
        if r.contaminated
    ) == to_multiset(
        [
            (1, 2, 7, 1, 1),
            (2, 2, 7, 1, 8),
            (3, 2, 7, 1, 1),
            (4, 2, 7, 0.5, 1),
            (4, 2, 7, 0.5, 1),
            (None, 2, 7, 1, 1),
        ]
    )
    assert {row[2:] for row in results if not row.contaminated} == {
        (0, None, None, None)
    }
    assert [tuple(row.tiles[0]) for row in results if row.doc_id == 1] == [
        (0, 30_000, 40)
    ]


@pytest.mark.parametrize(("bitmap_blocks", "stock_uses"), [(1 << 20, 32), (1, 3)])
def test_bitmap_and_stock_phrase_filters_have_no_false_negatives(
    spark, monkeypatch, bitmap_blocks, stock_uses
):
    monkeypatch.setattr(decontamination, "BITMAP_BLOCKS", bitmap_blocks)
    monkeypatch.setattr(decontamination, "STOCK_PHRASE_USES", stock_uses)
    rows = [(n, generate_text(n, n, 4)) for n in range(50)]
    items = [(n, generate_text(-n - 99, 2 + n, 4)) for n in range(18)]
    expected = []
    for (doc_id, text), (item_id, item_text) in product(rows, items):
        tiles = naive_greedy_tiling(item_text.split(), text.split(), 3)
        if sum(length for _, _, length in tiles) / len(item_text.split()) >= 0.6:
            expected.append((doc_id, item_id, *tiles))
    results = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        OverlapConfig(3, 0.6),
    ).collect()
    assert 50 < len(expected) < 600
    assert to_multiset(
        (row.doc_id, row.item_id, *map(tuple, row.tiles)) for row in results
    ) == to_multiset(expected)


def test_empty_benchmark_preserves_all_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, []))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    assert summarize_contamination(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, generate_text(1, 20))]),
    ).isEmpty()
