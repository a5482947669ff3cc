"""Tests for near-duplicate connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from playmeter.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_min_max_signatures,
    find_near_duplicates,
    compute_shingle_sets,
)
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def mutate_text(text: str, seed: int, num_edits: int, choices: int = 10**9) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        edit_rng = random.Random(rng.randrange(choices))
        words[edit_rng.randrange(len(words))] = f"new{edit_rng.random()}"
    return " ".join(words)


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            left
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
            and components[a] is not components[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[n]), min_ids[n], doc_id == min_ids[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def make_corpus() -> list[tuple]:
    unique_words = [f"u{i}" for i in range(400)]
    return [
        # Clusters where most edges bypass the minimum ID and many variants fall below the similarity threshold.
        *((n, mutate_text(generate_text(1, 120), n, 4 - n % 5)) for n in range(250)),
        *(
            (300 + n, mutate_text(generate_text(2, 90), n, 3, choices=9))
            for n in range(60)
        ),
        # A transitive chain whose endpoints share no shingles.
        *(
            (400 + n * 7 % 40, " ".join(unique_words[n * 4 : n * 4 + 62]))
            for n in range(40)
        ),
        # With three-word shingles, Jaccard similarity is 17/20 for IDs 500 and 501, and 16/19 for 502 and 503.
        (500, " ".join(unique_words[300:322])),
        (501, " ".join(unique_words[300:319])),
        (501, " ".join(unique_words[300:319])),
        (502, " ".join(unique_words[340:361])),
        (503, " ".join(unique_words[340:358])),
        (510, "Two WORDS"),
        (511, "two\nwords "),
        (511, "two\nwords "),
        (512, "two"),
        (513, "É"),
        (514, "é"),
        (None, generate_text(1, 120)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 85, block_shingles=3_000), SimilarityConfig()]
)
def test_components_match_brute_force(spark, similarity):
    expected = brute_force_near_duplicates(
        make_corpus(), similarity.shingle_words, similarity.percent
    )
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, make_corpus()), similarity)
    ) == to_multiset(expected)


def test_handles_heavily_duplicated_component_member_without_broadcast(
    spark, beyond_broadcast
):
    rows = [(n, mutate_text(generate_text(n % 40, 200), n, 1)) for n in range(120)]
    rows += [(1000 + n, rows[47][1]) for n in range(60)]
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(brute_force_near_duplicates(rows, 5, 80))


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 200)
    docs_df = make_documents_df(
        spark,
        [(2, text), (1, mutate_text(text, 1, 1)), (3, "x"), (3, "x"), (4, ""), (5, "")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_min_max_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"p{pair}-{n}" for n in range(start, start + 3))
        for pair in range(2000)
        for start in (0, 1)
    ]
    signatures = compute_min_max_signatures(
        compute_shingle_sets(pa.array(texts), 1), permutations=32
    )
    matches = signatures[::2] == signatures[1::2]
    assert (matches[:, :32].mean(), matches[:, 32:].mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.8 * (0.5 * 0.5 / 64)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
