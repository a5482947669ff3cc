"""Greedy string tiling for a pair of token sequences.

Implements Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin
Matching" (1993). ``None`` tokens are treated as marked: no tile covers or crosses them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

FIRST_SEARCH_LENGTH = 32
BASE = 1_000_003
MODULUS = (1 << 61) - 1

Tokens = Sequence[int | None]


def greedy_tiles(
    pattern: Tokens, text: Tokens, min_length: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length) tuples, longest first.

    Tiles never overlap. Ties on length are broken by the earliest start in the pattern,
    then by the earliest start in the text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_length, FIRST_SEARCH_LENGTH)
    while True:
        length, matches = _find_longest_matches(pattern, text, search_length)
        if not matches:
            if search_length == min_length:
                return tiles
            search_length = max(min_length, search_length // 2)
        for pattern_start, text_start in sorted(matches):
            if (
                None
                not in pattern[pattern_start : pattern_start + length]
                + text[text_start : text_start + length]
            ):
                pattern[pattern_start : pattern_start + length] = text[
                    text_start : text_start + length
                ] = [None] * length
                tiles.append((pattern_start, text_start, length))


def _find_longest_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the length and start positions of the longest unmarked matches of at least ``search_length`` tokens."""
    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(start)
    best_length, matches = search_length, []
    for text_start, hash_value in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(hash_value, ()):
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            if max_length < best_length:
                break
            length = 0
            while (
                length < max_length
                and pattern[pattern_start + length]
                == text[text_start + length]
                is not None
            ):
                length += 1
            if length > best_length:
                best_length, matches = length, []
            if length == best_length:
                matches.append((pattern_start, text_start))
    return best_length, matches


def _rolling_hashes(tokens: Tokens, size: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of each window of ``size`` unmarked tokens."""
    outgoing_weight = pow(BASE, size, MODULUS)
    hash_value = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * BASE
            + token
            - (tokens[position - size] * outgoing_weight if run_length > size else 0)
        ) % MODULUS
        if run_length >= size:
            yield position - size + 1, hash_value
