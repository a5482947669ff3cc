"""Segment words with a SentencePiece vocabulary, reusing Viterbi states across common prefixes.

Iterating over sorted words is equivalent to a depth-first traversal of a trie. A prefix's Viterbi state
depends only on that prefix, so the states along the current path are kept on a stack, and each word
computes only the states after the prefix it shares with the previous word.

For unigram models, the best path maximizes the sum of log-probabilities. BPE scores are merge priorities
and cannot be meaningfully summed. Instead, two pieces may be adjacent only if running BPE on their combined
characters reproduces that pair. Exactly one path satisfies this for every pair: the BPE segmentation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import sentencepiece

WORD_BOUNDARY_MARKER = "▁"
MAX_CACHE_ENTRIES = 400_000

# Sentinel piece id for the start of a word and for unknown characters.
_NONE = -1

# Viterbi state for a prefix: (last piece length, last piece id, path score).
Step = tuple[int, int, float]


@dataclass(frozen=True)
class Vocabulary:
    """Regular ``pieces`` with their ids and scores, plus fallback ids for out-of-vocabulary characters."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    by_merges: bool

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> "Vocabulary":
        """Build a vocabulary from a unigram or BPE model. Raise ValueError if a piece crosses a word boundary."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i): (i, model.get_score(i))
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if multiword_piece := next(
            (
                piece
                for piece in pieces
                if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            ),
            None,
        ):
            raise ValueError(f"the piece {multiword_piece!r} spans two words")
        return cls(
            pieces,
            tuple(filter(model.is_byte, ids)),
            model.unk_id(),
            by_merges=not _is_unigram_model(model),
        )


def _is_unigram_model(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support; the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


class _BoundedCache(dict):
    """Memoization cache that computes values on demand and is cleared when it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Segments words that carry boundary markers. ``states`` counts the trie nodes computed so far."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = vocabulary.pieces
        self._spelling = {
            piece_id: piece for piece, (piece_id, _) in self._pieces.items()
        } | {_NONE: ""}
        self._beginnings = {
            piece[:end] for piece in self._pieces for end in range(len(piece) + 1)
        }
        self._unknown_score = min(score for _, score in self._pieces.values()) - 10
        self._ending_with, self._after = _BoundedCache(
            self._pieces_ending
        ), _BoundedCache(self._advanced)
        self._stable = _BoundedCache(self._is_stable)
        self.states = 0

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids for each word. Sorted input reuses the states of common prefixes."""
        select_step = (
            self._merged_step if self._vocabulary.by_merges else self._likeliest_step
        )
        suffixes = [""]
        steps = [(0, _NONE, 0.0)]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_length += 1
            del suffixes[prefix_length + 1 :], steps[prefix_length + 1 :]
            for char in word[prefix_length:]:
                suffix, candidates = self._after[suffixes[-1] + char]
                suffixes.append(suffix)
                steps.append(select_step(candidates, steps))
            self.states += len(word) - prefix_length
            prev_word = word
            yield self._traced_back(word, steps)

    def _advanced(self, text: str) -> tuple[str, list[Step]]:
        """Return the longest suffix of ``text`` that is a prefix of some piece, and the pieces ``text`` ends with."""
        while text not in self._beginnings:
            text = text[1:]
        return self._ending_with[text]

    def _pieces_ending(self, text: str) -> tuple[str, list[Step]]:
        suffixes = (text[start:] for start in range(len(text)))
        return text, [
            (len(suffix), *self._pieces[suffix])
            for suffix in suffixes
            if suffix in self._pieces
        ]

    def _likeliest_step(self, candidates: list[Step], steps: list[Step]) -> Step:
        best = 0, _NONE, -math.inf
        is_known = candidates and candidates[-1][0] == 1
        for length, piece_id, score in (
            candidates if is_known else [*candidates, (1, _NONE, self._unknown_score)]
        ):
            if (path_score := steps[-length][2] + score) > best[2]:
                best = length, piece_id, path_score
        return best

    def _merged_step(self, candidates: list[Step], steps: list[Step]) -> Step:
        for step in candidates:
            if self._stable[steps[-step[0]][1], step[1]]:
                return step
        return 1, _NONE, 0.0

    def _is_stable(self, pair: tuple[int, int]) -> bool:
        """Check whether BPE merges (by priority, leftmost first) reproduce the pair from its characters."""
        left, right = (self._spelling[piece_id] for piece_id in pair)
        symbols = list(left + right)
        while merges := [
            (-self._pieces[merged][1], i)
            for i in range(len(symbols) - 1)
            if (merged := symbols[i] + symbols[i + 1]) in self._pieces
        ]:
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def _traced_back(self, word: str, steps: list[Step]) -> list[int]:
        ids, end = [], len(word)
        while end:
            length, piece_id, _ = steps[end]
            end -= length
            if piece_id != _NONE:
                ids.append(piece_id)
            elif byte_ids := self._vocabulary.byte_ids:
                ids += [byte_ids[byte] for byte in reversed(word[end].encode())]
            elif ids[-1:] != [self._vocabulary.unknown_id]:
                ids.append(self._vocabulary.unknown_id)
        ids.reverse()
        return ids
