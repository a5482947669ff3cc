"""An FM-index over the passages of one shard, with vectorized search over batches of passages.

The text is stored only as its Burrows-Wheeler transform, bit-packed in a wavelet tree. Matching
statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches
on Compressed Full-Text Indexes" (2010): extend a match leftwards by backward search, and when that
fails, shorten it on the right by widening its row range to the enclosing longest common prefix (LCP) interval.
"""

import numpy as np

from playmeter.llm.words import change_mask, sizes_to_offsets


class BitVector:
    """A bit vector for rank queries. Each 32-bit block is packed into one integer with the preceding set-bit count."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(32 - len(bits) % 32, bool)])
        blocks = np.packbits(padded, bitorder="little").view("<u4")
        self._blocks = sizes_to_offsets(np.bitwise_count(blocks))[:-1] << 32 | blocks

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = self._blocks.take(positions >> 5)
        return (block >> 32) + np.bitwise_count(block & (1 << (positions & 31)) - 1)


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level, least significant bit first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(
                (BitVector(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus the count of equal ones before the position."""
        symbols = symbols.astype(np.int64)
        for level, (bits, total_zeros) in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            # Use branchless arithmetic, because selecting between two arrays is slow on unpredictable bits.
            positions = zeros + (symbols >> level & 1) * (total_zeros + ones - zeros)
        return positions


class FMIndex:
    """Indexes passages of positive symbols. A passage flagged ``repeated`` is stored once but counted twice."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, repeated: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._repeated = BitVector(
            np.repeat(repeated, np.diff(offsets) + 1)[suffix_array]
        )
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-1 - lcp.max(initial=0))
        )
        self._interval_start, self._interval_end = _find_lcp_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return, per start position, the length of the longest match that occurs at least ``occurrences`` times.

        The query passages must contain only symbols present in the index.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        length = np.zeros(len(start), np.int64)
        bounds = np.stack([length, length + self._rows])
        while (active := position >= start).any():
            start = start[active]
            position = position[active]
            length = length[active]
            bounds = bounds[:, active]
            extended = self._transform.sorted_rank(symbols[position], bounds)
            weighted = extended + self._repeated.rank(extended)
            found = weighted[1] - weighted[0] >= occurrences
            resolved = found | (length == 0)
            boundary = np.where(
                self._shared[bounds[0]] >= self._shared[bounds[1]], bounds[0], bounds[1]
            )
            bounds = np.where(
                found,
                extended,
                np.stack(
                    [self._interval_start[boundary], self._interval_end[boundary]]
                ),
            )
            length = np.where(found, length + 1, np.maximum(self._shared[boundary], 0))
            match_lengths[position[resolved]] = length[resolved]
            position = position - resolved
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its LCP array by prefix doubling. Each zero is treated as a unique sentinel."""
    is_sentinel = text == 0
    rank = np.where(is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum())
    ranks_by_round = []
    while True:
        step = 1 << len(ranks_by_round)
        ranks_by_round.append(rank.astype(np.int32))
        rank_pairs = rank << 32
        rank_pairs[:-step] |= rank[step:]
        suffix_array = np.argsort(rank_pairs)
        is_distinct = change_mask(rank_pairs[suffix_array])
        if is_distinct.all():
            break
        rank[suffix_array] = np.cumsum(is_distinct)
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks_by_round))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, lcp


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end row of the LCP interval around each boundary between adjacent rows."""
    starts = np.zeros(len(lcp), np.int32)
    ends = np.full(len(lcp), len(lcp) - 1, np.int32)
    pending = np.flatnonzero(lcp > 0)
    while len(pending):
        depths = lcp.take(pending)
        is_min_depth = depths == depths.min()
        offsets = np.append(
            np.flatnonzero(np.diff(pending, prepend=-2) > 1), len(pending)
        )
        minima = np.flatnonzero(is_min_depth)
        run = np.searchsorted(offsets, minima, side="right")
        starts[pending[minima]], ends[pending[minima]] = (
            pending[offsets[run - 1]] - 1,
            pending[offsets[run] - 1] + 1,
        )
        pending = pending.compress(~is_min_depth)
    return starts, ends
