"""FM-index for a single shard (Ferragina and Manzini, 2000). All operations are vectorized over batches of queries."""

import numpy as np

from quotelake.llm.word_arrays import expand_ranges

# Padding for phrases shorter than the longest one in their array.
NO_SYMBOL = -1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, also known as a wavelet matrix (Claude et al., 2015).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore ends
    at a symbol's rank plus the count of all smaller symbols, which is exactly the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbol at each position.
        """
        for level, (bits, n_left) in enumerate(self._levels):
            go_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                go_right, n_left + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """A phrase search index over a text of positive integers. It stores neither the text nor its full suffix array."""

    def __init__(self, text: np.ndarray, sample_interval: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self._length = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(rows, positions)`` for every occurrence of each row of ``phrases``.

        Apart from padding, phrases must contain only symbols that occur in the text.
        """
        phrase_rows, suffix_ranks = expand_ranges(*self._search_backward(phrases))
        return phrase_rows, self._locate(suffix_ranks)

    def _search_backward(self, phrases: np.ndarray) -> np.ndarray:
        """Return the start and end of the suffix array range that matches each phrase."""
        ranges = np.repeat([[0], [self._length]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != NO_SYMBOL))
            ranges[:, active] = self._preceding.sorted_rank(
                ranges[:, active], symbols[active]
            )
        return ranges

    def _locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Resolve suffix ranks to text positions by applying the LF mapping until each reaches a sampled position."""
        positions = np.empty_like(suffix_ranks)
        pending = np.arange(len(suffix_ranks))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(suffix_ranks)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(suffix_ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffix_ranks = self._preceding.sorted_rank(suffix_ranks[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The text must end with a unique 0 sentinel."""
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length *= 2
    return order
