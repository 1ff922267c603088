"""Comparison of the shingle sets in one tile: a bitmap filter, then exact intersection of the remaining pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from quotelake.llm.word_arrays import expand_ranges

LINK_SUMMARY_SCHEMA = "set_id long, linked_to long, partners long"
NO_CLIQUE = 0

_BITS_PER_SHINGLE = 2


class SortedSets:
    """Non-empty sorted arrays of distinct hashes, stored contiguously."""

    def __init__(self, arrays: pa.ChunkedArray):
        arrays = arrays.combine_chunks()
        self.values = arrays.flatten().to_numpy()
        self.sizes = arrays.value_lengths().to_numpy().astype(np.int64)
        self._ends = np.cumsum(self.sizes)
        self._starts = self._ends - self.sizes

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self._starts[index] : self._ends[index]]

    def overlaps(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the sorted array ``probe`` with each set indexed by ``candidates``."""
        if not len(probe):
            return np.zeros(len(candidates), dtype=np.int64)
        range_ids, offsets = expand_ranges(
            self._starts[candidates], self._ends[candidates]
        )
        candidate_values = self.values[offsets]
        is_shared = (
            probe.take(np.searchsorted(probe, candidate_values), mode="clip")
            == candidate_values
        )
        return np.bincount(range_ids[is_shared], minlength=len(candidates))

    def bitmaps(self) -> np.ndarray:
        """Build one bitmap per set as a row of 64-bit words, with each hash setting one bit."""
        n_bits = 64 * (_BITS_PER_SHINGLE * int(self.sizes.max()) // 64 + 1)
        bits = np.zeros((len(self.sizes), n_bits), dtype=bool)
        bits[
            np.repeat(np.arange(len(self.sizes)), self.sizes), self.values % n_bits
        ] = True
        return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    sizes: np.ndarray, bitmaps: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each pair's overlap: every differing bit implies a shingle found in only one set."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
        axis=1, dtype=np.int64
    )
    return (sizes[row] + sizes[candidates] - hamming_distances) // 2


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Summarize the links that belong to a tile, returning at most one row per set.

    To avoid double counting, a pair belongs to the tile of its first shared anchor, in the band of the smaller set.
    Pairs within a clique belong to no tile. ``partners`` is the number of documents in the sets directly linked to a
    set, and ``linked_to`` is the smallest set id in its connected component within the tile.
    """
    tile = tile.sort_by("size")
    tile_key = tile["tile"][0].as_py()
    shingles = SortedSets(tile["shingles"])
    anchors = SortedSets(tile["anchors"])
    set_ids, copies, blocks, bands = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block", "own_band")
    )
    sizes = shingles.sizes
    bitmaps = shingles.bitmaps()
    cliques = tile["clique"].to_numpy()
    min_overlap_ratio = threshold / (1 + threshold)

    def meets_threshold(
        overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * min_overlap_ratio.denominator
            >= (sizes[row] + sizes[candidates]) * min_overlap_ratio.numerator
        )

    link_counts = np.zeros(len(sizes), dtype=np.int64)
    components = np.arange(len(sizes))
    for row in np.flatnonzero(bands[:-1] == tile_key["band"]):
        max_size = sizes[row] * threshold.denominator // threshold.numerator
        candidates = np.arange(row + 1, np.searchsorted(sizes, max_size, side="right"))
        if tile_key["low_block"] != tile_key["high_block"]:
            candidates = candidates[blocks[candidates] != blocks[row]]
        if cliques[row] != NO_CLIQUE:
            candidates = candidates[cliques[candidates] != cliques[row]]
        candidates = candidates[
            meets_threshold(
                overlap_upper_bounds(sizes, bitmaps, row, candidates), row, candidates
            )
        ]
        if not len(candidates):
            continue
        candidates = candidates[
            anchors.overlaps(
                anchors[row][anchors[row] < tile_key["anchor"]], candidates
            )
            == 0
        ]
        candidates = candidates[
            meets_threshold(
                shingles.overlaps(shingles[row], candidates), row, candidates
            )
        ]

        link_counts[row] += copies[candidates].sum()
        link_counts[candidates] += copies[row]
        to_merge = np.append(components[candidates], components[row])
        components[np.isin(components, to_merge, kind="table")] = to_merge.min()

    min_ids = np.full(len(sizes), set_ids.max())
    np.minimum.at(min_ids, components, set_ids)
    return pa.table(
        {"set_id": set_ids, "linked_to": min_ids[components], "partners": link_counts}
    ).filter(link_counts > 0)
