"""Suffix array and longest common prefix (LCP) array for one shard of short strings."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from partsflow.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_SYMBOLS = 2**POSITION_BITS

_COMPARE_BATCH_SIZE = 64


class SuffixArray:
    """Generalized suffix array over the strings concatenated in ``data``.

    A terminator follows each string, so string ``i`` begins at ``starts[i] = offsets[i] + i``.
    Terminators sort before all bytes, break ties by position, and never match. ``order`` holds
    the suffix positions in sorted order, and ``rank`` is its inverse permutation.
    """

    def __init__(self, data: bytes, offsets: np.ndarray):
        if len(data) + len(offsets) > MAX_SYMBOLS:
            raise ValueError(
                f"A shard holds at most {MAX_SYMBOLS} bytes and terminators"
            )
        values = np.frombuffer(data, np.uint8)
        alphabet = np.cumsum(np.bincount(values, minlength=256) > 0)
        symbols = np.insert(
            alphabet.astype(np.min_scalar_type(alphabet[-1]))[values], offsets[1:], 0
        )
        self._symbols = np.pad(symbols, (0, _COMPARE_BATCH_SIZE))
        self._symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
        lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(lengths))
        self.remaining = np.repeat(self.starts + lengths, lengths + 1) - np.arange(
            len(symbols)
        )
        self.order, self.rank = self._sort()

    def _sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by prefix doubling, following Larsson and Sadakane (2007), "Faster suffix sorting".

        Suffixes that share their first ``depth`` symbols form a group, ranked by its first sorted index.
        Each pass sorts the groups that still have ties by the rank of the suffix ``depth`` symbols
        ahead, which doubles the depth. The first pass sorts by as many symbols as fit in a key.
        """
        count = len(self.remaining)
        depth = 2 * POSITION_BITS // self._symbol_bits
        keys = np.zeros(count, np.int64)
        for shift in range(depth):
            keys <<= self._symbol_bits
            keys |= self._symbols[shift : shift + count]
        short_suffixes = np.flatnonzero(self.remaining < depth)
        keys[short_suffixes] &= -1 << self._symbol_bits * (
            depth - self.remaining[short_suffixes]
        )

        order = np.empty(count, np.int64)
        rank = np.empty(count, np.int64)
        indices = np.arange(count)
        keys, positions = _sorted_pairs(keys, indices)
        # A key ending in zero contains a terminator, so the tie-break on position already gives its final rank.
        is_group_start = run_start_mask(keys) | (
            keys & (1 << self._symbol_bits) - 1 == 0
        )
        while len(indices):
            group_ranks = np.maximum.accumulate(indices * is_group_start)
            rank[positions] = group_ranks
            unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
            indices = indices[unsorted]
            positions = positions[unsorted]
            keys, positions = _sorted_pairs(
                group_ranks[unsorted] << POSITION_BITS | rank[positions + depth],
                positions,
            )
            is_group_start = run_start_mask(keys)
            depth = 2 * depth
        order[rank] = np.arange(count)
        return order, rank

    def common_prefixes(self, min_length: int = 1) -> np.ndarray:
        """Return the LCP array: the prefix length each suffix in ``order`` shares with its predecessor.

        Follows Kasai et al. (2001): within a string, the LCP drops by at most one from each suffix to
        the next, so each comparison resumes where the last stopped. The loop is vectorized across
        strings. Suffixes shorter than ``min_length`` bytes are skipped and get 0.
        """
        lcp = np.zeros(len(self.order), np.int64)
        blocks = sliding_window_view(self._symbols, _COMPARE_BATCH_SIZE)
        positions = self.starts[self.remaining[self.starts] >= min_length]
        match_lengths = np.zeros(len(positions), np.int64)
        while len(positions):
            ranks = self.rank[positions]
            predecessors = self.order[ranks - 1]
            suffix_lengths = self.remaining[positions]
            next_equal = (
                self._symbols[positions + match_lengths]
                == self._symbols[predecessors + match_lengths]
            )
            active = np.flatnonzero(next_equal & (match_lengths < suffix_lengths))
            while len(active):
                mismatches = (
                    blocks[positions[active] + match_lengths[active]]
                    != blocks[predecessors[active] + match_lengths[active]]
                )
                # The last symbol is a sentinel for argmax, and is compared again if all the others matched.
                mismatches[:, -1] = True
                n_matched = mismatches.argmax(axis=1)
                match_lengths[active] = np.minimum(
                    match_lengths[active] + n_matched, suffix_lengths[active]
                )
                active = active[
                    (n_matched == _COMPARE_BATCH_SIZE - 1)
                    & (match_lengths[active] < suffix_lengths[active])
                ]
            lcp[ranks] = match_lengths
            has_next = suffix_lengths > min_length
            positions = positions[has_next] + 1
            match_lengths = np.maximum(match_lengths[has_next] - 1, 0)
        return lcp


def _sorted_pairs(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = keys << POSITION_BITS
    packed |= positions
    packed.sort()
    return packed >> POSITION_BITS, packed & MAX_SYMBOLS - 1
