"""A suffix array over one shard of word ids, with vectorized search for many query suffixes."""

import numpy as np

from lastro.llm.arrays import expand_ranges, run_start_mask

# Terminates each text in a shard. Word ids start at 1.
SEPARATOR = 0
# Terminates each query text and replaces words missing from the shard's vocabulary. Never matches.
UNKNOWN_WORD = -1


class SuffixArray:
    """The positions in ``words``, sorted by suffix. ``words`` must end with ``SEPARATOR``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def search(
        self, query: np.ndarray, starts: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching the first ``depths[i]`` words of query suffix i."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in range(depths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < depths))
            targets = query[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def maximal_matches(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query position, shard position and length of every maximal exact match.

        ``low`` and ``high`` are the ranges ``search`` returned at one depth for all suffixes of a
        query text. Match starts and ends alternate along each alignment of the two texts, so they
        can be paired in order.
        """
        first_starts, shard_positions = self._unextendable(query, starts, low, high, -1)
        last_starts, _ = self._unextendable(query, starts, low, high, depth)
        return first_starts, shard_positions, last_starts - first_starts + depth

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for the lower bound of each target, comparing the word at ``depth``.

        The suffixes in each range must share their first ``depth`` words.
        """
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.words[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _unextendable(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        offset: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the occurrences that mismatch at ``offset``, sorted by alignment and position.

        Suffixes with the same range and the same word at that offset are checked only once, which
        keeps the work linear when both texts repeat a phrase many times.
        """
        adjacent_words = query[starts + offset]
        group_keys = low * (len(self.words) + 2) + adjacent_words - UNKNOWN_WORD
        _, unique_idx, inverse = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        group_ids, ranks = expand_ranges(low[unique_idx], (high - low)[unique_idx])
        positions = self.order[ranks]
        is_mismatch = (
            self.words[positions + offset] != adjacent_words[unique_idx][group_ids]
        )
        counts = np.bincount(group_ids[is_mismatch], minlength=len(unique_idx))
        suffix_idx, mismatch_idx = expand_ranges(
            (np.cumsum(counts) - counts)[inverse], counts[inverse]
        )
        query_positions = starts[suffix_idx]
        shard_positions = positions[is_mismatch][mismatch_idx]
        sort_idx = np.lexsort((query_positions, shard_positions - query_positions))
        return query_positions[sort_idx], shard_positions[sort_idx]


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied.

    The first pass packs as many words as fit into one integer key, which resolves most suffixes in
    natural-language text.
    """
    size = len(words)
    bits_per_word = int(words.max() + 1).bit_length()
    depth = min(63 // bits_per_word, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_word
        # Reserve zero for padding past the end, so that no two suffixes compare equal.
        keys[: size - offset] |= words[offset:] + 1

    order, tied = np.arange(size), np.arange(size)
    # A suffix's rank is the first index of its tie group plus 1. The empty suffix has rank 0.
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = order[tied][sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0)) + 1
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] * (size + 1) + ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order
