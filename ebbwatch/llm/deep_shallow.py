"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders the suffixes by their first few bytes. That resolves most of them, but
would be slow on the long common prefixes of the rest. Those are sorted with blind tries, which
inspect only the bits where suffixes differ and verify each candidate match with one comparison.

Suffixes are never moved. Each has a rank, the number of suffixes known to precede it, so the
unsorted groups are the sets of equal ranks, and every step refines all groups together.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ebbwatch.llm.arrays import lengths_to_offsets, uint64_view

_COMPARED_BYTES = 1 << 19
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return the inverse suffix array for `starts`, ordered by bucket and the first `depth` bytes.

    Tied suffixes share the lowest rank in their group. Each suffix needs at least `depth` bytes.
    """
    ranks = lengths_to_offsets(np.bincount(buckets))[buckets]
    # The last suffix of a group becomes its pivot, or its trie's next leaf. Randomising the order
    # keeps the expected number of steps logarithmic, even if the suffixes are already sorted.
    permutation = np.random.default_rng(0).permutation(len(starts))
    starts = starts[permutation]
    ranks = ranks[permutation]

    _multikey_quicksort(data, starts, ranks, min(shallow_depth, depth) // 8 * 8)
    tied = np.flatnonzero(is_tied(ranks))
    if len(tied):
        ranks[tied] += _BlindTries(
            data, starts[tied], ranks[tied], depth
        ).ranks_in_groups()
    result = np.empty_like(ranks)
    result[permutation] = ranks
    return result


def is_tied(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine `ranks` in place by the first `depth` bytes, using eight-byte keys.

    Each group is partitioned three ways around its pivot. Only the partition equal to the pivot
    advances to the next key.
    """
    key_view = uint64_view(data, ">")
    pivots = np.empty(len(ranks), np.uint64)
    active = np.flatnonzero(is_tied(ranks) & (depth > 0))
    key_offsets = np.zeros(len(active), np.int64)
    while len(active):
        groups = ranks[active]
        keys = key_view[starts[active] + key_offsets].astype(np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        is_less, is_equal = keys < pivot, keys == pivot
        num_less = _count_per_group(groups, is_less)
        num_equal = _count_per_group(groups, is_equal)
        groups = groups + np.where(
            is_less, 0, np.where(is_equal, num_less, num_less + num_equal)
        )
        ranks[active] = groups
        key_offsets += 8 * is_equal
        is_active = is_tied(groups) & (key_offsets < depth)
        active = active[is_active]
        key_offsets = key_offsets[is_active]


def _count_per_group(groups: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """For each element, count the members of its group selected by `mask`."""
    return np.bincount(groups[mask], minlength=groups.max(initial=0) + 1)[groups]


class _BlindTries:
    """One binary Patricia trie per group of suffixes, stored in shared arrays.

    Inserting suffix i creates node i, which stores only the position of the bit it tests. Its
    children are in slots 2i and 2i + 1 of `_links`, and the roots follow all the child slots.
    A link is a node index or, for a leaf, the bitwise complement of a suffix index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ) -> None:
        self._data, self._starts = data, starts
        self._prefixes = sliding_window_view(data, depth)
        self._roots = 2 * len(starts) + groups
        self._links = np.empty(self._roots.max() + 1, np.int64)
        self._tested = np.empty(len(starts), np.int64)
        pending = np.arange(len(starts))
        self._links[self._roots] = ~pending
        pending = pending[self._links[self._roots] != ~pending]
        while len(pending):
            pending = self._insert(pending)

    def ranks_in_groups(self) -> np.ndarray:
        """Return each suffix's rank within its group, traversing all tries together.

        Taking a right branch adds the number of suffixes that branch left at that node.
        """
        ranks = np.zeros(len(self._starts), np.int64)
        active = np.arange(len(ranks))
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            active = active[is_internal]
            nodes = nodes[is_internal]
            branches = self._bit(active, self._tested[nodes])
            ranks[active] += branches * _count_per_group(nodes, branches == 0)
            nodes = self._links[2 * nodes + branches]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per edge and return the suffixes that must be retried."""
        leaves = ~self._links[self._descend(suffixes)]
        diff_bits = self._first_different_bit(suffixes, leaves)
        # A suffix that matches its leaf up to the full depth shares that leaf.
        suffixes = suffixes[diff_bits >= 0]
        diff_bits = diff_bits[diff_bits >= 0]

        slots = self._descend(suffixes, diff_bits)
        subtrees = self._links[slots]
        self._links[slots] = suffixes
        inserted = self._links[slots] == suffixes
        nodes = suffixes[inserted]
        branches = self._bit(suffixes[inserted], diff_bits[inserted])
        self._tested[nodes] = diff_bits[inserted]
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = subtrees[inserted]
        return suffixes[~inserted]

    def _descend(
        self, suffixes: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the slot of each suffix's leaf, or of the first node at or past its stop bit."""
        slots = self._roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[slots[active]]
            is_active = nodes >= 0
            if stop_bits is not None:
                is_active &= self._tested[nodes] < stop_bits[active]
            active = active[is_active]
            nodes = nodes[is_active]
            slots[active] = 2 * nodes + self._bit(suffixes[active], self._tested[nodes])
        return slots

    def _bit(self, suffixes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bit_idx >> 3)] >> (7 - (bit_idx & 7))
            & 1
        )

    def _first_different_bit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first differing bit position of each pair, or -1 if equal up to the depth."""
        diff_bits = np.empty(len(left), np.int64)
        step = max(1, _COMPARED_BYTES // self._prefixes.shape[1])
        for i in range(0, len(left), step):
            a = self._starts[left[i : i + step]]
            b = self._starts[right[i : i + step]]
            byte_idx = (self._prefixes[a] != self._prefixes[b]).argmax(axis=1)
            xor = self._data[a + byte_idx] ^ self._data[b + byte_idx]
            diff_bits[i : i + step] = np.where(
                xor, 8 * byte_idx + _LEADING_ZEROS[xor], -1
            )
        return diff_bits
