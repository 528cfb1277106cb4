"""Suffix arrays by induced sorting, with NumPy doing each bucket at once."""

from __future__ import annotations

import numpy as np

# With more different names than this share of the string, ranks are found by doubling.
WIDE = 1 / 64


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the end mark is."""
    rises = np.append(s[:-1] < s[1:], True)
    settled = np.append(s[:-1] != s[1:], True)
    # A run of equal symbols takes the type of its last one.
    at = np.where(settled, np.arange(len(s)), len(s))
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from sorted leftmost-smaller ones ``seeds``.

    Larger suffixes fill each bucket from its front in one scan upward, then
    smaller ones from its back in a scan downward.
    """
    order = np.full(len(s), -1)
    ends = np.cumsum(buckets)
    heads, tails = ends - buckets, ends.copy()
    fronts = heads.copy()
    seed_ends = np.cumsum(np.bincount(s[seeds], minlength=len(buckets)))

    def place(at: np.ndarray, upward: bool) -> None:
        before = at[at > 0] - 1
        before = before[small[before] != upward]
        if len(before):
            symbols = s[before]
            by = np.argsort(symbols, kind="stable")
            before, counts = before[by], np.bincount(symbols, minlength=len(buckets))
            found = np.flatnonzero(counts)
            inside = np.arange(len(before)) - np.repeat(np.cumsum(counts[found]) - counts[found], counts[found])
            if upward:
                order[np.repeat(heads[found], counts[found]) + inside] = before
                heads[found] += counts[found]
            else:
                order[np.repeat(tails[found], counts[found]) - 1 - inside] = before
                tails[found] -= counts[found]

    used = np.flatnonzero(buckets)
    for c in used:
        done = fronts[c]
        while done < heads[c]:
            done, last = heads[c], done
            place(order[last:done], True)
        place(seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]], True)
    place(np.array([len(s)]), False)  # the end mark comes before none
    for c in used[::-1]:
        done = ends[c]
        while done > tails[c]:
            done, last = tails[c], done
            place(order[done:last][::-1], False)
        place(order[fronts[c] : heads[c]][::-1], False)
    return order


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` symbols, by doubling."""
    rank, width = names.astype(np.int64), 1
    while width < depth and rank.max() + 1 < len(rank):
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 2) + after[: len(rank)], return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``s``, small non-negative integers, in order of their first ``depth`` symbols.

    Suffixes that agree that far may come in any order. An empty string has none.
    """
    if not len(s):
        return np.empty(0, np.int64)
    s = np.append(s.astype(np.int64) + 1, 0)  # an end mark below all symbols
    small = _smaller_than_next(s)
    buckets = np.bincount(s)
    left = np.flatnonzero(small & ~np.append(True, small[:-1]))
    by_symbol = left[np.argsort(s[left], kind="stable")]
    order = _induce(s, small, by_symbol, buckets)
    leftmost = np.zeros(len(s), bool)
    leftmost[left] = True
    ordered = order[leftmost[order]]

    # Name the substrings between leftmost-smaller starts: equal ones get one name.
    length = np.zeros(len(s), np.int64)
    length[left] = np.diff(np.append(left, len(s) - 1)) + 1
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    alive, k = np.flatnonzero(same), 0
    while len(alive):
        differ = s[a[alive] + k] != s[b[alive] + k]
        same[alive[differ]] = False
        k += 1
        alive = alive[~differ & (length[a[alive]] > k)]
    names = np.empty(len(s), np.int64)
    names[ordered] = np.append(0, np.cumsum(~same))
    names = names[left]
    if names.max() + 1 < len(left):
        sort = suffix_array if names.max() < WIDE * len(left) else _ranks
        ordered = left[sort(names, depth)]
    return _induce(s, small, ordered, buckets)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each text position, whether its suffix and the one before it in ``order`` share ``length`` bytes.

    The answers stand at the suffix's place in the text, not in the order.
    """
    wide = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    eight = np.zeros(len(data) + length, np.uint64)
    for j in range(8):
        eight |= wide[j : j + len(eight)].astype(np.uint64) << np.uint64(8 * j)
    a, b = order[:-1], order[1:]
    alive = np.flatnonzero(np.maximum(a, b) + length <= len(data))
    for at in [*range(0, length - 7, 8), length - 8]:
        alive = alive[eight[a[alive] + at] == eight[b[alive] + at]]
    out = np.zeros(len(data), bool)
    out[b[alive]] = True
    return out
