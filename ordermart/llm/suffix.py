"""Suffix arrays in numpy: prefix doubling that keeps sorting only what is still tied."""

from __future__ import annotations

import numpy as np

from ordermart.llm.text import RunHashes


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of every suffix in suffix order.

    Each pass doubles the length that is compared, and only suffixes that are tied so far
    take part, so text that rarely repeats costs little more than one sort. A suffix that
    ends sorts first.
    """
    n = len(symbols)
    ranks = np.zeros(n + 1, np.int64)
    ranks[n] = -1
    if not n:
        return ranks[:0]
    tied = np.argsort(symbols)
    tied = _rank(tied, symbols[tied], np.zeros(n, np.int64), ranks)
    length = 1
    while len(tied):
        after = ranks[np.minimum(tied + length, n)]
        group = ranks[tied]
        order = np.lexsort((after, group))
        tied, group, after = tied[order], group[order], after[order]
        tied = _rank(tied, after, group, ranks)
        length *= 2
    return ranks[:n]


def _rank(order: np.ndarray, keys: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Ranks suffixes, sorted by (group, key), by the first place of their ties, and
    returns those that are still tied. A group's number is its first place."""
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
    heads = np.flatnonzero(new)
    size = np.diff(heads)
    starts_group = np.ones(len(order), bool)
    starts_group[1:] = group[1:] != group[:-1]
    group_head = np.maximum.accumulate(np.where(starts_group, np.arange(len(order)), 0))
    place = group + np.arange(len(order)) - group_head
    ranks[order] = np.repeat(place[heads[:-1]], size)
    return order[np.repeat(size > 1, size)]


def common_prefixes(hashes: RunHashes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of symbols that the suffixes ``left[i]`` and ``right[i]`` share, found by
    halving steps over run hashes."""
    n = len(hashes.sums) - 1
    shared = np.zeros(len(left), np.int64)
    step = 1 << max(0, n.bit_length() - 1)
    while step:
        a, b = left + shared, right + shared
        fits = np.flatnonzero(np.maximum(a, b) + step <= n)
        same = hashes.of(a[fits], a[fits] + step) == hashes.of(b[fits], b[fits] + step)
        shared[fits[same]] += step
        step >>= 1
    return shared


def repeated_suffixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share at least ``least`` first symbols with another one, in suffix
    order, and the symbols each shares with the one before it (0 where that is under
    ``least``): the part of an enhanced suffix array that holds repeats of that length."""
    hashes = RunHashes(symbols)
    windows = hashes.windows(least)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    found = order[repeated]
    if not len(found):
        return found, found
    found = found[np.argsort(suffix_ranks(symbols)[found])]
    shared = np.zeros(len(found), np.int64)
    linked = np.flatnonzero(windows[found][1:] == windows[found][:-1]) + 1
    shared[linked] = common_prefixes(hashes, found[linked - 1], found[linked])
    return found, shared
