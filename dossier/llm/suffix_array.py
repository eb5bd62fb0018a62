"""Linear-time suffix sorting by groups of Lyndon prefixes.

Suffixes are grouped by their longest prefix that is a Lyndon word.  The groups
are found from the largest down: when one is final, every suffix whose own
prefix ends where a member begins grows by the member's prefix, and so moves to
a new group just above its old one.  Pointers to the previous suffix of a
smaller group lead there without searching.  Within a group, suffixes are in
the order of what follows their prefix, so one pass over the finished part of
the array puts every suffix in its place; no names are given anew and nothing
is sorted again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in the suffix array, and the previous
    suffix of a smaller group, or -1."""
    codes = np.asarray(symbols)
    n = len(codes)
    by_symbol = np.argsort(codes, kind="stable")
    ordered = codes[by_symbol]
    starts = np.searchsorted(ordered, ordered)
    array, place, group = by_symbol.tolist(), [0] * n, [0] * n
    for i, (suffix, start) in enumerate(zip(array, starts.tolist())):
        place[suffix], group[suffix] = i, start
    size = np.bincount(starts, minlength=n).tolist()
    previous, end = [-1] * n, n
    while end:
        start = group[array[end - 1]]
        if start == end - 1:  # one suffix, so at most one other grows
            p = array[start] - 1
            while p >= 0 and group[p] > start:
                p = previous[p]
            previous[array[start]] = p
            if p >= 0 and size[group[p]] > 1:
                old, at = group[p], place[p]
                size[old] -= 1
                free = old + size[old]
                other = array[free]
                array[free], array[at] = p, other
                place[p], place[other] = free, at
                group[p], size[free] = free, 1
            end = start
            continue
        copies: dict[int, int] = {}
        for i in sorted(array[start:end]):
            p = i - 1
            while p >= 0 and group[p] > start:
                p = previous[p]
            if p >= 0 and group[p] == start:  # the same prefix, once more
                p = previous[p]
            previous[i] = p
            if p >= 0:
                copies[p] = copies.get(p, 0) + 1
        grown: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for p, times in copies.items():
            grown[group[p]][times].append(p)
        for old, by_times in grown.items():
            free = old + size[old]
            for times in sorted(by_times, reverse=True):
                moved = by_times[times]
                for p in moved:
                    free -= 1
                    other, at = array[free], place[p]
                    array[free], array[at] = p, other
                    place[p], place[other] = free, at
                if free > old:
                    for p in moved:
                        group[p] = free
                    size[free] = len(moved)
                    size[old] -= len(moved)
        end = start
    return group, previous


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes of a sequence of whole numbers, in order."""
    group, previous = lyndon_groups(symbols)
    n = len(group)
    array, free, placed = [-1] * n, list(range(n)), [False] * n
    for i in range(-1, n):
        s = (n if i < 0 else array[i]) - 1
        while s >= 0 and not placed[s]:
            slot = free[group[s]]
            array[slot], placed[s] = s, True
            free[group[s]] = slot + 1
            s = previous[s]
    return array
