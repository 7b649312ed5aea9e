"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as smaller or larger than the next one. The leftmost of
each run of smaller ones cut the text into short substrings; these are sorted and
named, and the suffixes of the string of names are sorted by recursion. Every
other suffix then follows from its characters up to the next such place and from
that place's rank.
"""

from __future__ import annotations

import numpy as np


def smaller_types(codes: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last one is."""
    n = len(codes)
    rises = np.ones(n, bool)
    rises[:-1] = codes[:-1] < codes[1:]
    differs = np.ones(n, bool)
    differs[:-1] = codes[:-1] != codes[1:]
    at = np.where(differs, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks from 0, equal for equal keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return out


def _segment_ranks(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ranks of the substrings, equal for equal ones; read in blocks of symbols,
    further blocks only for those that still tie."""
    bits = int(symbols.max() + 1).bit_length()
    per = max(1, 62 // bits)
    ranks, active, done = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active):
        key, left = np.zeros(len(active), np.int64), lengths[active] - done
        for k in range(per):
            at = np.minimum(starts[active] + done + k, len(symbols) - 1)
            key = (key << bits) | np.where(k < left, symbols[at] + 1, 0)
        done += per
        part = _dense(_dense(key) + ranks[active] * len(active)) if done > per else _dense(key)
        # A tied group's ranks lie in a gap of its size, so later blocks keep the order.
        first = np.concatenate([[0], np.cumsum(np.bincount(part))[:-1]])
        if done == per:
            ranks[active] = first[part]
        else:
            base = ranks[active]
            group_first = np.full(int(base.max()) + 1, len(starts), np.int64)
            np.minimum.at(group_first, base, first[part])
            ranks[active] = base + first[part] - group_first[base]
        tied = np.bincount(part)[part] > 1
        active = active[tied & (lengths[active] > done)]
    return ranks


def suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """The rank of each suffix. The last code must be the only smallest one."""
    n = len(codes)
    if n == 1:
        return np.zeros(1, np.int64)
    small = smaller_types(codes)
    cuts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    symbols = codes.astype(np.int64) * 2 + small
    following = np.searchsorted(cuts, np.arange(n), side="right")
    ends = np.append(cuts, n - 1)[following]
    if len(cuts) > 1:
        names = _dense(_segment_ranks(symbols, cuts, ends[cuts] - cuts + 1))
        cut_ranks = names if names.max() == len(cuts) - 1 else suffix_ranks(names)
    else:
        cut_ranks = np.zeros(len(cuts), np.int64)
    by_text = _segment_ranks(symbols, np.arange(n), ends - np.arange(n) + 1)
    return _dense(by_text * (len(cuts) + 1) + np.append(cut_ranks + 1, 0)[following])


def common_prefixes(codes: np.ndarray, order: np.ndarray, fresh: np.ndarray, most: int) -> np.ndarray:
    """Common prefix, in text order, of each suffix with the one before it in
    `order`; exact up to `most`.

    Where the characters before both suffixes agree, the value is one less than
    that of the suffix to the left. Only the others, and the places in `fresh`,
    are compared character by character.
    """
    n = len(codes)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compare = np.ones(n, bool)
    compare[1:] = (before[1:] < 1) | (before[:-1] < 0) | (codes[:-1] != codes[np.maximum(before[1:], 1) - 1])
    compare[fresh] = True
    at = np.flatnonzero(compare & (before >= 0))
    length, active = np.zeros(n, np.int64), at
    padded = np.append(codes, [-1]).astype(np.int64)
    while len(active):
        a, b = active + length[active], before[active] + length[active]
        same = (padded[np.minimum(a, n)] == padded[np.minimum(b, n)]) & (a < n) & (b < n)
        active = active[same]
        length[active] += 1
        active = active[length[active] < most]
    reach = np.where(compare, length + np.arange(n), 0)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_windows(pieces: list[bytes], width: int) -> list[np.ndarray]:
    """Per piece, whether the `width` bytes from each start also start elsewhere."""
    sizes = np.array([len(p) for p in pieces])
    codes = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    starts = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    codes[starts + sizes] = 1
    codes = np.append(codes, 0)
    order = np.argsort(suffix_ranks(codes))
    prefix = common_prefixes(codes, order, starts, int(sizes.max()) + 1)
    group = np.cumsum(prefix[order] < width)
    repeated = np.empty(len(codes), bool)
    repeated[order] = np.bincount(group)[group] > 1
    return [repeated[a:a + max(0, n - width + 1)] for a, n in zip(starts, sizes, strict=True)]
