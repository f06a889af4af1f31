"""Suffix arrays of byte strings, over all suffixes or only those that matter, in numpy.

Suffixes are sorted by eight bytes at a time, read as one number.  Only those
still equal to another are compared further, so most are read once.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``depth`` (8 or more) bytes.

    Also tells for each place in that order whether its suffix differs there from the one before.
    """
    text = np.append(np.ascontiguousarray(data, np.uint8), np.zeros(depth + 8, np.uint8))
    words = np.ndarray((len(text) - 7,), ">u8", text.tobytes(), 0, (1,))
    order, at = np.arange(len(starts)), np.arange(len(starts))
    new = at == 0
    group = np.zeros(len(starts), np.int64)

    def refine(keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at the places ``at`` within their groups; return the places of those still equal to another."""
        by = np.argsort(keys)
        if group[-1]:
            by = by[np.argsort(group[at][by], kind="stable")]
        order[at], keys = order[at][by], keys[by]
        new[at[1:]] |= keys[1:] != keys[:-1]
        np.cumsum(new, out=group)
        return np.flatnonzero(~(new & np.append(new[1:], True)))

    for offset in [*range(0, depth - 7, 8), max(0, depth - 8)]:
        if len(at):
            at = refine(words[starts[order[at]] + offset].astype(np.uint64))
    if len(at) and starts.max() > len(data) - depth:  # a text that ends comes before one that goes on with zeros
        refine(np.minimum(len(data) - starts[order[at]], depth))
    return order, new


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes of ``data``, sorted by at least ``depth`` bytes."""
    return sorted_suffixes(data, np.arange(len(data)), depth)[0]
