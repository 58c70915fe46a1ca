"""Suffix arrays by induced sorting, with numpy working on whole buckets.

Suffixes are classified by whether the next one is larger (S) or smaller (L).  Sorting the
leftmost S suffixes of each run is enough: one pass over the buckets from the front then places
all L suffixes, and one from the back all S suffixes, each from the suffix that follows it.
"""

from __future__ import annotations

import numpy as np

from tillstack.llm import tokens


def classify(text: np.ndarray) -> np.ndarray:
    """True for S suffixes.  The text must end in a symbol smaller than all others."""
    step = np.sign(np.diff(text.astype(np.int32)))
    changes = np.flatnonzero(step)
    following = np.searchsorted(changes, np.arange(len(step)))
    return np.append(step[changes[following]] > 0, True)


def induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost S suffixes."""
    symbols = int(text.max()) + 1
    sizes = np.bincount(text, minlength=symbols)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(len(text), -1, np.int64)

    def place(followers: np.ndarray, wanted: np.ndarray, free: np.ndarray, way: int) -> None:
        """Put the suffixes before ``followers`` at the free places of their buckets."""
        before = followers[followers > 0] - 1
        before = before[wanted[before]]
        if not len(before):
            return
        symbol = text[before]
        by_symbol = np.argsort(symbol, kind="stable")
        symbol = symbol[by_symbol]
        counts = np.bincount(symbol, minlength=symbols)
        within = np.arange(len(symbol)) - (np.cumsum(counts) - counts)[symbol]
        order[free[symbol] + way * within] = before[by_symbol]
        free += way * counts

    is_l = ~is_s
    by_bucket = leftmost[np.argsort(text[leftmost], kind="stable")]
    cuts = np.searchsorted(text[by_bucket], np.arange(symbols + 1))
    free = starts.copy()
    for symbol in range(symbols):
        done = starts[symbol]
        while done < free[symbol]:
            upto = free[symbol]
            place(order[done:upto], is_l, free, 1)
            done = upto
        place(by_bucket[cuts[symbol] : cuts[symbol + 1]], is_l, free, 1)
    l_ends = free.copy()
    free = ends - 1
    # The end mark has no suffix after it to be placed from.
    order[0] = len(text) - 1
    free[text[-1]] -= 1
    place(order[:1], is_s, free, -1)
    for symbol in reversed(range(symbols)):
        done = ends[symbol] - 1
        while done > free[symbol]:
            upto = free[symbol]
            place(order[upto + 1 : done + 1][::-1], is_s, free, -1)
            done = upto
        place(order[starts[symbol] : l_ends[symbol]][::-1], is_s, free, -1)
    return order


def sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of integer names: pairs of names are named in turn."""
    rank, width = names, 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        order = np.lexsort((following, rank))
        new = np.ones(len(rank), bool)
        new[1:] = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) - 1
        width *= 2
        if new.all() or width >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  The text must end in its one smallest symbol."""
    is_s = classify(text)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(leftmost) < 2:
        return induce(text, is_s, leftmost)
    # A first pass sorts the substrings from each leftmost S suffix to the next.
    order = induce(text, is_s, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    by_substring = order[is_leftmost[order]]
    number = np.searchsorted(leftmost, by_substring)
    stops = np.append(leftmost[1:], len(text) - 1) + 1
    lengths = (stops - leftmost)[number]
    hashes = substring_hashes(text, leftmost, stops)[number]
    names = np.empty(len(leftmost), np.int64)
    names[number] = np.cumsum(np.append(0, (np.diff(lengths) != 0) | (hashes[1:] != hashes[:-1])))
    return induce(text, is_s, leftmost[sort_names(names)])


def substring_hashes(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each substring; equal substrings have equal hashes."""
    return tokens.range_hashes(text, starts, stops)


def repeats_neighbour(text: np.ndarray, length: int) -> np.ndarray:
    """For every position, whether ``length`` symbols from it also start at another position.

    Suffixes with a common start stand together, so it is enough to compare each with the one
    before it in order: that common prefix, put back in text order, reaches ``length`` or not.
    """
    order = suffix_array(text)
    full = np.flatnonzero(order + length <= len(text))
    at = order[full]
    hashes = substring_hashes(text, at, at + length)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (np.diff(full) == 1))
    found = np.zeros(len(text), bool)
    found[at[same]] = found[at[same + 1]] = True
    return found
