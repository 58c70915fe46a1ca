"""Passages that repeat themselves word by word: "buy now buy now buy now buy now".

A run is a longest stretch of a text in which words ``period`` apart are equal, with at least
four periods and six words.  Every run shows up as a maximal pair: two places whose words agree
for a while, with different words before and different words after.  If such a pair agrees for
at least three times its distance, then it is a run as it stands, and needs no extension.

The pairs come from the tree of common prefixes.  All word positions are sorted by what follows
them; neighbours in that order with a long common prefix form intervals, which are joined from
the deepest upwards.  Two positions that first meet when intervals are joined differ in the word
after their common prefix.  The class of the word to their left then tells whether the pair is
maximal.  Places of one common prefix that lie within a third of its length of each other are
evenly spaced, so each position only looks at its nearest neighbours in the other interval.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

LEAST_WORDS = 6
LEAST_PERIODS = 4
# A maximal pair of a run agrees on at least this many words: all of it but one period.
LEAST_COMMON = 5
# Common prefixes are followed word by word for all positions at once up to here, then one by one.
STEPS_AT_ONCE = 32

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
RESULT = StructType([
    StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the words that follow them, and the group of each.

    Only positions whose next four words occur elsewhere too are returned; a group holds the
    positions with the same four words.  Names for 1, 2, 4, ... words are refined in turn, and
    only where several positions still share one.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.append(True, np.diff(codes[order]) != 0)
    first = np.flatnonzero(new)
    name = np.empty(size, np.int64)
    name[order] = np.repeat(first, np.diff(np.append(first, size)))
    open_ = np.flatnonzero(np.bincount(name, minlength=size)[name] > 1)
    width, shared, group = 1, None, None
    while len(open_):
        if width == 4:
            shared, group = open_, name[open_]
        after = open_ + width
        following = np.where(after < size, name[np.minimum(after, size - 1)], -1)
        by = np.lexsort((following, name[open_]))
        open_, old, following = open_[by], name[open_][by], following[by]
        place = np.arange(len(open_))
        changed = np.append(True, np.diff(old) != 0)
        split = changed | np.append(True, np.diff(following) != 0)
        name[open_] = old + np.maximum.accumulate(np.where(split, place, 0)) - np.maximum.accumulate(np.where(changed, place, 0))
        starts = np.flatnonzero(split)
        sizes = np.diff(np.append(starts, len(open_)))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        width *= 2
    if shared is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    by = np.argsort(name[shared])
    return shared[by], group[by]


def common_prefixes(codes: np.ndarray, order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How many words each sorted position shares with the one before it; 0 across groups.

    In text order a common prefix is one word shorter than that of the position before, as long
    as the words before both places agree.  So only those whose words differ are measured.
    """
    before, at = order[:-1], order[1:]
    joined = group[1:] == group[:-1]
    before, at = before[joined], at[joined]
    padded = np.append(codes, -1)
    start = (before == 0) | (at == 0) | (codes[before - 1] != codes[at - 1])
    a, b = before[start], at[start]
    length = np.full(len(a), 4)
    going = np.arange(len(a))
    for _ in range(STEPS_AT_ONCE):
        going = going[padded[a[going] + length[going]] == padded[b[going] + length[going]]]
        length[going] += 1
    for k in going:
        i, j, reach = int(a[k] + length[k]), int(b[k] + length[k]), 64
        while True:
            x, y = padded[i : i + reach], padded[j : j + reach]
            shorter = min(len(x), len(y))
            different = np.flatnonzero(x[:shorter] != y[:shorter])
            if len(different):
                length[k] = i + different[0] - a[k]
                break
            i, j, reach = i + shorter, j + shorter, reach * 2
    ends = np.zeros(len(codes), np.int64)
    ends[b] = b + length
    ends = np.maximum.accumulate(ends)
    out = np.zeros(len(order), np.int64)
    out[1:][joined] = ends[at] - at
    return out


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a list of word numbers, by start, then period."""
    if len(codes) < LEAST_WORDS:
        return []
    order, group = sorted_suffixes(codes)
    if not len(order):
        return []
    prefixes = common_prefixes(codes, order, group).tolist()
    left = [-1, *codes[:-1].tolist()]
    periods: dict[tuple[int, int], int] = {}

    def pair(i: int, j: int, common: int) -> None:
        if left[i] != left[j]:
            span, period = (i, common + j - i), j - i
            # Twice a period also fits the same stretch.
            periods[span] = min(period, periods.get(span, period))

    def join(one: list[int], other: list[int], common: int) -> list[int]:
        """Both lists together, in text order, after finding the maximal pairs between them."""
        few, many = (one, other) if len(one) < len(other) else (other, one)
        reach = common // (LEAST_PERIODS - 1)
        for negative in few:
            # Positions are kept negative, as earlier ones mostly come later and then go at the end.
            k = bisect_left(many, negative)
            if k < len(many) and many[k] - negative <= reach:
                pair(-many[k], -negative, common)
            if k and negative - many[k - 1] <= reach:
                pair(-negative, -many[k - 1], common)
        if len(few) * 16 < len(many):
            for negative in few:
                insort(many, negative)
        else:
            many += few
            many.sort()
        return many

    waiting: list[tuple[int, list[int]]] = []
    places = (-order).tolist()
    current = [places[0]]
    for place, common in zip(places[1:] + [0], prefixes[1:] + [0]):
        while waiting and waiting[-1][0] >= common:
            depth, earlier = waiting.pop()
            current = join(earlier, current, depth)
        if common >= LEAST_COMMON:
            waiting.append((common, current))
        current = [place]
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda r: (r[0], r[2]))


def collapse_text(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """The number of words, all runs, and the text with one period of each run left."""
    words = (text or "").encode().split()
    count = len(words)
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, count)) if len(numbers) < count else []
    if runs:
        change = np.zeros(count + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return count, runs, b" ".join(words).decode()


@F.arrow_udf(RESULT)
def _collapsed(texts: pa.Array) -> pa.Array:
    found = [collapse_text(text.as_py()) for text in texts]
    offsets = np.cumsum([0] + [len(runs) for _, runs, _ in found]).astype(np.int32)
    flat = np.array([run for _, runs, _ in found for run in runs], np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], RUN.fieldNames())
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs),
         pa.array([text for _, _, text in found], pa.string())], RESULT.fieldNames())


def collapsed_runs(text: Column | str) -> Column:
    """A struct for every text: ``n_words``, ``runs`` (start, length, period) and ``collapsed``.

    Words are what white space separates; ``collapsed`` has those outside runs and the first
    period of each run, joined by one space.  Runs may overlap.  A null text counts as empty: no
    words, no runs, an empty result.  A text is worked on as a whole, in a few numbers per word.
    """
    return _collapsed(text)


def run_report(found: Column) -> dict[str, Column]:
    """Columns that sum up a ``collapsed_runs`` result: the strongest run and hashes of the rest.

    The strongest run repeats its period most often; ties go to the first, then the shortest.
    """
    runs = found["runs"]

    def stronger(best: Column, run: Column) -> Column:
        # Lengths and periods are below 2**31, so the products fit.
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    best = F.aggregate(runs, F.lit(None).cast(RUN), stronger)
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", *[run[name].cast("string") for name in RUN.fieldNames()]), F.lit("\n")))
    return {
        "n_runs": F.size(runs).cast("bigint"),
        "start": best["start"],
        "length": best["length"],
        "period": best["period"],
        "exponent_milli": F.call_function("div", best["length"] * 1000, best["period"]),
        "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
        "collapsed_sha256": F.sha2(found["collapsed"], 256),
    }
