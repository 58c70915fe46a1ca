"""Runs of repeated words against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstack.llm import periodic_runs


def runs_by_search(words: list) -> list[tuple[int, int, int]]:
    """All runs by trying every period from every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start == 0 or words[start - 1] != words[start - 1 + period]):
                found.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_a_search_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randrange(12))]
        for _ in range(rng.randrange(5)):
            piece = [rng.randrange(letters + 1) for _ in range(rng.randint(1, 5))]
            words += piece * rng.randint(1, 9) + piece[: rng.randrange(len(piece) + 1)] + [rng.randrange(letters) for _ in range(rng.randrange(4))]
        assert periodic_runs.find_runs(np.array(words, np.int64)) == runs_by_search(words), words


def test_long_repeats_take_no_long_time():
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    # A long passage between two copies of a line, and a long period.
    words = np.concatenate([np.tile(np.arange(20_000), 5), np.arange(50), np.tile([7, 8, 9, 10, 11, 12, 13], 3)])
    assert periodic_runs.find_runs(words) == [(0, 100_050, 20_000)]


def test_report_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "x a a a a a a y", "say it say it  say it say it say it say it", "Zoë " * 9,
             "go on go on go on go on b b b b b b b", "\x1f no\x0bno\x0cno no no no no", "one two " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = docs.select("doc_id", "runs", periodic_runs.collapsed_runs("text").alias("found"))
    got = {r["doc_id"]: r for r in found.select("doc_id", "runs", "found", *[c.alias(n) for n, c in periodic_runs.run_report(F.col("found")).items()]).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row = runs_by_search(words), got[i]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert row["found"]["n_words"] == len(words) and row["n_runs"] == len(runs)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (best[1] and 1000 * best[1] // best[2])
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert found.limit(0).count() == 0
