"""Scores of the word model against a plain modified Kneser-Ney model with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tillstack.llm import language_model


def plain_scores(training: list[str], texts: list[str]) -> list[float]:
    def pairs_of(text):
        words = [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)).split(), "</s>"]
        return list(zip(["<s>", *words], words))

    pairs = Counter(pair for text in training for pair in pairs_of(text))
    count = Counter(word for text in training for _, word in pairs_of(text))
    before = Counter(word for _, word in pairs)

    def discounts(values):
        n = Counter(values)
        if not (n[1] and n[2] and n[3]):
            return {1: 0.5, 2: 0.5, 3: 0.5}
        y = n[1] / (n[1] + 2 * n[2])
        return {k: min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)}

    for_pairs, for_words = discounts(pairs.values()), discounts(before.values())
    spare = sum(for_words[min(n, 3)] for n in before.values())

    def chance(first, word):
        n = before[word]
        alone = (n - for_words[min(n, 3)] if n else 0) / len(pairs) + spare / len(pairs) / (len(count) + 1)
        after = [c for (v, _), c in pairs.items() if v == first]
        if not after:
            return alone
        seen = pairs[first, word]
        left = sum(for_pairs[min(c, 3)] for c in after)
        return ((seen - for_pairs[min(seen, 3)] if seen else 0) + left * alone) / sum(after)

    return [sum(math.log10(chance(*pair)) for pair in pairs_of(text)) for text in texts]


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 4000)
    rng = random.Random(2)
    words = [f"w{k}" for k in range(60)] + ["The", "THE", "é", "x,"]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t or None) for k, t in enumerate(texts + ["never seen words", "a\x1fb \x0bw1\tw2"])], "doc_id int, text string")
    model = language_model.train(docs.where("doc_id < 200"))
    assert model.shards > 3
    got = [r["score"] for r in language_model.score_texts(docs, model).orderBy("doc_id").collect()]
    # White space here is that of ASCII text; both ways the first word is unseen.
    odd = ["never seen words", "a_b w1 w2"]
    assert got == pytest.approx(plain_scores(texts[:200], texts + odd))
