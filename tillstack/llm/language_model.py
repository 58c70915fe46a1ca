"""An interpolated modified Kneser-Ney word model, counted and applied with Spark.

Counting tasks reduce their texts to distinct word pairs with counts, packed into one block per
shard.  A shard is a range of pair hashes, so even the pairs of a very common word are spread
over all shards.  Each shard becomes files of sorted hashes in a shared folder, which scoring
tasks map into memory; the system keeps one copy per machine, and no task loads a whole model.

The shared folder has to be mounted on every machine.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import tokens
from tillstack.llm.tables import stored
from tillstack.plans.workspace import fresh_folder
from tillstack.sources.tables import read_table

# Hashes of the marks before a text's first word and after its last.
BEGIN, END = np.uint64(1), np.uint64(2)
# Words a counting task gathers before it sums them up, and text bytes for each shard.
FLUSH_WORDS = 1_500_000
SHARD_BYTES = 16 << 20
PIECE_BYTES = 2 << 20
STATS = ["ones", "twos", "more", "total", "before", "count"]


@dataclass(frozen=True)
class Model:
    """Where the hash arrays lie, and the numbers that all tasks need."""

    folder: str
    shards: int
    words: int
    tokens: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    spare: float


def discounts(times: list[int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many entries occur 1, 2, 3 and 4 times.

    Where too few entries are rare for the estimate, half of the count's last step is taken off.
    """
    n1, n2, n3, n4 = times
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))


def word_pairs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, with one end mark per text, the word before it, and where each text's words begin."""
    words, upto = tokens.word_hashes(data, ends, tokens.SPACE)
    words = np.insert(words, upto, END)
    starts = np.concatenate(([0], (upto + np.arange(1, len(upto) + 1))[:-1])).astype(np.int64)
    before = np.roll(words, 1)
    before[starts] = BEGIN
    return words, before, starts


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return tokens.mixed(before * np.uint64(3) + tokens.mixed(words + np.uint64(7)))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of the hash's upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def summed(before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs sorted by hash: (hash, word before, word, count)."""
    hashes = pair_hashes(before, words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], before[order[first]], words[order[first]], np.add.reduceat(counts[order], first)


def pack(before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> bytes:
    """Pairs as bytes: the distinct words before, how many pairs each has, the words, the counts."""
    order = np.argsort(before)
    before, words, counts = before[order], words[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
    runs = np.diff(np.append(first, len(before))).astype(np.uint32)
    small = np.minimum(counts, 255).astype(np.uint8)
    large = counts[counts >= 255].astype(np.uint64)
    sizes = np.array([len(first), len(before), len(large)], np.uint64)
    return b"".join(a.tobytes() for a in (sizes, before[first], runs, words, small, large))


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, pairs, large = np.frombuffer(block, np.uint64, 3).astype(int)
    at, out = 24, []
    for kind, size in ((np.uint64, n), (np.uint32, n), (np.uint64, pairs), (np.uint8, pairs), (np.uint64, large)):
        out.append(np.frombuffer(block, kind, size, at))
        at += size * np.dtype(kind).itemsize
    counts = out[3].astype(np.int64)
    counts[counts == 255] = out[4].astype(np.int64)
    return np.repeat(out[0], out[1]), out[2], counts


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file of the model; a repeated task replaces it by the same content."""
    part = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, array)
    os.replace(part, f"{folder}/{name}.npy")


def shared_files(spark: SparkSession) -> str:
    """A fresh folder for model files, on the mounted shared folder."""
    url = urlparse(fresh_folder(spark, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("model files need spark.checkpoint.dir on a folder mounted on every machine")
    os.makedirs(url.path)
    return url.path


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and write the model's files.  Null texts count as empty."""
    spark = docs.sparkSession
    folder = shared_files(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            before, words = (np.concatenate(side) for side in zip(*held))
            held.clear()
            hashes, before, words, counts = summed(before, words, np.ones(len(words), np.int64))
            cuts = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
            full = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
            blocks = [pack(*(a[cuts[k]:cuts[k + 1]] for a in (before, words, counts))) for k in full]
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blocks, pa.binary())], ["shard", "block"])

        for batch in batches:
            for _, data, ends in tokens.text_pieces(batch.column("text"), PIECE_BYTES):
                words, before, _ = word_pairs(data, ends)
                held.append((before, words))
                if sum(len(w) for _, w in held) >= FLUSH_WORDS:
                    yield flush()
        if held:
            yield flush()

    def merge(group: pa.Table) -> pa.Table:
        # Several tasks merge at once on a machine, so each array goes as soon as it is used up.
        shard = group.column("shard")[0].as_py()
        parts = [unpack(b.as_py()) for b in group.column("block")]
        before, words, counts = (np.concatenate([part[k] for part in parts]) for k in range(3))
        del parts, group
        hashes, before, words, counts = summed(before, words, counts)
        once = counts == 1
        save(folder, f"once-{shard}", hashes[once])
        save(folder, f"often-{shard}", hashes[~once])
        save(folder, f"counts-{shard}", counts[~once].astype(np.uint64))
        del hashes
        known = np.union1d(np.unique(before), np.unique(words))
        some = lambda at, values: np.bincount(at, values, len(known)).astype(np.int64)
        at = np.searchsorted(known, before)
        del before
        stats = [some(at, once), some(at, counts == 2), some(at, counts > 2), some(at, counts)]
        at = np.searchsorted(known, words)
        del words
        stats += [some(at, None), some(at, counts)]
        # The shard's counts of counts ride on its first row.
        times = [np.where(np.arange(len(known)) == 0, (counts == k).sum(), 0) for k in (1, 2, 3, 4)]
        return pa.table([pa.array(c, pa.int64()) for c in [known.view(np.int64), *stats, *times]], ["word", *STATS, "n1", "n2", "n3", "n4"])

    fields = ", ".join(f"{c} bigint" for c in ["word", *STATS, "n1", "n2", "n3", "n4"])
    blocks = docs.select("text").mapInArrow(count, "shard int, block binary")
    partial = stored(blocks.groupBy("shard").applyInArrow(merge, fields), "word-counts", "zstd")
    pair_times = partial.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in (1, 2, 3, 4)]).first()
    vocabulary = stored(partial.groupBy("word").agg(*[F.sum(c).alias(c) for c in STATS]), "vocabulary", "zstd")
    total = vocabulary.agg(
        F.count_if(F.col("count") > 0), F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("before"), F.lit(0)),
        *[F.count_if(F.col("before") == k) for k in (1, 2, 3, 4)], F.count_if(F.col("before") > 2)).first()
    word_discounts = discounts(list(total[3:7]))
    spare = sum(d * n for d, n in zip(word_discounts, (total[3], total[4], total[7])))

    def write_words(group: pa.Table) -> pa.Table:
        hashes = group.column("word").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        shard = group.column("shard")[0].as_py()
        save(folder, f"words-{shard}", hashes[order])
        save(folder, f"stats-{shard}", np.stack([group.column(c).to_numpy()[order] for c in STATS], axis=1))
        return pa.table([pa.array([len(order)], pa.int64())], ["words"])

    upper = F.shiftrightunsigned("word", 32)
    shard = F.shiftrightunsigned(upper * F.lit(shards), 32).cast("int")
    vocabulary.withColumn("shard", shard).groupBy("shard").applyInArrow(write_words, "words bigint").agg(F.sum("words")).first()
    return Model(folder, shards, total[0], total[1], total[2], discounts(list(pair_times)), word_discounts, spare)


@lru_cache(maxsize=4096)
def opened(path: str) -> np.ndarray:
    """A model file mapped into memory.  It stays mapped, so pages read once are found again at no cost."""
    return np.load(path, mmap_mode="r")


def look_up(model: Model, names: tuple[str, str | None], hashes: np.ndarray, width: int = 1) -> np.ndarray:
    """Values of sorted distinct ``hashes`` in the model's arrays; 0 where absent, 1 for mere presence."""
    found = np.zeros((len(hashes), width), np.int64)
    cuts = np.searchsorted(shard_of(hashes, model.shards), np.arange(model.shards + 1))
    for k in range(model.shards):
        part = hashes[cuts[k] : cuts[k + 1]]
        if not len(part) or not os.path.exists(f"{model.folder}/{names[0]}-{k}.npy"):
            continue
        known = opened(f"{model.folder}/{names[0]}-{k}.npy")
        if len(known):
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            hit = np.flatnonzero(known[at] == part)
            values = opened(f"{model.folder}/{names[1]}-{k}.npy")[at[hit]] if names[1] else np.ones(len(hit), np.int64)
            found[cuts[k] + hit] = values.reshape(len(hit), width)
    return found


def token_scores(model: Model, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 probability of each word after the one before it, its count in training)."""
    known, where = np.unique(np.concatenate((before, words)), return_inverse=True)
    stats = look_up(model, ("words", "stats"), known, len(STATS))
    context, own = stats[where[: len(before)]], stats[where[len(before) :]]
    pairs, at = np.unique(pair_hashes(before, words), return_inverse=True)
    seen = (look_up(model, ("once", None), pairs) + look_up(model, ("often", "counts"), pairs))[at, 0]

    def cut(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
        return counts - np.array([0.0, *off])[np.minimum(counts, 3)]

    pairs_total = max(model.pairs, 1)
    alone = cut(own[:, 4], model.word_discounts) / pairs_total + (model.spare / pairs_total if model.pairs else 1) / (model.words + 1)
    total = np.maximum(context[:, 3], 1)
    left = np.where(context[:, 3] > 0, context[:, :3] @ np.array(model.pair_discounts) / total, 1)
    return np.log10(cut(seen, model.pair_discounts) / total + left * alone), own[:, 5]


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of (doc_id, text).

    ``score`` is the text's log10 probability, end mark included, and ``base_score`` that of
    add-one word counts.  A null text is scored as an empty one: just its end.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for _, data, ends in tokens.text_pieces(batch.column("text"), PIECE_BYTES):
                words, before, starts = word_pairs(data, ends)
                scores, counts = token_scores(model, before, words)
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                sizes = np.diff(np.append(starts, len(words)))
                for column, values in zip(columns, (sizes, *(np.add.reduceat(v, starts) for v in ((counts > 0).astype(np.int64), base, scores)))):
                    column.append(values)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, map(np.concatenate, columns))], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def perplexity(score: Column, n_tokens: Column) -> Column:
    """How many words the model hesitates between, on average."""
    return F.pow(F.lit(10.0), -score / n_tokens)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability; a seventh, by checksum of the id, is held out of training."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"))
