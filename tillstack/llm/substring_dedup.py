"""Removing long passages that occur more than once in a corpus.

Every 400-byte string of a text has an anchor: the 32-byte piece in it with the smallest hash.
Equal strings have equal anchors, so strings only need comparing with others of their anchor.
Strings that start side by side mostly share one anchor; together they form a region.

Regions that occur twice as a whole are repeated throughout and need no text.  The other
regions of a shared anchor are gathered in shards, and a suffix array of each shard, built by
induced sorting, shows which strings start twice.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import tokens
from tillstack.llm.suffixes import repeats_neighbour
from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
SHARD_BYTES = 1 << 20
# An anchor whose regions would overfill a shard is spread over tasks string by string instead.
MOST_REGIONS = SHARD_BYTES // LENGTH
# Strings starting in one stretch of a text are handled together.
STRETCH = 1 << 22


def find_regions(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, region hash, first start, last start) of every region of a text."""
    found = []
    for base in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[base : base + STRETCH + LENGTH - 1]
        pieces = np.arange(len(part) - ANCHOR + 1)
        hashes = tokens.range_hashes(part, pieces, pieces + ANCHOR)
        # The lower bits hold the place, so the smallest value also says where; the first wins a tie.
        ranked = hashes & ~np.uint64(0xFFFFFF) | pieces.astype(np.uint64)
        width = LENGTH - ANCHOR + 1
        blocks = -(-len(ranked) // width)
        padded = np.full(blocks * width, ~np.uint64(0))
        padded[: len(ranked)] = ranked
        padded = padded.reshape(blocks, width)
        ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, axis=1).ravel()
        starts = len(part) - LENGTH + 1
        at = (np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts]) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], starts) - 1
        anchor = at[first]
        content = tokens.range_hashes(part, first, last + LENGTH)
        region = tokens.mixed(content + (anchor - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found.append((hashes[anchor], region, first + base, last + base))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2


def text_regions(docs: DataFrame) -> DataFrame:
    """(key, anchor, region, first, last) for all texts of (key, text)."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, columns = [], []
            for number, data, _ in tokens.text_pieces(batch.column("text"), 1):
                found = find_regions(data)
                keys.append(np.full(len(found[0]), number))
                columns.append(found)
            if columns:
                anchor, region, first, last = (np.concatenate(side) for side in zip(*columns))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.concatenate(keys))), pa.array(anchor.view(np.int64)),
                     pa.array(region.view(np.int64)), pa.array(first), pa.array(last)],
                    ["key", "anchor", "region", "first", "last"])

    return docs.mapInArrow(regions, "key binary, anchor bigint, region bigint, first bigint, last bigint")


def region_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (key, anchor, region, first, last, many) with the bytes that its strings cover."""
    size = F.col("last") - F.col("first") + LENGTH
    return texts.join(wanted, "key").select(
        *wanted.columns, F.substring(F.encode("text", "UTF-8"), (F.col("first") + 1).cast("int"), size.cast("int")).alias("bytes"))


def repeats_in_shards(regions: DataFrame) -> DataFrame:
    """(key, first, last): starts of strings that other regions of the same anchor hold too."""
    size = regions.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))

    def search(shard: pa.Table) -> pa.Table:
        blocks = shard.column("bytes").to_pylist()
        sizes = np.array([len(b) for b in blocks])
        # Bytes become symbols from 2 on; 1 ends each region and 0 the shard.
        text = np.frombuffer(b"\0".join([*blocks, b""]), np.uint8).astype(np.int64) + 2
        ends = np.cumsum(sizes + 1) - 1
        text[ends] = 1
        found = repeats_neighbour(np.append(text, 0), LENGTH)
        owner = np.repeat(np.arange(len(blocks)), sizes + 1)
        place = np.arange(len(text)) - (ends - sizes)[owner]
        found = found[:-1] & (place <= sizes[owner] - LENGTH)
        edge = np.diff(np.concatenate(([0], found.astype(np.int8), [0])))
        start, stop = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) - 1
        base = shard.column("first").to_numpy()[owner[start]]
        return pa.table([shard.column("key").take(pa.array(owner[start])), pa.array(base + place[start]), pa.array(base + place[stop])],
                        ["key", "first", "last"])

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    return regions.select(shard, "key", "first", "bytes").groupBy("shard").applyInArrow(search, "key binary, first bigint, last bigint")


def repeats_by_string(regions: DataFrame) -> DataFrame:
    """The same for anchors with very many regions: every string is counted by its MD5."""
    starts = regions.select("key", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("bytes") - LENGTH + 1),
        lambda i: F.unhex(F.md5(F.substring(F.col("bytes"), i, F.lit(LENGTH)))))).alias("at", "string"))
    starts = stored(starts.select("key", (F.col("first") + F.col("at")).alias("first"), "string"), "common-strings")
    again = starts.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    return starts.join(again, "string", "left_semi").select("key", "first", F.col("first").alias("last"))


def remove_repeats(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """(key, n_removed, n_spans, kept_sha256, kept_text) of the texts that hold repeated strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                first, last = (spans.values.field(k).to_numpy() for k in (0, 1))
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, last + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, zip(*rows))] if rows else [batch.column("key"), *[pa.array([])] * 4],
                                             ["key", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    spans = repeats.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "key").select("key", "text", "spans").mapInArrow(
        cut, "key binary, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of (doc_id, text).

    Removes each byte that lies in a 400-byte string starting at two or more places, in one text
    or several.  Strings are judged on the given texts, matches never cross texts, and null counts
    as empty.  Of equal texts of 400 bytes or more nothing is left.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    rows = stored(keyed.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "document-bytes")
    copied = stored(rows.where(F.col("n_bytes") >= LENGTH).groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied")), "copied-texts")

    regions = stored(text_regions(keyed.select("key", "text")), "text-regions")
    place = F.struct("key", "first", "last")
    kinds = stored(
        regions.groupBy("anchor", "region").agg(F.min(place).alias("one"), F.max(place).alias("other"))
        .select("anchor", "region", "one", (F.col("one") != F.col("other")).alias("repeated")), "region-kinds")
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = stored(
        kinds.join(shared, "anchor").select("one.key", "anchor", "region", "one.first", "one.last", (F.col("kinds") > MOST_REGIONS).alias("many")),
        "shared-regions")
    whole = stored(
        regions.join(kinds.where("repeated").select("anchor", "region"), ["anchor", "region"], "left_semi").select("key", "first", "last").distinct(),
        "repeated-regions")

    needed = wanted.select("key").union(whole.select("key")).distinct()
    texts = stored(keyed.select("key", "text").join(needed, "key", "left_semi").dropDuplicates(["key"]), "texts-with-repeats")
    compared = stored(region_texts(texts, wanted), "region-bytes")
    repeats = whole.union(repeats_in_shards(compared.where("NOT many"))).union(repeats_by_string(compared.where("many")))
    results = remove_repeats(texts, repeats).drop("kept_text")
    found = rows.join(copied, "key", "left").join(results, "key", "left")
    return found.select(
        "doc_id", "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in passages that the corpus holds more than once."""
    return cut_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
