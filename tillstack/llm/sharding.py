"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash positions.  A document belongs to the
first node clockwise of its key's position.  Each shard has a fixed room; documents beyond it
continue clockwise to the next shard with room, so shards end up equally full while most
documents stay where plain consistent hashing puts them.

Only counts reach the driver: one per ring position, a number that the data does not change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstack.llm.tables import literal_table, stored
from tillstack.sources.tables import read_table

RING = 4096


def ring_owners(shards: int, nodes: int) -> list[int]:
    """The shard owning each ring position: that of the first virtual node clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for k in range(nodes):
            digest = hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") % RING, shard)
    owners, owner = [0] * RING, at[min(at)]
    for position in reversed(range(RING)):
        owner = at.get(position, owner)
        owners[position] = owner
    return owners


def fill_ring(counts: dict[int, int], owners: list[int], shards: int) -> list[dict]:
    """Split each position's documents, by rank, into runs that go to one shard each.

    Rooms differ by at most one and add up to all documents.  Positions fill their own shard
    first; what overflows walks on clockwise.  A run (position, first, shard, slot) sends the
    ranks from ``first`` on to the shard's slots from ``slot`` on.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, over = [], []

    def place(position: int, first: int, count: int, shard: int) -> int:
        take = min(count, room[shard] - used[shard])
        if take:
            runs.append({"position": position, "first": first, "shard": shard, "slot": used[shard]})
            used[shard] += take
        return take

    for position, count in sorted(counts.items()):
        took = place(position, 0, count, owners[position])
        if took < count:
            over.append((position, took, count - took))
    for position, first, left in over:
        at = position
        while left:
            at = (at + 1) % RING
            took = place(position, first, left, owners[at])
            first, left = first + took, left - took
    return runs


def position_cells(counts: dict[int, int], cell_rows: int) -> dict[int, int]:
    """Cells of about ``cell_rows`` rows for every position that holds more than one of them."""
    return {position: -(-count // cell_rows) for position, count in counts.items() if count > cell_rows}


def assign_shards(docs: DataFrame, shards: int, nodes: int = 64, cell_rows: int = 20_000) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of shards differ by at most one.  The key is ``doc_id``; rows whose key is
    null or repeated share a ring position and spill over like any others.  Each position is
    ranked in cells of about ``cell_rows`` rows, split by the whole row's content, so no task
    ranks a whole position.  Existing columns ``shard`` and ``slot`` are replaced.  An empty
    table stays empty.
    """
    docs = docs.drop("shard", "slot")
    spark, columns = docs.sparkSession, docs.columns
    content = [F.col(c) for c in ("doc_id", "text_crc32", "text") if c in columns]
    position = F.pmod(F.xxhash64(F.lit("ring"), F.col("doc_id")), F.lit(RING)).cast("int")

    counts = {r[0]: r[1] for r in docs.groupBy(position).count().collect()}
    cells = position_cells(counts, cell_rows)
    placed = docs.select(
        F.struct(*columns).alias("row"),
        position.alias("position"),
        F.xxhash64(F.lit("cell"), *content).alias("cell"),
        F.xxhash64(*content).alias("order"),
    )
    split = literal_table(spark, [{"position": p, "cells": n} for p, n in cells.items()], "position: int, cells: int")
    placed = placed.join(F.broadcast(split), "position", "left").withColumn(
        "cell", F.pmod("cell", F.coalesce("cells", F.lit(1)))).drop("cells")
    before = Window.partitionBy("position").orderBy("cell")
    cell_starts = placed.groupBy("position", "cell").count().select(
        "position", "cell", (F.sum("count").over(before) - F.col("count")).alias("start"))
    runs = literal_table(spark, fill_ring(counts, ring_owners(shards, nodes), shards),
                         "position: int, first: bigint, shard: int, slot: bigint")
    runs = runs.groupBy("position").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("runs"))

    ranked = placed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("position", "cell").orderBy("order")) - 1)
    if cells:
        ranked = ranked.join(cell_starts, ["position", "cell"]).withColumn("rank", F.col("rank") + F.col("start"))
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("rank")), -1)
    return (
        ranked.join(F.broadcast(runs), "position")
        .withColumn("run", run)
        .select("row.*", F.col("run.shard").alias("shard"), (F.col("run.slot") + F.col("rank") - F.col("run.first")).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus 8 for the row itself; a null text has none and
    the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(stored(sized, "sized-documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
