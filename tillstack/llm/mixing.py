"""Mixing sources to target weights.

Every source gets a share of the mixture's words.  A source that must give more than it has
is repeated in whole passes, and a last part pass takes whole documents up to the target.
Documents are drawn in blocks of a fixed random order.  A splitting tree divides the blocks
of all sources among the output shards: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many blocks of every source go left.  Each shard
then takes its quota of blocks, all disjoint, and shuffles its own documents.

The driver sees a few numbers per source, never documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstack.llm.tables import literal_table, stored
from tillstack.sources.tables import read_table

MAX_REPEAT = 3
MAX_SOURCES = 50_000
# Times the part pass resumes after a document that was too long for what was left.
PART_ROUNDS = 5
WORD = r"[^\x20\x09-\x0D]+"
# Positions in the random order are below this, which a double holds exactly.
ORDER = 1 << 52


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                  max_repeat: float = MAX_REPEAT) -> dict[str | None, float]:
    """Words each source should give so that all together equal the sum of ``sizes``.

    Shares follow the weights; no source gives more than ``max_repeat`` times its size, and
    what it cannot give is shared again among the others by weight.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > max_repeat * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_sources}
        for s in full:
            targets[s] = float(max_repeat * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def split_quotas(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many blocks of each source every shard gets; each shard's total is even to one block."""
    random = np.random.default_rng(seed)

    def split(colours: np.ndarray, shards: int) -> list[list[int]]:
        if shards == 1:
            return [colours.tolist()]
        left = shards // 2
        drawn = random.multivariate_hypergeometric(colours, int(colours.sum()) * left // shards, method="marginals")
        return split(drawn, left) + split(colours - drawn, shards - left)

    return split(np.array(blocks, dtype=np.int64), shards)


def _prefix_ends(docs: DataFrame, need: dict[int, float]) -> dict[int, tuple[int, int]]:
    """Per source number, how far its order can be followed within ``need`` words.

    Gives (end, words): documents placed before ``end`` hold ``words`` words, and the next
    one would exceed the need.  Blocks are summed first, so only one block per source is
    added up document by document.
    """
    spark = docs.sparkSession
    wanted = literal_table(spark, [{"number": s, "need": w} for s, w in need.items()], "number: int, need: double")
    docs = docs.join(F.broadcast(wanted), "number")
    over_blocks = Window.partitionBy("number").orderBy("block")
    blocks = docs.groupBy("number", "need", "block").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(over_blocks) - F.col("words"))
    edge = blocks.where("before <= need AND before + words > need").select("number", "block", "before")
    # Documents of equal place move together: one running sum covers all of them.
    running = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
    over = docs.join(edge, ["number", "block"]).withColumn("words", F.col("before") + running).where("words > need")
    first = over.groupBy("number").agg(F.min("place").alias("end")).join(edge, "number")
    ends = docs.join(first, ["number", "block"]).groupBy("number", "end", "before").agg(
        F.coalesce(F.sum(F.when(F.col("place") < F.col("end"), F.col("size"))), F.lit(0)).alias("words"))
    return {r["number"]: (r["end"], r["before"] + r["words"]) for r in ends.collect()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, shards: int = 16, seed: int = 17,
                block_docs: int = 64, size: Column | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to every row.

    ``weights`` maps sources to shares; without it, sources in code-point order (null last)
    weigh 1, 2, 3, 1, 2, ...  ``size`` defaults to the words of ``text``.  ``taken`` is how
    many words of the document the mixture holds, repeats counted, and ``copies`` lists the
    output shard of each repeat.  The order depends on ``doc_id`` and ``seed`` alone, so reruns
    agree; rows that share an id, null ones too, are drawn together.  Null and empty texts have
    size 0.  Existing columns with the added names are replaced.  More than ``MAX_SOURCES``
    sources raise an error.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)) if size is None else size
    docs = docs.withColumn("size", size.cast("long")).drop("source_size", "target", "taken", "copies")
    stats = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    stats.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = {r["source"]: r["size"] for r in stats}
    weights = weights or {s: i % 3 + 1 for i, s in enumerate(sizes)}
    targets = share_targets(sizes, weights)

    sources = []
    for number, r in enumerate(stats):
        whole = min(int(targets[r["source"]] // r["size"]), MAX_REPEAT) if r["size"] else 0
        sources.append({
            "number": number, "source": r["source"], "source_size": r["size"], "target": targets[r["source"]],
            "whole": whole, "blocks": max(1, r["docs"] // block_docs), "cuts": []})
    fields = ("number: int, source: string, source_size: bigint, target: double, whole: int, blocks: bigint, "
              "cuts: array<struct<after: bigint, upto: bigint, most: bigint>>, quotas: array<bigint>")

    def placed(rows: DataFrame) -> DataFrame:
        """Every row with its source's numbers, its place in the random order, and its block."""
        table = F.broadcast(literal_table(spark, sources, fields).withColumnRenamed("source", "_source"))
        place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(ORDER))
        return (
            rows.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("place", place)
            .withColumn("block", F.floor(F.col("place") / ORDER * F.col("blocks")))
        )

    # The part pass: follow the order to the last document that fits, then on with those that still fit.
    skinny = stored(placed(docs.select("doc_id", "source", "size")).select("number", "place", "block", "size"), "mix-order")
    left = {s["number"]: s["target"] - s["whole"] * s["source_size"] for s in sources}
    after, most = dict.fromkeys(left, -1), dict.fromkeys(left, 1 << 62)
    for _ in range(PART_ROUNDS):
        limits = literal_table(spark, [{"number": n, "after": after[n], "most": most[n]} for n in left if left[n] >= 1],
                               "number: int, after: bigint, most: bigint")
        rest = skinny.join(F.broadcast(limits), "number").where("place > after AND size <= most").drop("after", "most")
        found = _prefix_ends(rest, {n: w for n, w in left.items() if w >= 1})
        for n in [n for n in left if left[n] >= 1]:
            end, words = found.get(n, (ORDER, 0))
            sources[n]["cuts"].append({"after": after[n], "upto": end, "most": most[n]})
            left[n] = left[n] - words if n in found else 0
            after[n], most[n] = end, int(left[n])

    # Blocks drawn per source: all of each whole pass, and those the part pass reaches into.
    drawn = [s["blocks"] * s["whole"] + (s["blocks"] * s["cuts"][0]["upto"] // ORDER + 1 if s["cuts"] else 0) for s in sources]
    quotas = np.cumsum(split_quotas(drawn, shards, seed), axis=0) if sources else []
    for n, s in enumerate(sources):
        s["quotas"] = [int(q[n]) for q in quotas]

    extra = F.exists("cuts", lambda c: (F.col("place") > c["after"]) & (F.col("place") < c["upto"]) & (F.col("size") <= c["most"]))
    times = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")
    # The few late documents that fill up the part pass lie past all quotas and join the last shard.
    shard = lambda k: F.least(F.lit(shards - 1), F.size(F.filter(
        "quotas", lambda q: q <= (k - 1) * F.col("blocks") + F.col("block"))))
    return (
        placed(docs)
        .withColumn("times", times)
        .withColumn("taken", F.col("size") * F.col("times"))
        .withColumn("copies", F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(1), F.col("times")), shard)).otherwise(F.array().cast("array<int>")))
        .select(*docs.columns, "source_size", "target", "taken", "copies")
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixture itself: every drawn copy of every document, with the columns of ``docs``.

    Copies are grouped by output shard and shuffled within it.  See :func:`mix_sources`.
    """
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    mixed = mix_sources(whole, seed=seed, **options)
    copies = mixed.select("row", "doc_id", F.posexplode("copies").alias("repeat", "shard"))
    spread = F.xxhash64(F.lit(seed), "doc_id", "repeat")
    return (
        copies.withColumn("spread", spread).repartitionByRange("shard", "spread")
        .sortWithinPartitions("shard", "spread").select("row.*")
    )


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture of all sources takes."""
    docs = read_table(spark, sf_dir, "documents")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "document-words")
    return mix_sources(sized, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
