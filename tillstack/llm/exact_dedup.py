"""Exact deduplication of texts by deterministic block naming.

Texts are cut into fixed-size blocks.  Equal blocks get equal integer names and different
blocks different ones; then adjacent names are paired and the pairs named in turn, until one
name is left per document.  Two texts are equal exactly when their last names are.

A name is a pair of integers: the block's bucket (a 64-bit hash) and its rank among the
sorted distinct blocks of that bucket.  A bucket nearly always holds one block, whose rank is
0, so each round only has to look for buckets with several and sort those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

BLOCK_BYTES = 4096
NAME = ["level", "bucket", "rank"]


def name_blocks(blocks: DataFrame, buckets: int | None = None) -> DataFrame:
    """Replace the binary column ``block`` by ``bucket`` and ``rank``, its collision-free name.

    ``buckets`` limits the number of buckets (none: all 64 bits).
    """
    bucket = F.xxhash64("block")
    if buckets:
        bucket = F.pmod(bucket, F.lit(buckets))
    blocks = blocks.withColumn("bucket", bucket)
    # Equal blocks collapse before the shuffle, so a block that many texts share costs one row a task.
    distinct = blocks.select("bucket", "block").distinct()
    shared = stored(distinct.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    if shared.isEmpty():
        return blocks.withColumn("rank", F.lit(0)).drop("block")
    ranks = (
        distinct.join(shared, "bucket", "left_semi")
        .withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("block")) - 1)
        .where("rank > 0")
    )
    return blocks.join(ranks, ["bucket", "block"], "left").fillna(0, ["rank"]).drop("block")


def name_texts(docs: DataFrame, text: Column, keep: list[str], block_bytes: int = BLOCK_BYTES,
               buckets: int | None = None) -> DataFrame:
    """Columns ``keep`` of every row, with ``level``, ``bucket`` and ``rank``: equal exactly for equal texts.

    Names are only unique within a round of pairing, so ``level`` tells the rounds apart.
    A null text counts as empty.  The number of rounds is the logarithm of the longest text's
    block count.
    """
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("_data") - 1, F.lit(0)), F.lit(block_bytes))
    blocks = (
        docs.select(F.struct(*keep).alias("kept"), data.alias("_data"), F.monotonically_increasing_id().alias("row"))
        .select("row", "kept", F.posexplode(F.transform(
            starts, lambda i: F.substring(F.col("_data"), i + 1, F.lit(block_bytes)))).alias("at", "block"),
            F.ceil(F.octet_length("_data") / block_bytes).alias("left"))
        .withColumn("kept", F.when(F.col("at") == 0, F.col("kept")))
    )
    named = stored(name_blocks(blocks, buckets), "named-blocks")
    level = 0
    done = named.where("left <= 1").select("kept", F.lit(level).alias("level"), "bucket", "rank")
    while not (going := named.where("left > 1")).isEmpty():
        pairs = going.groupBy("row", F.shiftright("at", 1).alias("at")).agg(
            F.max("kept").alias("kept"),
            F.max(F.ceil(F.col("left") / 2)).alias("left"),
            F.array_sort(F.collect_list(F.struct("at", "bucket", "rank"))).alias("pair"),
        )
        # Names have a fixed width, so their concatenation tells every pair apart.
        digits = F.transform("pair", lambda n: F.concat(F.lpad(F.hex(n["bucket"]), 16, "0"), F.lpad(F.hex(n["rank"]), 16, "0")))
        pairs = pairs.select("row", "at", "kept", "left", F.unhex(F.array_join(digits, "")).alias("block"))
        named = stored(name_blocks(pairs, buckets), "named-pairs")
        level += 1
        done = done.unionByName(named.where("left <= 1").select("kept", F.lit(level).alias("level"), "bucket", "rank"))
    return done.select("kept.*", *NAME)


def exact_groups(docs: DataFrame, keep: list[str] | None = None, **options) -> DataFrame:
    """Per row of (doc_id, text): ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest ``doc_id`` stays (null ids last); where that id is
    repeated, one of its rows does.  An empty table gives an empty result.
    """
    named = name_texts(docs, F.col("text"), keep or ["doc_id"], **options)
    named = stored(named.withColumn("row", F.monotonically_increasing_id()), "named-texts")
    groups = named.groupBy(*NAME).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = stored(groups.where("group_size > 1"), "text-groups")
    found = named.join(repeated, NAME, "left")
    alone = F.col("group_size").isNull()
    chosen = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    first = stored(
        found.where(~alone & chosen).groupBy(*NAME).agg(F.min("row").alias("first")), "kept-rows")
    return (
        found.join(first, NAME, "left")
        .withColumn("kept", alone | F.coalesce(F.col("row") == F.col("first"), F.lit(False)))
        .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
        .drop(*NAME, "row", "first")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and its text's SHA-256."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_groups(docs, ["doc_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
