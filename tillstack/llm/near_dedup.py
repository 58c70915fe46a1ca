"""Near-duplicate documents by probability-weighted minimum hashing.

Texts are compared by their runs of five words, weighted by how often each occurs.  Every run
sends arrivals of a Poisson process, at a rate equal to its weight, to random registers; the
first arrival at each register signs the text.  Later arrivals cannot win once every register
has an earlier one, so each text stops early.  Two texts agree in a register with a probability
equal to their probability Jaccard similarity.

Texts that agree in a whole band of registers share a bucket.  All texts of a bucket are first
compared with its leader, the text that has most company in all buckets; that joins most copies.
In a bucket that still holds several groups, every text outside the largest is then compared with
all others.  So no pair that shares a band stays unexamined unless its texts are in one group
already.  Where a bucket holds many texts alike by less than the limit, this takes time in
proportion to the square of their number, in blocks of bounded size that are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import tokens
from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

RUN_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band once in 150,000 times.
BANDS, BAND_REGISTERS = 30, 5
# Larger buckets are split into blocks of about so many texts and bytes, compared two by two.
SMALL_BUCKET, BLOCK_BYTES = 512, 1 << 22
# So many different runs are looked at together when texts of a block are compared.
STRIP_RUNS = 4096
# Candidate texts are marked in so many bits (2 MB), in pages of 4 KB as Spark's bitmap functions make them.
MARK_BITS, PAGE_BITS = 1 << 24, 1 << 15
PIECE_BYTES = 1 << 20


def weighted_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, run hash, count) of all distinct word runs, sorted by text and hash.

    A text of fewer words than a run has one run, all its words.
    """
    words, upto = tokens.word_hashes(data, ends, tokens.PUNCTUATION)
    begin = np.concatenate(([0], upto[:-1])).astype(np.int64)
    sizes = upto - begin
    runs = np.where(sizes > 0, np.maximum(sizes - RUN_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(ends)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + begin[text]
    hashes = np.zeros(len(text), np.uint64)
    for k in range(RUN_WORDS):
        inside = at + k < upto[text]
        hashes[inside] = tokens.mixed(hashes[inside] * np.uint64(3) + words[at[inside] + k])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def sign_texts(text: np.ndarray, runs: np.ndarray, weights: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Each text's signature: the run whose arrival came first at every register."""
    earliest = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    at = np.zeros(len(runs))
    seed = runs
    while len(runs):
        seed = random = tokens.mixed(seed + np.uint64(0x9E3779B97F4A7C15))
        at = at - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights
        slot = text * registers + (tokens.mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, at)
        won = at == earliest[slot]
        winner[slot[won]] = runs[won]
        going = at < earliest.reshape(n_texts, registers).max(axis=1)[text]
        text, runs, weights, at, seed = text[going], runs[going], weights[going], at[going], seed[going]
    return winner.reshape(n_texts, registers)


def signed_bands(text: np.ndarray, runs: np.ndarray, weights: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """For every text the bucket of each band; none for a text without runs."""
    bands = sign_texts(text, runs, weights, n_texts, BANDS * BAND_REGISTERS).reshape(n_texts, BANDS, BAND_REGISTERS)
    mix = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_REGISTERS):
        mix = tokens.mixed(mix * np.uint64(3) + bands[:, :, k])
    filled = np.bincount(text, minlength=n_texts) > 0
    return [row if some else row[:0] for row, some in zip(mix.view(np.int64), filled)]


def band_buckets(texts: pa.Array) -> list[np.ndarray]:
    """For every text its buckets; none for a text without words.

    A text that repeats runs is signed twice, with its counts and with every run counted once,
    so that it meets texts alike by either similarity.  Without repeats both are the same.
    """
    buckets = []
    for _, data, ends in tokens.text_pieces(texts, PIECE_BYTES):
        text, runs, counts = weighted_runs(data, ends)
        repeats = (np.bincount(text[counts > 1], minlength=len(ends)) > 0)[text]
        weighted = signed_bands(text, runs, counts.astype(float), len(ends))
        plain = signed_bands(text[repeats], runs[repeats], np.ones(repeats.sum()), len(ends))
        buckets += [np.concatenate(both) for both in zip(weighted, plain)]
    return buckets


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The larger of probability Jaccard (runs weighted) and plain Jaccard (runs as sets).

    A text repeated within itself thus still matches its single form.
    """
    runs = np.union1d(a[0], b[0])
    if not len(runs):
        return 0.0
    x, y = np.zeros(len(runs)), np.zeros(len(runs))
    x[np.searchsorted(runs, a[0])] = a[1] / a[1].sum()
    y[np.searchsorted(runs, b[0])] = b[1] / b[1].sum()
    both = (x > 0) & (y > 0)
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, both = x[order], y[order], both[order]
    # For run i, the sum over k of max(x_k / x_i, y_k / y_i): runs of higher ratio count by x.
    higher, lower = x.sum() - np.cumsum(x) + x, np.cumsum(y) - y
    weighted = (1 / (higher[both] / x[both] + lower[both] / y[both])).sum()
    return float(max(weighted, both.mean()))


def text_runs(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distinct run hashes, their counts) of every text."""
    out = []
    for _, data, ends in tokens.text_pieces(texts, PIECE_BYTES):
        text, runs, counts = weighted_runs(data, ends)
        cuts = np.searchsorted(text, np.arange(len(ends) + 1))
        out += [(runs[i:j], counts[i:j]) for i, j in zip(cuts, cuts[1:])]
    return out


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar; ``texts`` has (key, text)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(text_runs(batch.column("text_a")), text_runs(batch.column("text_b")))
            alike = pa.array([similarity(a, b) >= SIMILARITY for a, b in sides], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    with_a = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def possible_pairs(texts: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """For each text of ``rows`` and each text, whether the two can be similar.

    Exact for texts that repeat no run.  For others the part of either text's weight in runs of the
    other bounds their weighted similarity from above.
    """
    sizes = np.array([len(runs) for runs, _ in texts])
    repeats = np.array([bool((counts > 1).any()) for _, counts in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    weights = np.concatenate([counts / max(counts.sum(), 1) for _, counts in texts])
    _, number, times = np.unique(np.concatenate([runs for runs, _ in texts]), return_inverse=True, return_counts=True)
    # Runs of a single text are shared by no pair.
    common = times[number] > 1
    owner, weights, number = owner[common], weights[common], (np.cumsum(times > 1) - 1)[number[common]]
    order = np.argsort(number, kind="stable")
    owner, weights, number = owner[order], weights[order], number[order]
    shared, inside, covered = np.zeros((3, len(rows), len(texts)), np.float32)
    for low in range(0, int((times > 1).sum()), STRIP_RUNS):
        part = slice(*np.searchsorted(number, [low, low + STRIP_RUNS]))
        place = owner[part], number[part] - low
        has = np.zeros((len(texts), STRIP_RUNS), np.float32)
        has[place] = 1
        shared += has[rows] @ has.T
        if repeats.any():
            weighted = np.zeros_like(has)
            weighted[place] = weights[part]
            inside += weighted[rows] @ has.T
            covered += has[rows] @ weighted.T
    possible = shared >= (SIMILARITY - 1e-6) * (sizes[rows][:, None] + sizes - shared)
    return possible | ((repeats[rows][:, None] | repeats) & (np.minimum(inside, covered) >= SIMILARITY - 1e-4))


def joining_links(texts: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts, just enough to join all of the numbered ``groups`` that such pairs connect."""
    rows = np.flatnonzero(groups != np.bincount(groups).argmax())
    if not len(rows):
        return []
    groups, links = groups.copy(), []
    for row, possible in zip(rows, possible_pairs(texts, rows)):
        while len(others := np.flatnonzero(possible & (groups != groups[row]))):
            other = others[0]
            possible[other] = False
            if similarity(texts[row], texts[other]) >= SIMILARITY:
                links.append((row, other))
                groups[groups == groups[other]] = groups[row]
    return links


def links_within(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the groups of ``roots`` that similar texts of one bucket connect."""
    placed = members.join(roots.select("key", "root"), "key")
    several = placed.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"),
        F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("key")).alias("texts")).where("low < high")
    # Texts that meet in several bands are compared once if they are the same ones each time.
    several = several.groupBy("texts", "size", "bytes").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.greatest(F.col("size") / SMALL_BUCKET, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = placed.select("bucket", "key", "root").join(several, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    placed = stored(placed.withColumn("other", F.explode(F.expr(
        "IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), other -> other <> block))"))), "open-buckets")

    def search(block: pa.Table) -> pa.Table:
        root = block.column("root").combine_chunks()
        groups = root.dictionary_encode().indices.to_numpy()
        links = joining_links(text_runs(block.column("text").combine_chunks()), groups) if groups.any() else []
        sides = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([root.take(pa.array(side)) for side in sides], ["a", "b"])

    both = placed.select("bucket", "key", "root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return both.join(texts, "key").groupBy("bucket", "one", "two").applyInArrow(search, "a binary, b binary")


def merge_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (key, root, ...) after joining all groups that ``links`` (a, b) connect.

    Every group points to its smallest neighbour, links move to the new roots, and so on until
    none is left between groups; the number of passes is the logarithm of the longest chain.
    """
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("to")).where("to < a")
        least = stored(least, "group-moves")
        moves = least.select(F.col("a").alias("root"), "to")
        roots = stored(
            roots.join(moves, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to"), "group-roots")
        for side in ("a", "b"):
            links = links.join(least.select(F.col("a").alias(side), "to"), side, "left").withColumn(
                side, F.coalesce("to", side)).drop("to")
        links = stored(links.select("a", "b").where("a <> b").distinct(), "group-links")
    return roots


def likely_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``keys``, and few others.

    Every key marks one bit of a table of fixed size, so rows are dropped where they are read and
    their texts need no shuffle.  The more keys there are, the more other rows remain.
    """
    mark = F.pmod(F.xxhash64("key"), F.lit(MARK_BITS))
    page, bit = F.floor(mark / PAGE_BITS), (mark % PAGE_BITS).cast("int")
    # Spark numbers pages and the values in them from 1.
    pages = keys.select((mark + 1).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(pages), page + 1 == F.col("page")).where(marked).select(rows.columns)


def texts_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``texts`` (key, text) for each of the distinct ``keys``."""
    # Spark would move a semi join below the marks, and so shuffle all texts.
    return likely_rows(texts, keys).join(keys.select("key"), "key").dropDuplicates(["key"])


def near_groups(docs: DataFrame) -> DataFrame:
    """(key, root) for every text that has a near copy: equal roots mean one group.

    ``key`` is the MD5 of the text as 16 bytes; texts without a near copy are left out.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("bytes"), pa.array(band_buckets(batch.column("text")), pa.list_(pa.int64()))],
                ["key", "bytes", "buckets"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    signed = docs.select(key.alias("key"), size, "text").mapInArrow(sign, "key binary, bytes int, buckets array<bigint>")
    signed = stored(signed.dropDuplicates(["key"]), "signed-texts")
    members = signed.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "key", "bytes")
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(crowded, "bucket"), "crowded-buckets")
    roots = stored(members.groupBy("key").agg(F.sum("size").alias("company")).withColumn("root", F.col("key")), "group-roots")
    texts = stored(texts_of(docs.select(key.alias("key"), "text"), roots), "candidate-texts")

    leaders = members.join(roots, "key").groupBy("bucket").agg(F.max(F.struct("company", "key")).alias("first"))
    pairs = members.join(leaders, "bucket").select(F.col("first.key").alias("a"), F.col("key").alias("b")).where("a <> b")
    roots = merge_links(roots, stored(similar_pairs(pairs.distinct(), texts), "group-links"))
    # In a bucket of two the leader has met everyone.
    links = links_within(members.where("size > 2").select("bucket", "key", "bytes"), roots, texts)
    return merge_links(roots, stored(links.distinct(), "group-links")).select("key", "root")


def group_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, key, group, group_size, kept) for every row of (doc_id, text).

    ``group`` is the smallest ``doc_id`` of all documents whose texts are equal or linked by
    near copies; ``kept`` marks one row of each group.  Texts without words, null ones too, are
    alike only if equal.  Documents with null ids take part; a group of only such has a null id.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    roots = near_groups(docs)
    rows = stored(docs.select("doc_id", key.alias("key"), F.monotonically_increasing_id().alias("row")), "document-keys")
    rows = stored(rows.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "document-roots")
    groups = rows.groupBy("root").agg(
        F.min("doc_id").alias("group"), F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    large = stored(groups.where("group_size > 1"), "document-groups")
    alone = F.col("group_size").isNull()
    return rows.join(large, "root", "left").select(
        "doc_id", "key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("group")).alias("group"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged.

    Of fully repeated ids and texts one row stays.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    rows = group_documents(docs.select("doc_id", "text"))
    crowded = rows.where("group_size > 1").groupBy("doc_id", "key").agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
    crowded = stored(crowded.where("rows > 1 OR NOT kept"), "dropped-documents")

    # Longer than every column's name, so it hides none.
    own = "k" * (1 + max(map(len, docs.columns)))

    def same(given: DataFrame):
        return F.col(own).eqNullSafe(given["key"]) & docs["doc_id"].eqNullSafe(given["doc_id"])

    keyed = docs.withColumn(own, key)
    single = keyed.join(crowded, same(crowded), "left_anti")
    repeated = crowded.where("kept")
    if not repeated.isEmpty():
        single = single.union(keyed.join(repeated, same(repeated), "left_semi").dropDuplicates([own, "doc_id"]))
    return single.drop(own)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id and size of its group of near copies, and whether it stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return group_documents(docs).drop("key")
