"""Finding benchmark passages inside training documents.

Both sides are reduced to lower-case words.  Every run of ten consecutive words of a
benchmark item is a window; an item of fewer words is one window as a whole.  The windows
form a set that is sent to every task, and each document is scanned against it in place, so
document text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

WINDOW = 10
# ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# More benchmark windows than this are matched by a shuffled join instead of a set in every task.
MAX_SET = 200_000
NO_HITS = "cast(array() AS array<struct<at: int, n: int, gram: string>>)"


def words(text: Column) -> Column:
    """Lower-case (A-Z only) words of a text; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), lambda w: w != "")


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, n, gram): each item's windows as space-joined text, ``n`` words long."""
    n = F.least(F.size("words"), F.lit(window))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", n.alias("n"), F.explode(grams).alias("gram"))
        .distinct()
    )


def find_windows(docs: DataFrame, windows: DataFrame, max_set: int = MAX_SET) -> DataFrame:
    """Add ``n_words`` and ``hits``: array of (at, n, gram) for each benchmark window in the text.

    ``at`` counts words from 1.  A null or wordless text has no hits.  Existing columns of
    those names are replaced.  A hash of the words picks candidates, and the words themselves
    decide.
    """
    grams = windows.select("n", "gram", F.xxhash64(F.split("gram", " ")).alias("hash")).distinct()
    # A one-element explode keeps later filters from splitting the text again for every word.
    docs = docs.drop("n_words", "hits").select("*", F.explode(F.array(words(F.col("text")))).alias("_words"))
    known = grams.limit(max_set + 1).collect()
    if len(known) > max_set:
        return _find_by_join(docs, grams)
    hits = F.expr(NO_HITS)
    for n in sorted({r["n"] for r in known}):
        hits = F.concat(hits, _scan(n, [r for r in known if r["n"] == n]))
    return docs.withColumn("n_words", F.size("_words").cast("long")).withColumn("hits", hits).drop("_words")


def _scan(n: int, known: list[Row]) -> Column:
    """The places in ``_words`` where one of the known windows of ``n`` words begins."""
    hash_set = ", ".join(f"bigint('{r['hash']}')" for r in known)
    gram_set = ", ".join(f"'{r['gram']}'" for r in known)
    return F.expr(f"""
        transform(
          filter(
            sequence(1, greatest(size(_words) - {n - 1}, 1)),
            i -> xxhash64(slice(_words, i, {n})) IN ({hash_set})
                 AND array_join(slice(_words, i, {n}), ' ') IN ({gram_set})),
          i -> struct(i AS at, {n} AS n, array_join(slice(_words, i, {n}), ' ') AS gram))""")


def _find_by_join(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """The same for a benchmark too large for every task: windows meet in a shuffled join.

    Texts are identified by their SHA-256, so copies are scanned once.
    """
    docs = docs.withColumn("_key", F.sha2(F.array_join("_words", " "), 256))
    texts = docs.select("_key", "_words").dropDuplicates(["_key"])
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - F.col("n") + 1, F.lit(1)))
    lengths = F.array(*[F.lit(r[0]) for r in grams.select("n").distinct().collect()])
    places = texts.select("*", F.explode(lengths).alias("n")).select(
        "_key", "n", F.explode(F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.array_join(F.slice("_words", i, F.col("n")), " ").alias("gram")))).alias("w"))
    found = (
        places.select("_key", "n", "w.at", "w.gram").join(grams, ["n", "gram"])
        .groupBy("_key").agg(F.collect_list(F.struct("at", "n", "gram")).alias("hits"))
    )
    return (
        docs.join(found, "_key", "left")
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("hits", F.coalesce("hits", F.expr(NO_HITS)))
        .drop("_words", "_key")
    )


def covered_words(hits: Column) -> Column:
    """How many words lie inside at least one hit."""
    places = F.transform(hits, lambda h: F.sequence(h["at"], h["at"] + h["n"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, columns unchanged."""
    found = find_windows(docs.select(F.struct(*docs.columns).alias("row"), "text"), benchmark_windows(benchmark))
    return found.where(F.size("hits") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words, those inside benchmark windows, and the items they come from."""
    windows = benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = stored(
        find_windows(docs, windows).select("doc_id", "n_words", "hits", F.monotonically_increasing_id().alias("row")),
        "benchmark-hits")
    leaked = found.where(F.size("hits") > 0)
    items = (
        leaked.select("row", F.explode(F.array_distinct("hits.gram")).alias("gram"))
        .join(windows.select("gram", F.col("item_id").cast("string").alias("item")), "gram")
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    none = F.expr("array()").cast("array<string>")
    items_of = F.coalesce("items", none)
    return found.join(items, "row", "left").select(
        "doc_id", "n_words", covered_words(F.col("hits")).alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
