"""Language identification with rank-order profiles of character n-grams.

A language's profile lists the most frequent character n-grams of its texts, in order.  A
document gets the profile of its own n-grams, and the distance to a language is the sum, over
the document's n-grams, of how far each is out of place there.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstack.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
GRAM_LENGTHS = (1, 2, 3)
# Texts are counted in pieces of so many characters, which bounds a task's memory.
PIECE = 1 << 20
_LETTERS = np.zeros(0x110000, dtype=np.uint32)


def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or a space for anything else."""
    if not _LETTERS[ord("a")]:
        _LETTERS[:] = 32
        for c in map(chr, range(0x110000)):
            if c.isalpha():
                lower = c.lower()
                _LETTERS[ord(c)] = ord(lower) if len(lower) == 1 else ord(c)
    return _LETTERS


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, each packed into an integer, and their counts.

    Runs of non-letters count as one space; n-grams of a lone space are left out.
    """
    grams, counts = [], []
    for start in range(0, max(len(text), 1), PIECE):
        piece = f" {text[start:start + PIECE]} ".encode("utf-32-le", "surrogatepass")
        letters = letter_table()[np.frombuffer(piece, dtype=np.uint32)].astype(np.int64)
        letters = letters[np.concatenate(([True], (letters[1:] != 32) | (letters[:-1] != 32)))]
        packed = letters
        for n in range(1, max(GRAM_LENGTHS) + 1):
            if n > 1:
                packed = packed[:-1] << 21 | letters[n - 1:]
            if n in GRAM_LENGTHS:
                found, times = np.unique(packed[packed != 32], return_counts=True)
                grams.append(found)
                counts.append(times)
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    if len(text) > PIECE:
        grams, where = np.unique(grams, return_inverse=True)
        counts = np.bincount(where, weights=counts).astype(np.int64)
    return grams, counts


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each ``lang``'s ``size`` most frequent n-grams, most frequent first.

    Learns from every row with a text and a language; n-grams are counted in the tasks and
    summed by Spark.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = count_grams("\n".join(texts))
                if len(grams):
                    yield pd.DataFrame({"lang": lang, "gram": grams, "count": counts})

    totals = (
        docs.select("lang", "text").dropna().mapInPandas(count, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def nearest_language(text: str | None, profiles: dict[str, np.ndarray], index: tuple[np.ndarray, np.ndarray],
                     size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and how clear it is from 0 to 1.

    Texts without letters are ``und`` with score 0.  Ties go to the first language in order.
    """
    grams, counts = count_grams(text or "")
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    order = np.lexsort((grams, -counts))[:size]
    known, ranks = index
    grams = grams[order]
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    places = np.where((known[at] == grams)[:, None], ranks[at], size)
    own = np.arange(len(grams))[:, None]
    distances = np.where(places < size, np.abs(places - own), size).sum(axis=0)
    best = int(np.argmin(distances))
    return list(profiles)[best], 1 - float(distances[best]) / (size * len(grams))


def profile_index(profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """All profiles' n-grams, sorted, and each one's rank in every language (``size``: absent)."""
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    ranks = np.full((len(known), len(profiles)), size)
    for k, grams in enumerate(profiles.values()):
        ranks[np.searchsorted(known, grams), k] = np.arange(len(grams))
    return known, ranks


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``text`` alone; columns of those names are replaced."""
    index = profile_index(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest_language(t, profiles, index) for t in texts], columns=["lang", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*columns, predict("text").alias("_found")).select(
        *columns, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, columns unchanged.

    Profiles are learned from the documents' own ``lang`` values.  Null texts and texts without
    letters go; where no document has a language, all others stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(whole, profiles)
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language; one in five, by checksum of the id, is held out of learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")
