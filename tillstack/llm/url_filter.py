"""URL rules kept in cascades of Bloom filters.

A rule is a host and a path start; it covers the host and all subdomains, and the longest
rule that fits a URL decides.  Rules are looked up by key, ``host + path start``: every URL is
split into the keys that a rule for it could have.

The keys that occur in the corpus are known, so membership can be exact without a join.  The
first Bloom filter of a cascade holds the listed keys.  The corpus keys that it accepts wrongly
go into a second filter, the listed keys that this one accepts wrongly into a third, and so on
until no key is wrong.  A key is listed if the first filter that rejects it has an even number.
Each filter hashes keys in its own way; else two keys that one small filter cannot tell apart
would look the same to all later ones, and the cascade would never end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm import tokens
from tillstack.llm.tables import literal_table, stored
from tillstack.sources.tables import read_table

# A filter larger than this is not sent to the executors.
MAX_FILTER_BYTES = 256 << 20


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter over 64-bit key hashes; filters of different ``level`` err on different keys."""

    bits: np.ndarray
    hashes: int
    level: int

    @staticmethod
    def places(keys: np.ndarray, size: int, hashes: int, level: int) -> np.ndarray:
        """The bit numbers of every key, one row per hash function."""
        keys = tokens.mixed(keys.astype(np.uint64) + np.uint64(level))
        step = (keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        return np.stack([(keys + np.uint64(k) * step) >> np.uint64(8) for k in range(hashes)]) % np.uint64(size)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = Bloom.places(keys, len(self.bits) * 64, self.hashes, self.level)
        found = self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)
        return found.all(axis=0)


def build_bloom(keys: DataFrame, count: int, error: float, level: int) -> Bloom:
    """A filter over the column ``hash``; tasks set bits, and Spark merges them by word."""
    size = 64 * math.ceil(max(count, 1) * -math.log(error) / math.log(2) ** 2 / 64)
    if size // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {count} keys exceeds {MAX_FILTER_BYTES} bytes")
    hashes = max(1, round(-math.log2(error)))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(Bloom.places(batch["hash"].to_numpy(), size, hashes, level)).astype(np.int64)
            yield pd.DataFrame({"word": at >> 6, "bits": np.left_shift(np.int64(1), at & 63)})

    merged = keys.mapInPandas(words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return Bloom(bits, hashes, level)


def build_cascade(listed: DataFrame, others: DataFrame, error: float = 0.01) -> list[Bloom]:
    """Filters that tell the ``hash`` values of ``listed`` from those of ``others`` without error."""
    levels: list[Bloom] = []
    inside, outside = listed, others
    while count := inside.count():
        level = build_bloom(inside, count, error, len(levels))
        levels.append(level)
        wrong = stored(outside.where(listed_in([[level]])(F.array("hash"))[0] > 0), "filter-errors")
        inside, outside = wrong, inside
    return levels


def is_listed(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether the cascade lists each key hash."""
    answer, open_keys = np.zeros(len(keys), dtype=bool), np.arange(len(keys))
    for number, level in enumerate(levels):
        open_keys = open_keys[level.holds(keys[open_keys])]
        answer[open_keys] = number % 2 == 0
    return answer


def listed_in(cascades: list[list[Bloom]]):
    """A Spark function from an array of key hashes to the number of the cascade listing each (from 1; 0: none)."""

    @F.pandas_udf("array<int>")
    def number(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy()
        keys = np.concatenate([np.empty(0, np.int64), *hashes]).astype(np.int64).view(np.uint64)
        found = np.zeros(len(keys), dtype=np.int32)
        for k, levels in enumerate(cascades, 1):
            found[is_listed(levels, keys)] = k
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]), index=hashes.index)

    return number


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower-case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", error: float = 0.01) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``.

    ``rules`` has (host, path, verdict) with verdict ``allow`` or ``block``.  ``rule`` is the
    longest fitting one as host and path together, null if none fits; then the verdict is
    ``default``.  A rule listed with both verdicts blocks.  Null and malformed URLs have an empty
    host and path and fit no rule.  Existing columns with the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    labels = F.split("_host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.array(*[F.substring("_path", 1, n) for n in sorted(lengths)])) if lengths else F.array()
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    split = pages.select(*kept, host.alias("_host"), path.alias("_path")).withColumn("_keys", keys)

    universe = stored(split.select(F.explode("_keys").alias("key")).distinct().select("key", F.xxhash64("key").alias("hash")), "url-keys")
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict").withColumn("hash", F.xxhash64("key"))
    blocked = rules.where("verdict = 'block'").select("hash").distinct()
    allowed = rules.where("verdict = 'allow'").select("hash").distinct().join(blocked, "hash", "left_anti")
    corpus = universe.select("hash").distinct()
    cascades = [build_cascade(keys, corpus.join(keys, "hash", "left_anti"), error) for keys in (allowed, blocked)]

    marks = listed_in(cascades)(F.transform("_keys", lambda k: F.xxhash64(k)))
    found = F.filter(F.zip_with("_keys", "_marks", lambda k, m: F.struct(F.length(k).alias("length"), k.alias("key"), m.alias("mark"))),
                     lambda f: f["mark"] > 0)
    return split.withColumn("_marks", marks).withColumn("_rule", F.array_max(found)).select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.key").alias("rule"),
        F.when(F.col("_rule.mark") == 1, "allow").when(F.col("_rule.mark") == 2, "block").otherwise(default).alias("verdict"))


# Sites to leave out and exceptions to them: (host, start of path, verdict).
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path, the crawl rule that fits it best, and whether it is allowed."""
    rules = literal_table(
        spark, [{"host": h, "path": p, "verdict": v} for h, p, v in CRAWL_RULES], "host: string, path: string, verdict: string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")
