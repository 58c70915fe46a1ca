"""Preparing a training corpus: every stage takes documents and hands on those it keeps.

Stages run in order.  Each one's result is written as Parquet and read again, so a stage starts
from stored data and nothing before it runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstack.llm.decontamination import remove_contaminated
from tillstack.llm.language_id import keep_identified
from tillstack.llm.mixing import mixed_documents
from tillstack.llm.near_dedup import drop_near_copies
from tillstack.llm.sharding import assign_shards
from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents, repeats included, until each source has its share of all words."""
    return mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document of the mixture its shard and its slot there."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the sharded mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
