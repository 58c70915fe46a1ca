"""Small helpers shared by the corpus operators: stored tables and literal tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.plans.workspace import fresh_folder


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later passes read the table, so nothing is computed twice and a lost executor costs
    only the tasks it was running.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """A table of a few driver-made rows, held in the plan; ``fields`` like ``a: int, b: string``."""
    data = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(data))
