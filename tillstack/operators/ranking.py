"""Numbering all rows of a table in order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.plans.workspace import fresh_folder
from tillstack.sources.sinks import write_table
from tillstack.sources.tables import read_table

# monotonically_increasing_id has the number of the part above this many bits, the row's below.
ROW_BITS = 33


def with_positions(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with each row's ``position`` from 1 in the given order, and the ``row_count``.

    The rows are sorted by range: each task holds one stretch of the order and numbers its own
    rows.  The position is that number plus the rows of all stretches before, for which one count
    for each stretch is enough.  The sorted rows are stored once, as a second sort could cut the
    stretches elsewhere.
    """
    spark = df.sparkSession
    place = F.monotonically_increasing_id()
    root = fresh_folder(spark, "ranked")
    write_table(df.orderBy(*order).withColumn("_place", place), root, "rows")
    rows = read_table(spark, root, "rows").withColumn("_part", F.shiftright("_place", ROW_BITS))
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort.
    starts = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("row_count"))
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return rows.join(F.broadcast(starts), "_part").withColumn("position", position).drop("_part", "_place", "_before")
