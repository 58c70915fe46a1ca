"""Writing warehouse tables and exporting reports.

Tables are written as Snappy Parquet with overwrite semantics, so a rerun replaces them.
Report exports are UTF-8 CSV whose header line starts with a byte-order mark, as
spreadsheet tools expect; fields holding a comma, quote or line break are quoted with
quotes doubled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.sources.tables import table_path

# Byte-order mark written before the header of every exported CSV file.
BOM = "\ufeff"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Overwrite table ``name`` under ``root`` as Snappy Parquet; returns its path."""
    path = table_path(root, name)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for the session."""
    df.createOrReplaceTempView(name)
    return df


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose several tables to SQL, each under its name."""
    for name, df in tables.items():
        register_view(df, name)


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    single_file: bool = True,
) -> str:
    """Write ``df`` as UTF-8 CSV with a byte-order mark before the header.

    A small report (``single_file``) becomes one file, sorted by ``order_by`` when given.
    A large table is written in parallel, one part per task, each part with the header, so
    no single task receives the whole table; reading the folder back with a header gives
    the rows.  Write errors propagate.
    """
    names = df.columns
    out = df.toDF(BOM + names[0], *names[1:]) if names else df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder back with its header (mark removed), values as text."""
    df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def export_summary(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """One row describing an export: table name, header line (with mark) and data rows."""
    # Line-based reading drops a leading byte-order mark, so take each file whole and keep
    # its first line; every part file starts with the same header.
    header = (
        spark.read.text(path, wholetext=True)
        .select(F.substring_index(F.col("value"), "\n", 1).alias("header"))
        .agg(F.min("header").alias("header"))
    )
    rows = read_export(spark, path).agg(F.count(F.lit(1))).scalar()
    return header.select(
        F.lit(table_name).alias("table_name"), "header", rows.alias("data_rows")
    )
