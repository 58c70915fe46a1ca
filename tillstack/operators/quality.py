"""Data-quality profiles of each layer, returned as DataFrames rather than printed.

Each profile is a single aggregation over its input, so computing it costs one pass and no
figure is fetched to the Python process until the caller asks for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.functions.calendar import parse_invoice_time
from tillstack.functions.money import percent
from tillstack.operators.cleaning import dedup_lines, flag_returns
from tillstack.schema import DEDUP_KEYS, LINE_AMOUNT


def source_profile(raw: DataFrame) -> DataFrame:
    """One row: row count, column count and the column names in source order."""
    names = raw.columns
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in names]).alias("column_names"),
    )


def monthly_row_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per precomputed (year, month), before any cleaning.

    When a source lacks the precomputed parts they are derived from the invoice time.
    """
    if "year" not in raw.columns or "month" not in raw.columns:
        ts = parse_invoice_time(F.col("invoice_date"))
        raw = raw.withColumns({"year": F.year(ts), "month": F.month(ts)})
    return raw.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def sales_line_defects(flagged: DataFrame) -> DataFrame:
    """Deduplicated sales lines with each defect, one row per defect, also where none has it.

    bad_quantity and bad_price drop a line from the sales fact.  The others are counted over the
    lines that stay: they leave a gap in some total, or in all of them where the amount does not fit
    its column.  A line with several defects counts under each.
    """
    good = {name: F.coalesce(F.col(name) > 0, F.lit(False)) for name in ("quantity", "unit_price")}
    exact = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"), 2)
    gaps = {
        "no_invoice_no": F.col("invoice_no").isNull(),
        "no_stock_code": F.col("stock_code").isNull(),
        "no_customer": F.col("customer_id").isNull(),
        "no_country": F.col("country").isNull(),
        "bad_time": parse_invoice_time(F.col("invoice_date")).isNull(),
        "amount_too_large": exact >= 10 ** (LINE_AMOUNT.precision - LINE_AMOUNT.scale),
    }
    sold = good["quantity"] & good["unit_price"]
    counts = {"bad_quantity": ~good["quantity"], "bad_price": ~good["unit_price"], **{name: sold & gap for name, gap in gaps.items()}}
    totals = flagged.where("is_return = 0").agg(*[F.count_if(defect).alias(name) for name, defect in counts.items()])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("defect"), F.col(name).alias("line_count")) for name in counts])))


def dedup_stats(raw: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """One row: rows before and after deduplication and the number removed.

    The after-count is the number of distinct keys, so a single hash aggregation on the
    keys gives both figures.
    """
    per_key = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def _line_outcomes(raw: DataFrame) -> DataFrame:
    flagged = flag_returns(dedup_lines(raw))
    valid = F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))
    is_return = F.col("is_return") == 1
    return flagged.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(is_return).alias("returns"),
        F.count_if(~is_return & valid).alias("sales"),
        F.count_if(~is_return & ~valid).alias("rejected"),
    )


def return_rate(raw: DataFrame) -> DataFrame:
    """One row: valid sale lines, return lines and returns as a percentage of both."""
    o = _line_outcomes(raw)
    return o.select(
        F.col("sales").alias("valid_lines"),
        F.col("returns").alias("return_lines"),
        percent(F.col("returns"), F.col("sales") + F.col("returns")).alias("return_rate_pct"),
    )


def raw_row_reconciliation(raw: DataFrame) -> DataFrame:
    """One row accounting for every raw row: duplicate, return, rejected or sale."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    o = _line_outcomes(raw)
    return o.select(
        total.alias("raw_rows"),
        (total - F.col("deduplicated")).alias("duplicate_rows"),
        F.col("returns").alias("return_rows"),
        F.col("rejected").alias("rejected_rows"),
        F.col("sales").alias("sales_rows"),
    )


def detail_quality(detail: DataFrame) -> DataFrame:
    """One row: anonymous rows, first and last sale date, countries (NULL counts as one)."""
    return detail.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        (
            F.count_distinct("country")
            + F.coalesce(F.max(F.col("country").isNull().cast("bigint")), F.lit(0))
        ).alias("country_count"),
    )


def customer_averages(users: DataFrame) -> DataFrame:
    """One row: number of user rows, mean spend and mean invoice count."""
    return users.agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg("total_amount").cast("double").alias("avg_total_amount"),
        F.avg("total_orders").cast("double").alias("avg_total_orders"),
    )


def daily_averages(daily: DataFrame) -> DataFrame:
    """One row: number of daily rows (the NULL-date row included) and mean daily revenue."""
    return daily.agg(
        F.count(F.lit(1)).alias("day_count"),
        F.avg("total_amount").cast("double").alias("avg_daily_amount"),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_counts(counts: DataFrame, bounds: Mapping[str, int] | None = None, default: int = 1) -> DataFrame:
    """Attach a minimum row count per table and whether the table meets it."""
    bounds = dict(bounds or {})
    minimum = F.lit(default).cast("bigint")
    for name, value in bounds.items():
        minimum = F.when(F.col("table_name") == name, F.lit(value).cast("bigint")).otherwise(minimum)
    return counts.select(
        "table_name",
        "row_count",
        minimum.alias("min_rows"),
        (F.col("row_count") >= minimum).alias("passed"),
    )
