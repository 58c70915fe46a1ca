"""Metrics layer: monthly trend, repurchase rate, rankings, cohorts and trend highlights.

These read the summary tables (or the fact table where a true distinct count is needed) and
produce small report tables.  Global windows appear only over inputs whose size is bounded
by a parameter (the top ``n`` rows) or by the calendar (months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstack.functions.calendar import month_index
from tillstack.functions.money import line_amount, mean_to_cent, money_sum, per_unit_to_cent, percent, share_percent


def monthly_trend(daily: DataFrame) -> DataFrame:
    """ads_monthly_trend: per (year, month), sums of the daily table.

    total_orders and total_customers add up daily distinct counts, so an invoice or a
    customer active on two days counts twice (customer-days).  active_days counts days with
    a date, and avg_daily_amount is revenue per active day to the cent.  The NULL-date row
    of the daily table forms a (NULL, NULL) month.
    """
    out = daily.groupBy("year", "month").agg(
        F.sum("order_count").cast("bigint").alias("total_orders"),
        money_sum("total_amount").alias("total_amount"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("customer_count").cast("bigint").alias("total_customers"),
        F.count("order_date").alias("active_days"),
    )
    return out.withColumn(
        "avg_daily_amount", per_unit_to_cent(F.col("total_amount"), F.col("active_days"))
    )


def monthly_unique_customers(detail: DataFrame) -> DataFrame:
    """Per calendar month of order_date, true distinct customers and invoices."""
    return (
        detail.filter(F.col("order_date").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("invoice_no").alias("unique_orders"),
        )
    )


def repurchase_rate(users: DataFrame, min_orders: int = 2) -> DataFrame:
    """ads_repurchase_rate: share of user rows with at least ``min_orders`` invoices.

    One row: total_users, repurchase_users and the percentage to 2 places (0 when empty).
    """
    counts = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("total_orders") >= min_orders).alias("repurchase_users"),
    )
    return counts.withColumn(
        "repurchase_rate_pct", percent(F.col("repurchase_users"), F.col("total_users"))
    )


def top_n(df: DataFrame, by: str, tiebreak: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the highest ``by``, ties by ascending ``tiebreak`` (NULL last).

    Ranks run 1..n with no shared ranks.  Spark plans the ordered limit as a per-partition
    top-k followed by a merge of at most n rows per partition; the numbering window then
    sees only those n rows.
    """
    order = [F.col(by).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_products(products: DataFrame, n: int = 20) -> DataFrame:
    """ads_top_products: the n products with the highest revenue, ranked."""
    return top_n(products, "total_amount", "stock_code", n)


def top_countries(countries: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the highest revenue, ranked."""
    return top_n(countries, "total_amount", "country", n)


def cohort_summary(detail: DataFrame) -> DataFrame:
    """Customer cohorts by first purchase month, with activity by months since.

    Lines are first reduced to one row per (customer, month) with the month's spend, a
    map-side combined aggregation; the cohort month is then a window minimum over each
    customer's months, a partition no longer than the calendar span whatever the
    customer's volume.  retention_pct compares each month with the cohort's month 0.
    """
    known = detail.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_month = known.groupBy("customer_id", F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("amount").alias("amount")
    )
    cohort = per_month.withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
    )

    def idx(c: str) -> Column:
        return month_index(F.year(c), F.month(c))

    grouped = cohort.groupBy(
        "cohort_month", (idx("month_start") - idx("cohort_month")).alias("months_since")
    ).agg(
        F.count(F.lit(1)).alias("active_customers"),
        money_sum("amount").alias("total_amount"),
    )
    base = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grouped.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "total_amount",
        percent(F.col("active_customers"), base).alias("retention_pct"),
    )


def trend_highlights(monthly: DataFrame) -> DataFrame:
    """One row: number of months, mean monthly revenue and the peak month.

    Months with a NULL year or month are left out; the earliest month wins a tie for the
    peak.  With no months, month_count is 0 and the rest NULL.
    """
    months = monthly.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    peak = F.max(
        F.struct(
            F.col("total_amount").alias("amount"),
            (-month_index(F.col("year"), F.col("month"))).alias("earliest"),
            F.col("year").alias("year"),
            F.col("month").alias("month"),
        )
    )
    out = months.agg(
        F.count(F.lit(1)).alias("month_count"),
        mean_to_cent("total_amount").alias("avg_monthly_amount"),
        peak.alias("peak"),
    )
    return out.select(
        "month_count",
        "avg_monthly_amount",
        F.col("peak.year").alias("peak_year"),
        F.col("peak.month").alias("peak_month"),
        F.col("peak.amount").alias("peak_amount"),
    )


def returns_by_product(returns: DataFrame, detail: DataFrame) -> DataFrame:
    """Per product with return lines: returned lines, units and credit, units sold, share.

    ``returns`` are the deduplicated return lines (negative quantities), ``detail`` the
    sales fact table.  returned_quantity and credited_amount are the negated sums of the
    return lines' quantities and amounts (amounts to the cent as for sales);
    return_quantity_pct is returned units as a percentage of units sold, 0 when none were
    sold.  Both sides are aggregated per product before the join, so the join meets at most
    one row per product on each side.
    """
    returned = returns.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum("quantity")).cast("bigint").alias("returned_quantity"),
        (-money_sum(line_amount(F.col("quantity"), F.col("unit_price")))).alias("credited_amount"),
    )
    sold = detail.groupBy(F.col("stock_code").alias("sold_code")).agg(
        F.sum("quantity").cast("bigint").alias("sold_quantity")
    )
    joined = returned.join(sold, returned["stock_code"].eqNullSafe(sold["sold_code"]), "left")
    sold_units = F.coalesce(F.col("sold_quantity"), F.lit(0).cast("bigint"))
    return joined.select(
        "stock_code",
        "return_lines",
        "returned_quantity",
        "credited_amount",
        sold_units.alias("sold_quantity"),
        percent(F.coalesce(F.col("returned_quantity"), F.lit(0)), sold_units).alias("return_quantity_pct"),
    )


def spend_concentration(ranked: DataFrame) -> DataFrame:
    """Revenue of each tenth of the customers, from the highest spenders down, with its shares.

    ``ranked`` is :func:`tillstack.operators.ranking.with_positions` of the customers by falling
    ``total_amount``: their amount, position from 1 and number.  At most ten rows remain after the
    aggregation, so the running total over them needs no partitioning.
    """
    tenth = F.call_function("div", F.col("position") * 10 + F.col("row_count") - 1, F.col("row_count")).cast("int")
    parts = ranked.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("customer_count"), money_sum(F.coalesce("total_amount", F.lit(0))).alias("total_amount"))
    everyone = F.sum("total_amount").over(Window.partitionBy())
    upto = F.sum("total_amount").over(Window.orderBy("tenth").rowsBetween(Window.unboundedPreceding, 0))
    return parts.select(
        "tenth", "customer_count", "total_amount", share_percent(F.col("total_amount"), everyone).alias("amount_share_pct"),
        share_percent(upto, everyone).alias("cumulative_share_pct"))
