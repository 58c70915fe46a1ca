"""Summary layer: rollups of the sales fact table by customer, product, day and country.

All distinct counts are exact and ignore NULL; all sums are exact decimals.  Invoices, days and
customers repeat from line to line, so Spark reduces them before the shuffle: several distinct
counts of one rollup are an Expand followed by two hash aggregations.  Products hardly repeat; they
are counted apart from that (:func:`distinct_per_group`), by tasks that hold few lines at a time.
In both ways a customer or day with a large share of the lines is spread over many tasks.

The summaries read the sales more than once.  Where those are costly to make, store them first.

Of stored sales, a caller can hand over two more things.  ``invoices`` is the :func:`invoice_rollup`
of the same sales, which several summaries share.  ``parts`` is the number of tasks that count pairs
(:func:`counting_parts`); a task that counted pairs while it reads the sales would hold all its lines
in memory, and a well compressed file gives it many millions.

The ``*_approx`` variants trade exactness of the distinct counts for one aggregation with
bounded-size HyperLogLog sketches and no Expand.  The sketches (Apache DataSketches, built
into Spark) keep an exact list of hashed values while a group is small and switch to a
HyperLogLog array of 2^lg_k registers when it grows, so small counts are exact and large
ones are within about 1% (lg_k = 14).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstack.functions.money import money_sum, per_unit_to_cent

# Lines of which one task counts pairs, and the tasks over which one group's pairs are spread.
LINES_PER_PART = 1_000_000
GROUP_SPREAD = 8

# Sketch size of approximate distinct counts: 2^14 registers, about 0.8% error.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def latest_sale_date(detail: DataFrame) -> Column:
    """The greatest non-NULL order_date of the whole fact table, as a scalar subquery.

    Catalyst evaluates it once as its own small aggregation job and inlines the value, so
    no join is needed and no value passes through the Python process.
    """
    return detail.agg(F.max("order_date")).scalar()


def with_recency(detail: DataFrame) -> DataFrame:
    """Per (customer, country): last order date, the table-wide latest date and days between.

    The latest date is taken over every row, anonymous sales included; customers come from
    rows with a known customer only.
    """
    as_of = latest_sale_date(detail)
    last = (
        detail.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return last.select(
        "customer_id",
        "country",
        "last_order_date",
        as_of.alias("as_of_date"),
        F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
    )


def counting_parts(stored: DataFrame) -> int:
    """The number of tasks that count pairs in ``stored`` sales, so that none holds too many lines."""
    return stored.count() // LINES_PER_PART + 8


def _spread(df: DataFrame, parts: int | None, *columns: str) -> DataFrame:
    return df.repartition(*columns) if parts is None else df.repartition(parts, *columns)


def distinct_per_group(
    df: DataFrame, keys: Sequence[str], column: str, name: str, parts: int | None = None
) -> DataFrame:
    """Per group of ``keys``, the number of distinct non-NULL values of ``column`` as ``name``.

    For values that hardly repeat within a task: reducing them before the shuffle would save little
    and keep most of a task's input in memory.  A group's values go to a few tasks, not to all, so
    that few partial counts are left to add up.  Groups without a value have no row.
    """
    share = F.pmod(F.hash(column), F.lit(GROUP_SPREAD)).alias("_share")
    pairs = df.filter(F.col(column).isNotNull()).select(*keys, column, share)
    counts = _spread(pairs, parts, *keys, "_share").groupBy(*keys, "_share").agg(F.count_distinct(column).alias(name))
    return counts.groupBy(*keys).agg(F.sum(name).alias(name))


def invoice_rollup(detail: DataFrame) -> DataFrame:
    """Units and revenue per invoice, customer, country and day: one row for an invoice's many lines."""
    return detail.groupBy("invoice_no", "customer_id", "country", "order_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )


def _customer_rollup(
    detail: DataFrame, keys: list[str], extra: list[Column], invoices: DataFrame | None, parts: int | None
) -> DataFrame:
    as_of = latest_sale_date(detail if invoices is None else invoices)
    known = detail.filter(F.col("customer_id").isNotNull())
    # Everything but the products is counted from one row for each invoice.
    if invoices is None:
        invoices = invoice_rollup(known)
    products = distinct_per_group(known, keys, "stock_code", "product_count", parts)
    # Product counts come as further rows, one per group, so nothing needs a join.
    sales = invoices.filter(F.col("customer_id").isNotNull()).unionByName(products, allowMissingColumns=True)
    summary = sales.groupBy(*keys).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("order_days"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("amount").alias("total_amount"),
        F.coalesce(F.max("product_count"), F.lit(0)).alias("product_count"),
        *extra,
    )
    return summary.withColumns(
        {
            "avg_order_amount": per_unit_to_cent(F.col("total_amount"), F.col("total_orders")),
            "recency_days": F.datediff(as_of, F.col("last_order_date")),
        }
    )


CUSTOMER_COLUMNS = (
    "first_order_date",
    "last_order_date",
    "order_days",
    "total_orders",
    "total_quantity",
    "total_amount",
    "product_count",
    "avg_order_amount",
    "recency_days",
)


def customer_summary(detail: DataFrame, invoices: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """dws_user: one row per (customer_id, country) with dates, counts, spend and recency.

    A customer buying under two countries is two users.  avg_order_amount is spend per
    invoice to the cent (NULL with no invoice); recency counts days to the latest sale date
    of the whole table.
    """
    out = _customer_rollup(detail, ["customer_id", "country"], [], invoices, parts)
    return out.select("customer_id", "country", *CUSTOMER_COLUMNS)


def customer_summary_by_customer(detail: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per customer across all countries, plus the number of countries used."""
    out = _customer_rollup(
        detail, ["customer_id"], [F.count_distinct("country").alias("country_count")], None, parts
    )
    return out.select("customer_id", *CUSTOMER_COLUMNS, "country_count")


def product_summary(detail: DataFrame, parts: int | None = None) -> DataFrame:
    """dws_product: per stock_code, the least description, units, revenue and reach.

    avg_unit_price is the plain mean of the line prices, not weighted by quantity.

    Almost every line is a new pair of product and invoice, so counting those keeps a row for each
    line.  The sums are made apart from that, and first for each description, so that the string
    ``min`` runs on few rows.
    """
    named = detail.groupBy("stock_code", "description").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.sum("unit_price").alias("prices"),
        F.count("unit_price").alias("priced"),
    )
    figures = named.groupBy("stock_code").agg(
        F.min("description").alias("description"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("amount").alias("total_amount"),
        (F.sum("prices").cast("double") / F.sum("priced")).alias("avg_unit_price"),
    )
    code = F.col("stock_code").alias("code")
    if parts is None:
        reach = detail.groupBy(code).agg(
            F.count_distinct("invoice_no").alias("orders"), F.count_distinct("customer_id").alias("customers")
        )
    else:
        orders = distinct_per_group(detail, ["stock_code"], "invoice_no", "orders", parts)
        customers = distinct_per_group(detail, ["stock_code"], "customer_id", "customers", parts)
        counts = orders.unionByName(customers, allowMissingColumns=True)
        reach = counts.groupBy(code).agg(F.max("orders").alias("orders"), F.max("customers").alias("customers"))
    joined = figures.join(reach, figures["stock_code"].eqNullSafe(reach["code"]), "left")
    return joined.select(
        "stock_code",
        "description",
        "total_quantity",
        "total_amount",
        F.coalesce("orders", F.lit(0)).alias("order_count"),
        F.coalesce("customers", F.lit(0)).alias("customer_count"),
        "avg_unit_price",
    )


def product_summary_approx(detail: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per product: exact units and revenue, approximate distinct invoices and customers."""
    return detail.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("amount").alias("total_amount"),
        approx_distinct("invoice_no", lg_k).alias("order_count"),
        approx_distinct("customer_id", lg_k).alias("customer_count"),
    )


def _daily_parts() -> list[Column]:
    d = F.col("order_date")
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("dayofweek"),
    ]


DAILY_COLUMNS = (
    "order_date",
    "year",
    "month",
    "quarter",
    "dayofweek",
    "order_count",
    "total_amount",
    "total_quantity",
    "product_count",
    "customer_count",
)


def daily_summary(detail: DataFrame, invoices: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """dws_daily: per order_date, invoices, revenue, units, products and customers.

    Lines with no parseable time form one NULL-date row.  Days without sales have no row.
    """
    sales, product_count = detail, F.count_distinct("stock_code")
    if invoices is not None:
        products = distinct_per_group(detail, ["order_date"], "stock_code", "product_count", parts)
        sales = invoices.unionByName(products, allowMissingColumns=True)
        product_count = F.coalesce(F.max("product_count"), F.lit(0))
    out = sales.groupBy("order_date").agg(
        F.count_distinct("invoice_no").alias("order_count"),
        money_sum("amount").alias("total_amount"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        product_count.alias("product_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return out.select("order_date", *_daily_parts(), *DAILY_COLUMNS[5:])


def daily_summary_approx(detail: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """As daily_summary, with approximate distinct counts and exact sums."""
    out = detail.groupBy("order_date").agg(
        approx_distinct("invoice_no", lg_k).alias("order_count"),
        money_sum("amount").alias("total_amount"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        approx_distinct("stock_code", lg_k).alias("product_count"),
        approx_distinct("customer_id", lg_k).alias("customer_count"),
    )
    return out.select("order_date", *_daily_parts(), *DAILY_COLUMNS[5:])


def country_summary(detail: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """dws_country: per trimmed country (case kept, NULL one group), invoices, revenue, customers."""
    return (detail if invoices is None else invoices).groupBy("country").agg(
        F.count_distinct("invoice_no").alias("order_count"),
        money_sum("amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
