"""A product dimension with price history, built from the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_price_history(sales: DataFrame) -> DataFrame:
    """One row per product and period of unchanged price.

    A product's price on a day is the one most of its lines have; ties go to the greatest price.
    A period ends when a later sale day has another price, so days without sales do not end it.
    The last period of a product has no end.  Lines without a product or a date do not count.

    Lines shrink to one row per product, day and price before they are shuffled, so the windows
    only see the sale days of a product, however often it sells.
    """
    known = sales.where("stock_code IS NOT NULL AND order_date IS NOT NULL")
    by_price = known.groupBy("stock_code", "order_date", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    days = by_price.groupBy("stock_code", "order_date").agg(
        F.max(F.struct("lines", "unit_price"))["unit_price"].alias("unit_price"), F.sum("quantity").alias("quantity"))
    by_day = Window.partitionBy("stock_code").orderBy("order_date")
    days = days.withColumn("previous_price", F.lag("unit_price").over(by_day))
    begins = F.expr("previous_price IS NULL OR previous_price <> unit_price").cast("int")
    periods = days.withColumn("period", F.sum(begins).over(by_day)).groupBy("stock_code", "period").agg(
        F.min("order_date").alias("valid_from"), F.min("unit_price").alias("unit_price"),
        F.min_by("previous_price", "order_date").alias("previous_price"),
        F.count(F.lit(1)).alias("sale_days"), F.sum("quantity").alias("total_quantity"))
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("period"))
    return periods.select(
        "stock_code", "valid_from", F.date_sub(following, 1).alias("valid_to"), "unit_price", "previous_price",
        "sale_days", "total_quantity")
