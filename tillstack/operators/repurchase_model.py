"""The chance that a customer buys again soon, learned from what earlier customers did."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_orders", "log_recent_orders", "log_recency", "log_tenure", "log_gap", "recency_by_gap")


def customers_at(purchases: DataFrame, cutoffs: list, days: int) -> DataFrame:
    """What was known of every customer at each cutoff date, and whether they bought in the ``days`` after it.

    ``purchases`` has (customer_id, invoice_no, order_date).  Customers without a purchase up to a
    cutoff have no row there.
    """
    at = purchases.withColumn("cutoff_date", F.explode(F.array(*[F.lit(c).cast("date") for c in cutoffs])))
    age = F.datediff("cutoff_date", "order_date")
    known = at.groupBy("cutoff_date", "customer_id").agg(
        F.count_distinct(F.when(age >= 0, F.col("invoice_no"))).alias("total_orders"),
        F.count_distinct(F.when((age >= 0) & (age < days), F.col("invoice_no"))).alias("recent_orders"),
        F.min(F.when(age >= 0, age)).alias("recency"), F.max(F.when(age >= 0, age)).alias("tenure"),
        F.coalesce(F.max((age < 0) & (age >= -days)), F.lit(False)).alias("bought_again")).where("recency IS NOT NULL")
    gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("total_orders") - 1, F.lit(1))
    return known.withColumns({
        "log_orders": F.log1p("total_orders"), "log_recent_orders": F.log1p("recent_orders"),
        "log_recency": F.log1p("recency"), "log_tenure": F.log1p("tenure"), "log_gap": F.log1p(gap),
        "recency_by_gap": F.log1p("recency") - F.log1p(gap)})


def with_probability(learn: DataFrame, score: DataFrame) -> DataFrame:
    """``score`` with the ``probability`` of buying again, learned from the rows of ``learn``.

    If all customers to learn from did the same, or there are none, everybody gets the share of
    buyers, counted with one more buyer and one more non-buyer.
    """
    seen = learn.agg(F.count(F.lit(1)).alias("n"), F.count_if("bought_again").alias("buyers")).first()
    if seen["buyers"] in (0, seen["n"]):
        return score.withColumn("probability", F.lit((seen["buyers"] + 1) / (seen["n"] + 2)))
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", probabilityCol="chances", regParam=0.001)]
    model = Pipeline(stages=steps).fit(learn.withColumn("label", F.col("bought_again").cast("double")))
    return model.transform(score).withColumn("probability", vector_to_array("chances")[1])
