"""Approximate distinct counts stay close to the exact ones; sums stay exact."""

from __future__ import annotations


from tillstack import jobs
from tillstack.operators import summaries


def within_bound(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_daily_and_product_approximations(spark, medium_dir):
    detail = jobs.sales_detail(spark, medium_dir).cache()
    pairs = (
        (summaries.daily_summary_approx, summaries.daily_summary, "order_date", ("order_count", "product_count", "customer_count")),
        (summaries.product_summary_approx, summaries.product_summary, "stock_code", ("order_count", "customer_count")),
    )
    for approx_op, exact_op, key, cols in pairs:
        approx = {r[key]: r for r in approx_op(detail).collect()}
        exact = {r[key]: r for r in exact_op(detail).collect()}
        assert approx.keys() == exact.keys()
        for k, e in exact.items():
            a = approx[k]
            assert a["total_amount"] == e["total_amount"] and a["total_quantity"] == e["total_quantity"]
            for c in cols:
                assert within_bound(a[c], e[c]), (key, k, c, a[c], e[c])
    detail.unpersist()


def test_small_groups_are_exact(spark):
    rows = [("d1", f"inv{i % 7}", None) for i in range(50)] + [("d2", None, None)]
    df = spark.createDataFrame(rows, "g string, invoice_no string, customer_id bigint")
    got = {r["g"]: tuple(r)[1:] for r in df.groupBy("g").agg(
        summaries.approx_distinct("invoice_no").alias("n"), summaries.approx_distinct("customer_id").alias("c")
    ).collect()}
    assert got == {"d1": (7, 0), "d2": (0, 0)}
