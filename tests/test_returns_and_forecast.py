"""Returns taken off sales, and repurchase forecasts, against plain Python versions."""

from __future__ import annotations

import os
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillstack import jobs
from tillstack.functions.calendar import parse_invoice_time
from tillstack.operators import repurchase_model


def taken_units(sales, returns):
    """Returned units of every sale, one return after the other."""
    def greatest_last(i):
        s = sales[i]
        return s["invoice_date"], s["invoice_no"] is not None, s["invoice_no"] or "", s["quantity"], s["unit_price"]

    same, taken = {}, [0] * len(sales)
    for i, s in enumerate(sales):
        if None not in (s["customer_id"], s["stock_code"], s["invoice_date"]):
            same.setdefault((s["customer_id"], s["stock_code"]), []).append(i)
    for r in sorted((r for r in returns if r["at"] and r["quantity"] is not None), key=lambda r: r["at"]):
        units = max(-r["quantity"], 0)
        earlier = [i for i in same.get((r["customer_id"], r["stock_code"]), []) if sales[i]["invoice_date"] <= r["at"]]
        for i in sorted(earlier, key=greatest_last, reverse=True):
            take = min(units, sales[i]["quantity"] - taken[i])
            taken[i] += take
            units -= take
    return taken


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returned_units_equal_one_return_after_the_other(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    sales = jobs.sales_detail(spark, path).collect()
    returns = jobs.return_lines(spark, path).withColumn("at", parse_invoice_time(F.col("invoice_date"))).collect()
    expected, some = [], 0
    for s, units in zip(sales, taken_units(sales, returns)):
        net = ((s["quantity"] - units) * s["unit_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        some += units > 0
        expected.append((s["invoice_no"], s["stock_code"], s["invoice_date"], s["customer_id"], s["quantity"],
                         s["unit_price"], units, net if net < 10**10 else None))
    assert some > 10
    assert sorted(map(tuple, jobs.net_sales_detail(spark, path).collect()), key=repr) == sorted(expected, key=repr)


def ranked_right(rows, score):
    """Share of pairs of a buyer and a non-buyer in which the buyer scores higher; ties count half."""
    yes = [r[score] for r in rows if r["bought_again"]]
    no = [r[score] for r in rows if not r["bought_again"]]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_ranks_buyers_and_fits_their_share(spark, medium_dir):
    rows = jobs.predict_repurchase(spark, medium_dir).collect()
    sales = [r for r in jobs.sales_detail(spark, medium_dir).collect() if r["customer_id"] is not None and r["order_date"]]
    first, last = sorted({r["cutoff_date"] for r in rows})
    assert last == max(s["order_date"] for s in sales) and (last - first).days == 90
    for cutoff in (first, last):
        invoices = {}
        for s in sales:
            if s["order_date"] <= cutoff:
                invoices.setdefault(s["customer_id"], set()).add(s["invoice_no"])
        assert {r["customer_id"]: r["total_orders"] for r in rows if r["cutoff_date"] == cutoff} == {
            c: len(numbers - {None}) for c, numbers in invoices.items()}
    again = {s["customer_id"] for s in sales if s["order_date"] > first}
    tested = [r for r in rows if r["cutoff_date"] == first]
    assert all(r["bought_again"] == (r["customer_id"] in again) for r in tested)
    assert all(r["bought_again"] is None for r in rows if r["cutoff_date"] == last)
    assert all(0 <= r["probability"] <= 1 for r in rows)
    share = sum(r["bought_again"] for r in tested) / len(tested)
    right, by_orders = ranked_right(tested, "probability"), ranked_right(tested, "total_orders")
    mean = sum(r["probability"] for r in tested) / len(tested)
    assert right >= by_orders - 0.02 and abs(mean - share) < 0.1, (right, by_orders, mean, share, len(tested))


def test_forecast_without_buyers_to_learn_from(spark):
    purchases = spark.createDataFrame(
        [(1, "a", date(2020, 1, 1)), (2, "b", date(2020, 3, 1))], "customer_id long, invoice_no string, order_date date")
    customers = repurchase_model.customers_at(purchases, [date(2020, 3, 1)], 90)
    scored = repurchase_model.with_probability(customers, customers).collect()
    assert [r["probability"] for r in scored] == [0.25, 0.25]
    assert repurchase_model.with_probability(customers.limit(0), customers).first()["probability"] == 0.5
