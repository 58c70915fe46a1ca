"""Cleaning and summary rules on a 15-row edge-case fixture with exact expected values."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstack.functions.calendar import parse_invoice_time
from tillstack.functions.money import line_amount
from tillstack.operators import cleaning, metrics, quality, summaries
from tillstack.schema import RAW_SCHEMA
from tillstack.sources.tables import read_lines_csv

# Made-up invoice lines, one edge case each: exact copy, same key with another quantity,
# padded text, a quote and comma in a field, a sub-cent price, an anonymous sale, a
# return, a lower-case return prefix, an invalid dedup survivor, a zero price and a NULL
# invoice number.
EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A,MUG,2,2010-12-01 08:26:00,2.55,1,UK
1001,A,MUG,2,2010-12-01 08:26:00,2.55,1,UK
1001,B," LAMP ",1,2010-12-01 08:26:00,10.00,1," UK "
1001,B,LAMP,3,2010-12-01 08:26:00,10.00,1,UK
1002,A,MUG RED,1,2010-12-05 10:00:00,2.55,1,UK
1003,A,MUG,4,2011-01-10 09:00:00,2.55,1,France
1004,C,"7"" FRAME, OAK",1,2011-01-10 12:00:00,17.85,2,France
1005,D,PAD,1,2011-01-10 13:00:00,0.001,3,UK
1006,B,LAMP,1,2011-01-31 23:59:00,7.85,,UK
C1007,A,MUG,-1,2011-01-11 09:00:00,2.55,2,France
c1008,A,MUG,-1,2011-01-11 10:00:00,2.55,2,France
1009,A,MUG,0,2011-01-12 09:00:00,2.55,3,UK
1009,A,MUG,5,2011-01-12 09:00:00,2.55,3,UK
1010,B,LAMP,1,2011-01-12 10:00:00,0.00,3,UK
,A,MUG,1,2011-01-10 15:00:00,1.00,4.0,UK
"""


@pytest.fixture(scope="module")
def edge_raw(spark):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "edge-fixture")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "lines.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(EDGE_CSV)
    return read_lines_csv(spark, path).cache()


@pytest.fixture(scope="module")
def edge_detail(edge_raw):
    return cleaning.sales_detail(edge_raw).cache()


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_csv_reader_binds_by_name_and_keeps_quotes(edge_raw):
    assert edge_raw.columns == [f.name for f in RAW_SCHEMA.fields]
    assert edge_raw.count() == 15
    frame = edge_raw.filter(F.col("stock_code") == "C").first()
    assert frame["description"] == '7" FRAME, OAK'
    assert edge_raw.filter(F.col("invoice_no").isNull()).first()["customer_id"] == 4


def test_line_accounting(edge_raw):
    r = quality.raw_row_reconciliation(edge_raw).first()
    assert (r.raw_rows, r.duplicate_rows, r.return_rows, r.rejected_rows, r.sales_rows) == (15, 3, 1, 3, 8)
    s = quality.dedup_stats(edge_raw).first()
    assert (s.rows_before, s.rows_after, s.rows_removed) == (15, 12, 3)


def test_survivor_is_smallest_quantity_and_invalid_survivor_drops_twin(edge_raw):
    kept = cleaning.dedup_lines(edge_raw)
    lamp = kept.filter((F.col("invoice_no") == "1001") & (F.col("stock_code") == "B")).first()
    assert lamp["quantity"] == 1 and lamp["description"] == " LAMP "
    mugs = kept.filter(F.col("invoice_no") == "1009").collect()
    assert [m["quantity"] for m in mugs] == [0]
    sales = cleaning.valid_sales(cleaning.flag_returns(kept))
    assert sales.filter(F.col("invoice_no") == "1009").count() == 0


def test_survivor_does_not_depend_on_partitioning(spark, edge_raw):
    expected = rows(cleaning.dedup_lines(edge_raw), *edge_raw.columns)
    for n in (1, 3, 7):
        shuffled = edge_raw.repartition(n, F.rand(n))
        assert rows(cleaning.dedup_lines(shuffled), *edge_raw.columns) == expected


def test_return_flag_is_upper_case_prefix_only(edge_raw):
    flagged = cleaning.flag_returns(edge_raw)
    got = {r["invoice_no"]: r["is_return"] for r in flagged.collect()}
    assert got["C1007"] == 1 and got["c1008"] == 0 and got[None] == 0 and got["1001"] == 0


def test_revenue_and_trimming(edge_detail):
    assert edge_detail.agg(F.sum("amount")).first()[0] == Decimal("54.55")
    assert edge_detail.count() == 8
    countries = {r[0] for r in edge_detail.select("country").distinct().collect()}
    assert countries == {"UK", "France"}
    pad = edge_detail.filter(F.col("stock_code") == "D").first()
    assert pad["amount"] == Decimal("0.00")


def test_customer_summary(edge_detail):
    got = rows(
        summaries.customer_summary(edge_detail),
        "customer_id", "country", "order_days", "total_orders", "total_quantity",
        "total_amount", "product_count", "avg_order_amount", "recency_days",
    )
    assert got == sorted(
        [
            (1, "France", 1, 1, 4, Decimal("10.20"), 1, Decimal("10.20"), 21),
            (1, "UK", 2, 2, 4, Decimal("17.65"), 2, Decimal("8.83"), 57),
            (2, "France", 1, 1, 1, Decimal("17.85"), 1, Decimal("17.85"), 21),
            (3, "UK", 1, 1, 1, Decimal("0.00"), 1, Decimal("0.00"), 21),
            (4, "UK", 1, 0, 1, Decimal("1.00"), 1, None, 21),
        ],
        key=repr,
    )
    rate = metrics.repurchase_rate(summaries.customer_summary(edge_detail)).first()
    assert (rate.total_users, rate.repurchase_users, rate.repurchase_rate_pct) == (5, 1, 20.0)


def test_top_products_with_ties(edge_detail):
    top = metrics.top_products(summaries.product_summary(edge_detail))
    got = [tuple(r) for r in top.orderBy("rank").collect()]
    assert got == [
        (1, "A", "MUG", 8, Decimal("18.85"), 3, 2, 2.1625),
        (2, "B", "LAMP", 2, Decimal("17.85"), 2, 1, 8.925),
        (3, "C", '7" FRAME, OAK', 1, Decimal("17.85"), 1, 1, 17.85),
        (4, "D", "PAD", 1, Decimal("0.00"), 1, 1, 0.001),
    ]


def test_daily_country_and_monthly(edge_detail):
    daily = summaries.daily_summary(edge_detail)
    got = rows(daily, "order_date", "dayofweek", "order_count", "total_amount", "total_quantity", "product_count", "customer_count")
    assert got == [
        (dt.date(2010, 12, 1), 4, 1, Decimal("15.10"), 3, 2, 1),
        (dt.date(2010, 12, 5), 1, 1, Decimal("2.55"), 1, 1, 1),
        (dt.date(2011, 1, 10), 2, 3, Decimal("29.05"), 7, 3, 4),
        (dt.date(2011, 1, 31), 2, 1, Decimal("7.85"), 1, 1, 0),
    ]
    country = rows(summaries.country_summary(edge_detail), "country", "order_count", "total_amount", "customer_count")
    assert country == [("France", 2, Decimal("28.05"), 2), ("UK", 4, Decimal("26.50"), 3)]
    monthly = rows(metrics.monthly_trend(daily), *[
        "year", "month", "total_orders", "total_amount", "total_quantity", "total_customers", "active_days", "avg_daily_amount"])
    assert monthly == [
        (2010, 12, 2, Decimal("17.65"), 4, 2, 2, Decimal("8.83")),
        (2011, 1, 4, Decimal("36.90"), 8, 4, 2, Decimal("18.45")),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-02 03:04:05", dt.datetime(2023, 1, 2, 3, 4, 5)),
        ("2023-01-02 03:04", dt.datetime(2023, 1, 2, 3, 4)),
        ("2022-03-27 01:30:00", dt.datetime(2022, 3, 27, 1, 30)),
        ("2023-02-30 10:00:00", None),
        ("2023-02-03 10:00:60", None),
        ("2023-02-03 24:00:00", None),
        ("13/05/2022 10:15", None),
        ("N/A", None),
        ("", None),
        (" 2023-01-02 03:04:05", None),
        ("2023-1-2 03:04:05", None),
        (None, None),
    ],
)
def test_invoice_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_invoice_time(F.col("t"))).first()[0] == expected


def test_invoice_time_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2022-03-27 01:30:00",), ("2022-10-30 01:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/London", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in cleaning.with_calendar(df.withColumnRenamed("t", "invoice_date")).collect()])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "qty, price, expected",
    [
        (3, "0.145", "0.44"),
        (1, "0.001", "0.00"),
        (1, "0.005", "0.01"),
        (-3, "0.145", "-0.44"),
        (2, "-1.005", "-2.01"),
        (None, "1.000", None),
    ],
)
def test_line_amount_rounds_half_away_from_zero(spark, qty, price, expected):
    df = spark.createDataFrame([(qty, Decimal(price))], "q int, p decimal(12,3)")
    got = df.select(line_amount(F.col("q"), F.col("p"))).first()[0]
    assert got == (Decimal(expected) if expected is not None else None)


def test_amount_too_large_for_a_line_is_null(spark):
    df = spark.createDataFrame([(2_000_000_000, Decimal("999999.999"))], "q int, p decimal(12,3)")
    assert df.select(line_amount(F.col("q"), F.col("p"))).first()[0] is None


def test_trim_removes_only_plain_spaces(spark):
    df = spark.createDataFrame([("  a b  ", "\ta\t", " x ", "   ", None)], "c1 string, c2 string, c3 string, c4 string, c5 string")
    out = cleaning.trim_text(df, ["c1", "c2", "c3", "c4", "c5"]).first()
    assert tuple(out) == ("a b", "\ta\t", " x ", "", None)


def test_empty_input_gives_empty_tables_and_zero_rates(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    detail = cleaning.sales_detail(empty)
    assert detail.count() == 0
    assert metrics.repurchase_rate(summaries.customer_summary(detail)).first().repurchase_rate_pct == 0.0
    r = quality.return_rate(empty).first()
    assert (r.valid_lines, r.return_lines, r.return_rate_pct) == (0, 0, 0.0)
    h = metrics.trend_highlights(metrics.monthly_trend(summaries.daily_summary(detail))).first()
    assert h.month_count == 0 and h.peak_year is None and h.avg_monthly_amount is None


def test_unparseable_time_keeps_row_with_null_calendar(spark):
    line = ("1", "A", "MUG", 1, "N/A", Decimal("1.000"), 5, "UK", None, None, None, None, None, None)
    detail = cleaning.sales_detail(spark.createDataFrame([line], RAW_SCHEMA))
    r = detail.first()
    assert r["invoice_date"] is None and r["order_date"] is None and r["dayofweek"] is None
    daily = summaries.daily_summary(detail).first()
    assert daily["order_date"] is None and daily["total_amount"] == Decimal("1.00")


def test_monthly_counts_derive_months_when_the_source_has_none(spark, edge_raw):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "edge-fixture")
    bare = read_lines_csv(spark, os.path.join(folder, "lines.csv"), fill_missing=False)
    assert "year" not in bare.columns
    got = sorted(tuple(r) for r in quality.monthly_row_counts(bare).collect())
    assert got == [(2010, 12, 5), (2011, 1, 10)]
