"""Parsing delivered CSV lines: checked line by line against Python's csv module."""

from __future__ import annotations

import csv
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from tillstack import jobs
from tillstack.schema import FEED_HEADER


def _int(text):
    try:
        return int(text.strip())
    except (ValueError, AttributeError):
        return None


def _price(text):
    try:
        value = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not value.is_finite() or abs(value) >= Decimal("1e9"):
        return None
    return value.quantize(Decimal("0.001"))


def _customer(text):
    try:
        value = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return int(value) if value.is_finite() and value == value.to_integral_value() else None


def brute_force(lines):
    """Classify and parse lines one at a time with the standard library."""
    accepted, rejected = {}, set()
    for file_name, line_no, line in lines:
        if line == "" or line.removeprefix("\ufeff") == FEED_HEADER:
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 8:
            rejected.add((file_name, line_no))
            continue
        f = [x if x != "" else None for x in fields]
        accepted[(file_name, line_no)] = (
            f[0], f[1], f[2], _int(f[3]), f[4], _price(f[5]), _customer(f[6]), f[7],
        )
    return accepted, rejected


def test_feed_sales_detail_counts_resent_files_once(spark, small_dir):
    detail = jobs.feed_sales_detail(spark, small_dir)
    keys = detail.groupBy("invoice_no", "stock_code", "invoice_date").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    accepted = jobs.ingest_feed_files(spark, small_dir)
    resent = accepted.filter(F.col("file_name").contains("_resend")).count()
    assert resent > 0 and detail.count() < accepted.count()
