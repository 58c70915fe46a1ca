"""Rounding, totals and time parsing at their edges."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillstack.functions.calendar import parse_invoice_time
from tillstack.functions.money import money_sum, percent, share_percent


@pytest.mark.parametrize("part, whole, want", [(50, 1_000_001, 0.0), (1, 3, 33.33), (1, 800, 0.13), (2, 0, 0.0), (5, 5, 100.0),
                                               (-6, 975, -0.62), (-1, 800, -0.13), (6, -975, -0.62), (-3, -8, 37.5), (-1, 1_000_000, 0.0)])
def test_percentages_round_once(spark, part, whole, want):
    row = spark.range(1).select(
        percent(F.lit(part), F.lit(whole)), share_percent(F.lit(part).cast("decimal(14,2)"), F.lit(whole).cast("decimal(14,2)"))).first()
    assert tuple(row) == (want, want)


def test_time_followed_by_a_line_break_is_no_time(spark):
    row = spark.range(1).select(*[parse_invoice_time(F.lit(t)) for t in ("2022-03-01 08:26:33\n", "2022-03-01 08:26\n", "2022-03-01 08:26")]).first()
    assert [v is None for v in row] == [True, True, False]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_too_large_total_is_an_error(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        amounts = spark.range(200).select(F.lit("9999999999.99").cast("decimal(12,2)").alias("amount"))
        with pytest.raises(PySparkException):
            amounts.agg(money_sum("amount")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
