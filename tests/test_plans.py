"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstack import jobs
from tillstack.operators import cleaning, segmentation, summaries
from tillstack.schema import RAW_SCHEMA

LAZY_JOBS = [
    "dedup_lines", "sales_detail", "customer_summary", "customer_summary_by_customer", "product_summary",
    "daily_summary", "country_summary", "monthly_trend", "top_products", "cohort_summary",
    "raw_row_reconciliation", "with_recency", "returns_by_product", "ingest_feed_files",
    "feed_sales_detail", "daily_summary_approx", "feed_file_report",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation_or_cartesian_products(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_dedup_is_reduced_before_the_shuffle(spark, small_dir):
    text = plan(jobs.dedup_lines(spark, small_dir))
    partial = text.find("Partial")
    exchange = text.rfind("Exchange hashpartitioning")
    assert "WindowGroupLimit" in text and partial > exchange > 0


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.with_amount(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["invoice_no", "quantity", "stock_code", "unit_price"]


def test_stored_sales_are_deduplicated_without_precomputed_columns(spark, small_dir):
    sales, returns, _ = cleaning.split_detail(jobs.raw_lines(spark, small_dir))
    assert "day_of_week" not in plan(sales) and "day_of_week" in plan(returns)


def test_product_sums_stay_out_of_the_distinct_counts(spark, small_dir):
    expands = [line for line in plan(jobs.product_summary(spark, small_dir)).splitlines() if "Expand [" in line]
    assert expands and not any("unit_price" in line or "quantity" in line for line in expands)


def test_return_filter_reaches_the_scan_side_of_the_dedup(spark, small_dir):
    text = plan(jobs.return_lines(spark, small_dir))
    assert text.rfind("StartsWith(invoice_no") > text.rfind("Exchange")


def test_only_the_label_table_is_broadcast(spark, small_dir):
    users = jobs.customer_summary(spark, small_dir)
    clustered = segmentation.rfm_features(users).withColumn("cluster", (F.col("customer_id") % 4).cast("int"))
    labels = segmentation.label_clusters(segmentation.cluster_profile(clustered))
    text = plan(segmentation.attach_segments(clustered, labels))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_hot_copy_group_keeps_the_right_survivor(spark):
    # Made-up lines: one key repeated on a third of all rows with varying quantities.
    hot = [("1", "A", "MUG", 5 + i % 7, "2023-01-01 10:00:00", Decimal("1.000"), 1, "UK", None, None, None, None, None, None)
           for i in range(3000)]
    hot.append(("1", "A", "MUG", 2, "2023-01-01 10:00:00", Decimal("9.000"), 1, "UK", None, None, None, None, None, None))
    rest = [(str(i), "B", "LAMP", 1, "2023-01-02 10:00:00", Decimal("2.000"), 2, "UK", None, None, None, None, None, None)
            for i in range(2, 6001)]
    raw = spark.createDataFrame(hot + rest, RAW_SCHEMA).repartition(16)
    kept = cleaning.dedup_lines(raw)
    assert kept.count() == 6000
    survivor = kept.filter(F.col("invoice_no") == "1").collect()
    assert len(survivor) == 1 and survivor[0]["quantity"] == 2 and survivor[0]["unit_price"] == Decimal("9.000")


def test_crowded_invoices_are_deduplicated_like_others(spark, monkeypatch):
    # Made-up lines: invoice "1" and the missing invoice number are crowded, the others are not.
    rows = [(no, f"P{i % 5}", None, 9 - i % 9, "2023-01-01 10:00:00", Decimal("1.000"), i % 3, "UK") + (None,) * 6
            for i in range(900) for no in ("1", None, str(2 + i % 300))]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(8)
    usual = cleaning.dedup_lines(raw).collect()
    monkeypatch.setattr(cleaning, "CROWDED_LINES", 100)
    crowded = cleaning.dedup_lines(raw).collect()
    assert sorted(map(str, crowded)) == sorted(map(str, usual))
    assert len(usual) == len({r[:2] for r in rows})


def test_input_tasks_do_not_sort_the_usual_lines(spark, small_dir):
    lines = plan(jobs.dedup_lines(spark, small_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    scan = next(i for i, line in enumerate(lines) if i > exchange and "FileScan" in line)
    assert not any("Sort [" in line for line in lines[exchange:scan])


@pytest.mark.parametrize("name", ["customer_summary", "products_bought_together"])
def test_sales_read_several_times_are_cleaned_once(spark, small_dir, name):
    assert "WindowGroupLimit" not in plan(getattr(jobs, name)(spark, small_dir))


def test_lines_are_sorted_by_a_number_first(spark, small_dir):
    sorts = [line for line in plan(jobs.dedup_lines(spark, small_dir)).splitlines() if "Sort [" in line]
    assert any("Sort [_place" in line for line in sorts)


@pytest.mark.parametrize("name", ["customer_summary", "product_summary", "daily_summary"])
def test_tasks_that_read_sales_do_not_hold_pairs(spark, small_dir, scratch, name):
    jobs.sales_detail(spark, small_dir).write.parquet(scratch + "/sales")
    sales = spark.read.parquet(scratch + "/sales")
    given = {} if name == "product_summary" else {"invoices": summaries.invoice_rollup(sales)}
    lines = plan(getattr(summaries, name)(sales, parts=3, **given)).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    assert exchanges
    for i in exchanges:
        scan = next(k for k in range(i, len(lines)) if "FileScan" in lines[k])
        assert not any("Aggregate" in line for line in lines[i:scan])
