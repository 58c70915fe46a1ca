"""The command line builds and resumes a warehouse and reports failed checks."""

from __future__ import annotations

import os

from tillstack.__main__ import main
from tillstack.plans import warehouse
from tillstack.sources.sinks import BOM, export_summary


def test_build_then_resume_from_the_command_line(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    assert main(["build", "--input", small_dir, "--output", root]) == 0
    for layer in warehouse.LAYER_NAMES:
        assert warehouse.read_manifest(spark, root, layer) is not None
    assert main(["resume", "--input", small_dir, "--output", root]) == 0


def test_command_line_reports_a_failed_bound(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    assert main(["build", "--input", small_dir, "--output", root, "--min-rows", "10000000"]) == 1
    assert warehouse.read_manifest(spark, root, "detail") is None


def test_export_summary_row(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    main(["build", "--input", small_dir, "--output", root])
    row = export_summary(spark, "ads_monthly_trend", warehouse.export_path(root, "ads_monthly_trend")).first()
    assert row["table_name"] == "ads_monthly_trend"
    assert row["header"] == BOM + "year,month,total_orders,total_amount,total_quantity,total_customers,active_days,avg_daily_amount"
    assert row["data_rows"] == spark.read.parquet(os.path.join(root, "ads_monthly_trend.parquet")).count()
