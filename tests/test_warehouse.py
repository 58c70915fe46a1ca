"""The layered build: stored tables, reruns, resumption, row-count checks and exports."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstack import jobs
from tillstack.operators import cleaning, summaries
from tillstack.plans import warehouse
from tillstack.schema import BASE_COLUMNS, WAREHOUSE_TABLES
from tillstack.sources.sinks import BOM, read_export, write_table
from tillstack.sources.tables import read_invoice_lines, read_table


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def table_rows(spark, root, name, exclude=()):
    df = read_table(spark, root, name)
    cols = [c for c in df.columns if c not in exclude]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def built(spark, small_dir):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), "built-warehouse")
    checks = warehouse.build_warehouse(spark, read_invoice_lines(spark, small_dir), root)
    return root, counts(checks)


def test_build_writes_every_table_with_expected_rows(spark, small_dir, built):
    root, got = built
    assert sorted(got) == sorted(WAREHOUSE_TABLES)
    detail = jobs.sales_detail(spark, small_dir)
    users = summaries.customer_summary(detail)
    assert got["ods_retail"] == read_invoice_lines(spark, small_dir).count()
    assert got["dwd_retail_detail"] == detail.count()
    assert got["dwd_return_detail"] == jobs.return_lines(spark, small_dir).count()
    assert got["dws_user"] == users.count() == got["ads_rfm"]
    assert got["ads_top_products"] == min(20, got["dws_product"])
    assert got["ads_repurchase_rate"] == 1
    assert table_rows(spark, root, "dws_daily") == sorted(
        (tuple(r) for r in summaries.daily_summary(detail).collect()), key=repr
    )


def test_shared_invoice_rows_give_the_same_summaries(spark, small_dir):
    # Made-up gaps: some sales lack their product, country, day or invoice number.
    gaps = {name: F.when(F.crc32(F.concat_ws(" ", F.lit(name), "invoice_no", "stock_code")) % 50 != 0, F.col(name)).alias(name)
            for name in ("stock_code", "country", "order_date", "invoice_no")}
    detail = jobs.sales_detail(spark, small_dir)
    sales = detail.select(*[gaps.get(name, name) for name in detail.columns]).localCheckpoint()
    shared, invoices = {"parts": 3}, {"invoices": summaries.invoice_rollup(sales)}
    for summary, given in ((summaries.customer_summary, shared | invoices), (summaries.product_summary, shared),
                           (summaries.daily_summary, shared | invoices), (summaries.country_summary, invoices)):
        got, want = (sorted(map(tuple, df.collect()), key=repr) for df in (summary(sales, **given), summary(sales)))
        assert got == want, summary.__name__


def test_summary_totals_reconcile(spark, built):
    root, _ = built
    fact = read_table(spark, root, "dwd_retail_detail")
    total = fact.agg(F.sum("amount")).first()[0]
    anonymous = fact.filter(F.col("customer_id").isNull()).agg(F.sum("amount")).first()[0] or 0
    for name in ("dws_product", "dws_daily", "dws_country", "ads_monthly_trend"):
        assert read_table(spark, root, name).agg(F.sum("total_amount")).first()[0] == total
    assert read_table(spark, root, "dws_user").agg(F.sum("total_amount")).first()[0] == total - anonymous


def test_rerun_overwrites_with_the_same_rows(spark, small_dir, built):
    root, first = built
    before = {n: table_rows(spark, root, n) for n in ("dwd_retail_detail", "dws_user", "ads_monthly_trend", "ads_rfm")}
    again = counts(warehouse.build_warehouse(spark, read_invoice_lines(spark, small_dir), root))
    assert again == first
    for name, rows in before.items():
        assert table_rows(spark, root, name) == rows


def test_resume_rebuilds_from_first_incomplete_layer(spark, small_dir, built, scratch):
    _, full = built
    raw = read_invoice_lines(spark, small_dir)
    warehouse.build_warehouse(spark, raw, scratch, stop_after="detail")
    write_table(read_table(spark, scratch, "dwd_retail_detail").limit(5), scratch, "dws_user")
    assert warehouse.read_manifest(spark, scratch, "summary") is None
    resumed = counts(warehouse.resume_warehouse(spark, raw, scratch))
    assert resumed == full
    assert table_rows(spark, scratch, "dws_user") == table_rows(spark, built[0], "dws_user")
    again = counts(warehouse.resume_warehouse(spark, raw, scratch))
    assert again == full


def test_failed_check_blocks_later_layers(spark, small_dir, scratch):
    raw = read_invoice_lines(spark, small_dir)
    with pytest.raises(warehouse.LayerCheckFailed) as failure:
        warehouse.build_warehouse(spark, raw, scratch, bounds={"dwd_return_detail": 10**9})
    assert failure.value.layer == "detail"
    checks = {r["table_name"]: r["passed"] for r in failure.value.checks.collect()}
    assert checks == {"ods_retail": True, "dwd_retail_detail": True, "dwd_return_detail": False}
    assert not os.path.exists(os.path.join(scratch, "dws_user.parquet"))


def test_metric_exports_have_mark_header_and_rows(spark, built):
    root, got = built
    for name in warehouse.EXPORTS:
        path = warehouse.export_path(root, name)
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        with open(os.path.join(path, sorted(files)[0]), encoding="utf-8", newline="") as fh:
            header = fh.readline().rstrip("\n")
        assert header.startswith(BOM)
        assert header[1:].split(",") == read_table(spark, root, name).columns
        assert read_export(spark, path).count() == got[name]
    monthly = read_export(spark, warehouse.export_path(root, "ads_monthly_trend")).collect()
    keys = [(int(r["year"]), int(r["month"])) for r in monthly if r["year"] is not None]
    assert keys == sorted(keys)


def test_export_quotes_commas_quotes_and_keeps_spaces(spark, scratch):
    from tillstack.sources.sinks import export_csv

    # Made-up values that need quoting.
    df = spark.createDataFrame([(1, '7" FRAME, OAK', " padded "), (2, "line\nbreak", None)], "id int, a string, b string")
    path = export_csv(df, os.path.join(scratch, "x"), order_by=("id",))
    text = "".join(
        open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv")
    )
    assert text.startswith(BOM + "id,a,b\n")
    assert '1,"7"" FRAME, OAK", padded \n' in text
    back = sorted(tuple(r) for r in read_export(spark, path).collect())
    assert back == [("1", '7" FRAME, OAK', " padded "), ("2", "line\nbreak", None)]


def test_rfm_view_query_returns_the_stored_rows(spark, small_dir):
    stored = jobs.rfm_segments(spark, small_dir)
    via_sql = spark.sql("SELECT customer_id, R, F, M, cluster, user_segment FROM ads_rfm")
    assert sorted(map(tuple, via_sql.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)


def test_daily_run_adds_feed_sales(spark, small_dir):
    out = counts(jobs.daily_scheduled_run(spark, small_dir))
    lines_only = cleaning.sales_detail(read_invoice_lines(spark, small_dir)).count()
    feed_only = jobs.feed_sales_detail(spark, small_dir).count()
    assert out["dwd_retail_detail"] == lines_only + feed_only


def test_rebuild_one_layer_from_the_stored_one_before(spark, built, scratch):
    root, full = built
    copy = os.path.join(scratch, "copy")
    shutil.copytree(root, copy)
    before = table_rows(spark, copy, "dws_country")
    out = counts(warehouse.rebuild_layer(spark, copy, "summary"))
    assert out == {n: full[n] for n in ("dws_user", "dws_product", "dws_daily", "dws_country")}
    assert table_rows(spark, copy, "dws_country") == before
    assert warehouse.read_manifest(spark, copy, "metrics") is None
    assert counts(warehouse.resume_warehouse(spark, None, copy)) == full


@pytest.mark.parametrize("damage", ["no record", "table missing", "table partly written", "unknown layer", "no raw input"])
def test_failed_rebuild_changes_nothing(spark, built, scratch, damage):
    copy = os.path.join(scratch, "copy")
    shutil.copytree(built[0], copy)
    layer, error = "dws", warehouse.LayerIncomplete
    if damage == "no record":
        shutil.rmtree(os.path.join(copy, "_manifest", "detail.parquet"))
    elif damage == "table missing":
        shutil.rmtree(os.path.join(copy, "dwd_return_detail.parquet"))
    elif damage == "table partly written":
        write_table(read_table(spark, built[0], "dwd_retail_detail").limit(9), copy, "dwd_retail_detail")
    else:
        layer, error = {"unknown layer": "dwx", "no raw input": "ods"}[damage], ValueError
    files = {p: os.path.getmtime(os.path.join(d, p)) for d, _, names in os.walk(copy) for p in names}
    with pytest.raises(error):
        warehouse.rebuild_layer(spark, copy, layer)
    assert {p: os.path.getmtime(os.path.join(d, p)) for d, _, names in os.walk(copy) for p in names} == files


def test_build_from_csv_equals_build_from_table(spark, small_dir, built, scratch):
    raw = read_invoice_lines(spark, small_dir).select(*BASE_COLUMNS)
    path = os.path.join(scratch, "lines")
    raw.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")
    got = counts(warehouse.build_from_csv(spark, path, f"{scratch}/wh"))
    assert got == built[1]
    assert table_rows(spark, f"{scratch}/wh", "dws_daily") == table_rows(spark, built[0], "dws_daily")
    profile = read_table(spark, f"{scratch}/wh", "report_source").first()
    assert (profile["row_count"], profile["column_names"]) == (got["ods_retail"], list(BASE_COLUMNS))
    assert read_table(spark, f"{scratch}/wh", "report_months").agg(F.sum("rows")).first()[0] == got["ods_retail"]


def test_kept_layers_must_pass_new_bounds(spark, built):
    with pytest.raises(warehouse.LayerCheckFailed) as failure:
        warehouse.resume_warehouse(spark, None, built[0], bounds={"dws_user": 10**9})
    assert failure.value.layer == "summary"


def test_csv_export_with_mark_and_precomputed_columns(spark, scratch):
    from tillstack.sources.tables import read_lines_csv

    path = os.path.join(scratch, "export.csv")
    # A made-up two-line export with a byte-order mark and the precomputed columns.
    with open(path, "w", encoding="utf-8") as out:
        out.write("\ufeffInvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Amount,Year,Month,Day,Hour,DayOfWeek\n")
        out.write('536365,85123A,"HEART, WHITE",6,2010-12-01 08:26:00,2.55,17850.0,United Kingdom,15.3,2010,12,1,8,2\n')
        out.write("536366,22633,HAND WARMER,x,2010-12-01 08:28,1.85,,United Kingdom,,,,,,\n")
    df = read_lines_csv(spark, path)
    rows = sorted(map(tuple, df.collect()), key=repr)
    assert rows[0][:8] == ("536365", "85123A", "HEART, WHITE", 6, "2010-12-01 08:26:00", Decimal("2.550"), 17850, "United Kingdom")
    assert rows[0][8:] == (15.3, 2010, 12, 1, 8, 2)
    assert rows[1][3] is None and rows[1][6] is None and rows[1][9] is None


def test_half_written_manifest_counts_as_incomplete(spark, small_dir, built, scratch):
    _, full = built
    raw = read_invoice_lines(spark, small_dir)
    warehouse.build_warehouse(spark, raw, scratch, stop_after="summary")
    manifest = os.path.join(scratch, "_manifest", "metrics.parquet")
    os.makedirs(manifest)
    # A made-up truncated part file, as a run stopped while writing would leave.
    with open(os.path.join(manifest, "part-00000.snappy.parquet"), "wb") as out:
        out.write(b"PAR1 truncated")
    assert warehouse.read_manifest(spark, scratch, "metrics") is None
    assert counts(warehouse.resume_warehouse(spark, raw, scratch)) == full


@pytest.mark.parametrize("layer", ["raw", "summary"])
def test_stopped_rerun_resumes_with_the_new_data(spark, small_dir, tmp_path, layer):
    raw = jobs.raw_lines(spark, small_dir)
    part = raw.where("crc32(cast(invoice_no AS binary)) % 2 = 0")
    root, fresh = f"{tmp_path}/rerun", f"{tmp_path}/fresh"
    warehouse.build_warehouse(spark, part, root, export=False, k=1)
    warehouse.build_warehouse(spark, raw, root, stop_after=layer, export=False, k=1)
    resumed = warehouse.resume_warehouse(spark, raw, root, export=False, k=1)
    want = warehouse.build_warehouse(spark, raw, fresh, export=False, k=1)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, want.collect()))
