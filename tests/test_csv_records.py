"""CSV exports with records over several lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from tillstack.sources.tables import read_lines_csv

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def made_up_rows(count: int) -> list[list[str]]:
    """Invented records whose descriptions hold line breaks, commas, quotes and edge spaces."""
    rng = random.Random(8)
    rows = []
    for k in range(count):
        text = "".join(rng.choice(["a", "b ", "\n", "\n\n", '"', ",", " ", "é", "\r\n"]) for _ in range(rng.choice([0, 3, 8, 90])))
        rows.append([str(k), "0123", text, "2", "2022-03-01 08:26:33", "1.5", "17850.0", " UK "])
    return rows


@pytest.mark.parametrize("split_bytes", [None, 64, 700])
def test_records_survive_splits(spark, tmp_path, split_bytes):
    rows = made_up_rows(300)
    for name, some in (("one", rows[:200]), ("two", rows[200:]), ("none", [])):
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows([HEADER.split(","), *some])
        (tmp_path / f"{name}.csv").write_text("\ufeff" * (name == "two") + text.getvalue(), encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_lines_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["invoice_no"]: r["description"] for r in got} == {r[0]: r[2] or None for r in rows}
    assert len(got) == len(rows)
    assert {(r["stock_code"], r["quantity"], str(r["unit_price"]), r["customer_id"], r["country"]) for r in got} == {("0123", 2, "1.500", 17850, " UK ")}


def test_line_ends_and_wide_records(spark, tmp_path):
    # Made-up lines with carriage returns, an empty line, a short record and one of very many fields.
    lines = [HEADER, '1,2,"a\r\nb",3,,,,"UK"', "", "2,x", "3,4,c,5,,,,UK" + ",z" * 30_000]
    (tmp_path / "x.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    got = {r["invoice_no"]: (r["stock_code"], r["description"], r["quantity"], r["country"]) for r in read_lines_csv(spark, str(tmp_path / "x.csv")).collect()}
    assert got == {"1": ("2", "a\r\nb", 3, "UK"), "2": ("x", None, None, None), "3": ("4", "c", 5, "UK")}


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(PySparkException):
        read_lines_csv(spark, str(tmp_path / "missing.csv"))
