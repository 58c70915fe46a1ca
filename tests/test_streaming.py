"""Streaming ingestion of delivered files: restarts lose and repeat nothing."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tillstack import jobs
from tillstack.operators import summaries
from tillstack.streaming import feed_stream


def write_files(lines, landing, names):
    by_file = defaultdict(list)
    for file_name, line_no, line in lines:
        if file_name in names:
            by_file[file_name].append((line_no, line))
    for name, rows in by_file.items():
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(text + "\n" for _, text in sorted(rows)))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def delivered(spark, small_dir):
    lines = [tuple(r) for r in spark.read.parquet(f"{small_dir}/invoice_feed.parquet").collect()]
    names = sorted({r[0] for r in lines})
    return lines, names[: len(names) // 2], names[len(names) // 2 :]


@pytest.mark.parametrize("daily_totals", [False, True])
def test_stream_with_restarts_equals_batch(spark, small_dir, scratch, delivered, daily_totals):
    lines, first, second = delivered
    store = feed_stream.FeedStore(landing=os.path.join(scratch, "landing"), output=os.path.join(scratch, "out"))
    write_files(lines, store.landing, set(first))
    feed_stream.run_feed_stream(spark, store, daily_totals=daily_totals, files_per_batch=3)
    write_files(lines, store.landing, set(second))
    feed_stream.run_feed_stream(spark, store, daily_totals=daily_totals, files_per_batch=3)
    feed_stream.run_feed_stream(spark, store, daily_totals=daily_totals, files_per_batch=3)
    if daily_totals:
        want = summaries.daily_summary(jobs.feed_sales_detail(spark, small_dir))
        assert rows(feed_stream.running_daily_summary(spark, store)) == rows(want)
    else:
        got = feed_stream.ingested_rows(spark, store)
        assert rows(got) == rows(jobs.ingest_feed_files(spark, small_dir))
        assert rows(feed_stream.quarantined_lines(spark, store)) == rows(jobs.feed_quarantine(spark, small_dir))


def test_replayed_batch_is_not_stored_twice(spark, small_dir, scratch, delivered):
    lines, first, _ = delivered
    store = feed_stream.FeedStore(landing=os.path.join(scratch, "landing"), output=os.path.join(scratch, "out"))
    write_files(lines, store.landing, set(first[:4]))
    handle = feed_stream._write_batch(store)
    files = spark.read.option("wholetext", True).text(store.landing + "/inbound/*/*.csv").select(
        "_metadata.file_path", "value"
    ).toDF("path", "text")
    handle(files, 0)
    once = rows(feed_stream.ingested_rows(spark, store))
    handle(files, 0)
    assert rows(feed_stream.ingested_rows(spark, store)) == once


def test_daily_totals_can_be_switched_between_runs(spark, small_dir, scratch, delivered):
    lines, first, second = delivered
    store = feed_stream.FeedStore(landing=os.path.join(scratch, "landing"), output=os.path.join(scratch, "out"))
    write_files(lines, store.landing, set(first))
    feed_stream.run_feed_stream(spark, store, files_per_batch=3)
    write_files(lines, store.landing, set(second))
    feed_stream.run_feed_stream(spark, store, daily_totals=True, files_per_batch=7)
    assert rows(feed_stream.ingested_rows(spark, store)) == rows(jobs.ingest_feed_files(spark, small_dir))
    want = summaries.daily_summary(jobs.feed_sales_detail(spark, small_dir))
    assert rows(feed_stream.running_daily_summary(spark, store)) == rows(want)
