"""Command line: build, resume or partly rebuild the warehouse, or ingest delivered files.

Run with ``spark-submit -m tillstack ...`` or ``python -m tillstack ...``; the session takes
its settings (master, ``spark.checkpoint.dir``, shuffle partitions) from the submitter.

    python -m tillstack build   --input <folder with invoice_lines.parquet> --output <root>
    python -m tillstack build   --input <export.csv> --output <root>
    python -m tillstack resume  --input <folder> --output <root>
    python -m tillstack rebuild --output <root> --layer summary
    python -m tillstack ingest  --landing <folder of delivered files> --output <folder> [--daily]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillstack.plans import warehouse
from tillstack.sources.tables import conform_raw, read_invoice_lines, read_lines_csv
from tillstack.streaming import feed_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillstack", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "resume"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--min-rows", type=int, default=1, help="minimum rows of every table")
    p = sub.add_parser("rebuild")
    p.add_argument("--output", required=True)
    p.add_argument("--layer", required=True, choices=[n for n in (*warehouse.LAYER_NAMES, *warehouse.LAYER_PREFIXES) if n not in ("raw", "ods")])
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--daily", action="store_true", help="also maintain running daily totals")
    p.add_argument("--files-per-batch", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillstack-{args.command}").getOrCreate()
    if args.command in ("build", "resume"):
        if args.input.endswith(".csv"):
            raw = read_lines_csv(spark, args.input)
        else:
            raw = conform_raw(read_invoice_lines(spark, args.input))
        bounds = {t: args.min_rows for t in warehouse.LAYER_TABLES_ALL}
        run = warehouse.build_warehouse if args.command == "build" else warehouse.resume_warehouse
        try:
            run(spark, raw, args.output, bounds=bounds).show(truncate=False)
        except warehouse.LayerCheckFailed as failure:
            failure.checks.show(truncate=False)
            print(failure, file=sys.stderr)
            return 1
    elif args.command == "rebuild":
        warehouse.rebuild_layer(spark, args.output, args.layer).show(truncate=False)
    else:
        store = feed_stream.FeedStore(landing=args.landing, output=args.output)
        feed_stream.run_feed_stream(spark, store, daily_totals=args.daily, files_per_batch=args.files_per_batch)
    return 0


if __name__ == "__main__":
    sys.exit(main())
