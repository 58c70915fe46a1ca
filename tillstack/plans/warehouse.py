"""The layered warehouse build: raw → detail → summary → metrics, each layer stored.

Layers hand over stored tables, not DataFrames: each layer reads the Parquet written by the
previous one.  That cuts lineage between layers, lets any layer be rebuilt alone and lets
an interrupted build resume.  After a layer's tables are written, their row counts are
checked against minimum bounds and recorded in a small manifest table
(``_manifest/<layer>.parquet``); the manifest is written last, so a layer is complete
exactly when its manifest is readable and names every table of the layer.  A failed check
stops the build before the next layer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillstack.operators.cleaning import split_detail
from tillstack.operators.metrics import monthly_trend, repurchase_rate, top_products
from tillstack.operators.quality import check_row_counts, monthly_row_counts, source_profile
from tillstack.operators.segmentation import rfm_segments
from tillstack.operators.summaries import (
    counting_parts,
    country_summary,
    customer_summary,
    daily_summary,
    invoice_rollup,
    product_summary,
)
from tillstack.schema import DETAIL_COLUMNS, LAYERS
from tillstack.sources.sinks import export_csv, register_view, write_table
from tillstack.sources.tables import conform_raw, read_lines_csv, read_table, table_path

LAYER_NAMES = tuple(name for name, _ in LAYERS)
LAYER_TABLES = dict(LAYERS)
LAYER_TABLES_ALL = tuple(t for _, tables in LAYERS for t in tables)
MANIFEST_SCHEMA = "table_name string, row_count bigint, min_rows bigint, passed boolean"

# Exported metric tables: sort order of the single-file reports; ads_rfm is per user and
# is written in parallel.
EXPORTS = {
    "ads_rfm": None,
    "ads_monthly_trend": ("year", "month"),
    "ads_top_products": ("rank",),
    "ads_repurchase_rate": (),
}


# Delivered files whose lines were added to the raw layer after it was loaded.
ADDED_FILES = "ods_added_files"
FILES_SCHEMA = "file_name string"

# What Spark says of a manifest that is missing, or was left half-written by a stopped run.
INCOMPLETE_SIGNS = ("PATH_NOT_FOUND", "is not a Parquet file", "UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER")

# Layers also go by the prefix of their tables.
LAYER_PREFIXES = {tables[0].partition("_")[0]: name for name, tables in LAYERS}


class LayerIncomplete(RuntimeError):
    """A layer cannot be rebuilt, because the stored layer before it is missing or partly written."""


class LayerCheckFailed(RuntimeError):
    """A layer's table has fewer rows than its bound; later layers were not built."""

    def __init__(self, layer: str, checks: DataFrame):
        super().__init__(f"row-count check failed after layer {layer!r}")
        self.layer = layer
        self.checks = checks


def _manifest_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/_manifest/{layer}.parquet"


def load_raw_layer(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store the raw export unchanged as ``ods_retail`` and register it for SQL."""
    stored = write_table(conform_raw(raw), root, "ods_retail")
    return register_view(spark.read.parquet(stored), "ods_retail")


def laid_out_by_day(sales: DataFrame) -> DataFrame:
    """Sales with each day's rows in few tasks, large days in several, ready to be stored by day."""
    return sales.hint("rebalance", F.col("order_date"))


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales fact table; stored by day or not, its columns are the same."""
    stored = read_table(spark, root, "dwd_retail_detail")
    return stored.withColumn("order_date", F.col("order_date").cast("date")).select(*DETAIL_COLUMNS)


def is_stored_by_day(spark: SparkSession, root: str) -> bool:
    """Whether the sales fact table has a folder for each day."""
    first = read_table(spark, root, "dwd_retail_detail").select("_metadata.file_path").first()
    return first is not None and "/order_date=" in first["file_path"]


def clean_detail_layer(spark: SparkSession, ods: DataFrame, root: str, by_day: bool = False) -> DataFrame:
    """Store the sales fact and returns tables of the raw layer; returns the stored sales.

    With ``by_day`` the sales are stored in a folder for each day, which costs one more shuffle
    and lets :func:`tillstack.plans.refresh.refresh_changed_days` replace single days.

    Both follow one deduplication rule.  The return flag depends only on the invoice number,
    which is part of the deduplication key, so Spark applies each table's flag filter below
    the deduplication: the two writes deduplicate disjoint sets of lines and together do the
    work of one, with nothing cached.
    """
    sales, returns, _ = split_detail(ods)
    if by_day:
        path = table_path(root, "dwd_retail_detail")
        laid_out_by_day(sales).write.mode("overwrite").partitionBy("order_date").parquet(path)
    else:
        write_table(sales, root, "dwd_retail_detail")
    write_table(returns, root, "dwd_return_detail")
    register_view(read_table(spark, root, "dwd_return_detail"), "dwd_return_detail")
    return register_view(read_sales(spark, root), "dwd_retail_detail")


def build_summary_layer(spark: SparkSession, detail: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the four summary tables of a sales fact table; returns them as stored."""
    parts = counting_parts(detail)
    invoices = invoice_rollup(detail).persist(StorageLevel.MEMORY_AND_DISK)
    out = {}
    try:
        for name, summary in (
            ("dws_user", customer_summary(detail, invoices, parts)),
            ("dws_product", product_summary(detail, parts)),
            ("dws_daily", daily_summary(detail, invoices, parts)),
            ("dws_country", country_summary(detail, invoices)),
        ):
            write_table(summary, root, name)
            out[name] = register_view(read_table(spark, root, name), name)
    finally:
        invoices.unpersist()
    return out


def build_metrics_layer(
    spark: SparkSession,
    users: DataFrame,
    daily: DataFrame,
    products: DataFrame,
    root: str,
    *,
    k: int = 4,
    seed: int = 42,
    top_n: int = 20,
    export: bool = True,
) -> dict[str, DataFrame]:
    """Store the four metric tables from stored summaries and export them as CSV."""
    tables = {
        "ads_rfm": rfm_segments(users, k=k, seed=seed),
        "ads_monthly_trend": monthly_trend(daily),
        "ads_top_products": top_products(products, top_n),
        "ads_repurchase_rate": repurchase_rate(users),
    }
    out = {}
    for name, df in tables.items():
        write_table(df, root, name)
        out[name] = register_view(read_table(spark, root, name), name)
    if export:
        export_metrics(spark, root)
    return out


def export_metrics(spark: SparkSession, root: str) -> dict[str, str]:
    """Export the four stored metric tables as CSV under ``<root>/export``.

    ads_rfm is exported from its SQL view, the other three from the stored tables.
    """
    paths = {}
    for name, order in EXPORTS.items():
        if name == "ads_rfm":
            df = spark.sql(
                "SELECT customer_id, R, F, M, cluster, user_segment FROM ads_rfm"
            )
        else:
            df = read_table(spark, root, name)
        paths[name] = export_csv(
            df, export_path(root, name), order_by=order or None, single_file=order is not None
        )
    return paths


def export_path(root: str, name: str) -> str:
    """Folder of the CSV export of metric table ``name``."""
    return f"{root.rstrip('/')}/export/{name}"


def _build_raw(spark: SparkSession, raw: DataFrame, root: str, options: dict) -> None:
    load_raw_layer(spark, raw, root)
    if added_files(spark, root) is not None:
        # The new raw table has none of the lines that were added to the last one.
        write_table(spark.createDataFrame([], FILES_SCHEMA), root, ADDED_FILES)


def _build_detail(spark: SparkSession, raw: DataFrame, root: str, options: dict) -> None:
    clean_detail_layer(spark, read_table(spark, root, "ods_retail"), root, options.get("by_day", False))


def _build_summary(spark: SparkSession, raw: DataFrame, root: str, options: dict) -> None:
    build_summary_layer(spark, read_sales(spark, root), root)


def _build_metrics(spark: SparkSession, raw: DataFrame, root: str, options: dict) -> None:
    build_metrics_layer(
        spark,
        read_table(spark, root, "dws_user"),
        read_table(spark, root, "dws_daily"),
        read_table(spark, root, "dws_product"),
        root,
        **{name: value for name, value in options.items() if name != "by_day"},
    )


BUILDERS: dict[str, Callable[[SparkSession, DataFrame, str, dict], None]] = {
    "raw": _build_raw,
    "detail": _build_detail,
    "summary": _build_summary,
    "metrics": _build_metrics,
}


def stored_counts(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Row counts of a layer's stored tables, counted from the Parquet files."""
    parts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LAYER_TABLES[layer]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_manifest(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    """The recorded counts of a completely stored layer, or None if it is not complete.

    Other errors, such as a storage system that does not answer, are raised: they say nothing
    about the layer.
    """
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root, layer))
        names = {r["table_name"] for r in manifest.select("table_name").collect()}
    except (PySparkException, Py4JJavaError) as error:
        if not any(sign in str(error) for sign in INCOMPLETE_SIGNS):
            raise
        return None
    return manifest if names == set(LAYER_TABLES[layer]) else None


def added_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Names of the delivered files whose lines were added to the stored raw layer, if any ever were."""
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(table_path(root, ADDED_FILES))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def withdraw(spark: SparkSession, root: str, layers: Sequence[str]) -> None:
    """Let layers no longer count as complete."""
    for layer in layers:
        if read_manifest(spark, root, layer) is not None:
            none = spark.range(0).selectExpr("'' AS table_name").limit(0)
            none.write.mode("overwrite").parquet(_manifest_path(root, layer))


def finish_layer(
    spark: SparkSession, root: str, layer: str, bounds: Mapping[str, int] | None = None
) -> DataFrame:
    """Check a stored layer's row counts and record it as complete; returns the checks."""
    checks = check_row_counts(stored_counts(spark, root, layer), bounds)
    # One row per table of the layer (at most four): fetched once to decide and to record.
    rows = checks.collect()
    checked = spark.createDataFrame(rows, checks.schema)
    if not all(r["passed"] for r in rows):
        raise LayerCheckFailed(layer, checked)
    checked.coalesce(1).write.mode("overwrite").parquet(_manifest_path(root, layer))
    return spark.read.parquet(_manifest_path(root, layer))


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    *,
    bounds: Mapping[str, int] | None = None,
    start: str = "raw",
    stop_after: str | None = None,
    **options,
) -> DataFrame:
    """Build every layer from ``start`` on, storing each before the next reads it.

    Returns the row-count checks of the built layers (table_name, row_count, min_rows,
    passed).  A failed check raises :class:`LayerCheckFailed`, carrying the checks, and
    leaves later layers unbuilt.  ``stop_after`` ends the build after the named layer.
    Options: ``k`` and ``seed`` of the segmentation, ``top_n`` and ``export``, and ``by_day`` of
    :func:`clean_detail_layer`.
    """
    begin = LAYER_NAMES.index(start)
    end = LAYER_NAMES.index(stop_after) if stop_after else len(LAYER_NAMES) - 1
    # Layers from here on no longer count as complete, also when this run stops early.
    withdraw(spark, root, LAYER_NAMES[begin:])
    done = []
    for layer in LAYER_NAMES[begin : end + 1]:
        BUILDERS[layer](spark, raw, root, options)
        try:
            done.append(finish_layer(spark, root, layer, bounds))
        except LayerCheckFailed as failure:
            raise LayerCheckFailed(layer, _union(done + [failure.checks])) from None
    return _union(done)


def resume_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    *,
    bounds: Mapping[str, int] | None = None,
    **options,
) -> DataFrame:
    """Finish an interrupted build: keep complete layers, rebuild from the first incomplete.

    Kept layers must pass ``bounds`` as well.

    Complete layers are read from their manifests, not recomputed.  The first layer without
    a complete manifest and every later layer are rebuilt and overwritten, so a partly
    written table never remains final.  After a successful build this changes nothing.
    """
    kept = []
    for layer in LAYER_NAMES:
        manifest = read_manifest(spark, root, layer)
        if manifest is None:
            rebuilt = build_warehouse(spark, raw, root, bounds=bounds, start=layer, **options)
            return _union(kept + [rebuilt])
        if bounds is not None:
            manifest = check_row_counts(table_counts_of(manifest), bounds)
            if not manifest.where(~F.col("passed")).isEmpty():
                raise LayerCheckFailed(layer, _union(kept + [manifest]))
        kept.append(manifest)
    return _union(kept)


def require_complete(spark: SparkSession, root: str, layer: str) -> None:
    """Raise :class:`LayerIncomplete` unless every table of ``layer`` is stored as recorded."""
    manifest = read_manifest(spark, root, layer)
    if manifest is None:
        raise LayerIncomplete(f"layer {layer!r} is not completely stored; resume the build first")
    try:
        stored = {tuple(r) for r in stored_counts(spark, root, layer).collect()}
    except (PySparkException, Py4JJavaError) as error:
        raise LayerIncomplete(f"a table of layer {layer!r} cannot be read") from error
    if stored != {tuple(r) for r in table_counts_of(manifest).collect()}:
        raise LayerIncomplete(f"the tables of layer {layer!r} differ from what was recorded")


def rebuild_layer(
    spark: SparkSession, root: str, layer: str, *, raw: DataFrame | None = None, **options
) -> DataFrame:
    """Rebuild one stored layer from the stored layer before it alone; the raw layer from ``raw``.

    ``layer`` is a layer's name or the prefix of its tables (``detail`` or ``dwd``).  Later layers
    no longer count as complete, so :func:`resume_warehouse` rebuilds them.  An unknown layer, or a
    layer before it that is missing or partly written, is an error, and nothing is changed.
    """
    layer = LAYER_PREFIXES.get(layer, layer)
    if layer not in LAYER_NAMES:
        raise ValueError(f"unknown layer {layer!r}; there are {', '.join(LAYER_NAMES)}")
    if layer != LAYER_NAMES[0]:
        require_complete(spark, root, LAYER_NAMES[LAYER_NAMES.index(layer) - 1])
    elif raw is None:
        raise ValueError("rebuilding the raw layer needs the raw input as raw=")
    return build_warehouse(spark, raw, root, start=layer, stop_after=layer, **options)


def build_from_csv(spark: SparkSession, path: str, root: str, **options) -> DataFrame:
    """Build the whole warehouse from CSV exports of the shop system under ``path``.

    Also stores two reports on the files: ``report_source`` (row count and column names) and
    ``report_months`` (rows per year and month of the invoice time).  A missing path is an error
    before anything is written.  Options are those of :func:`build_warehouse`.
    """
    source = read_lines_csv(spark, path, fill_missing=False)
    checks = build_warehouse(spark, conform_raw(source), root, **options)
    # The raw layer holds the parsed file, so the reports need not parse it again.
    loaded = read_table(spark, root, "ods_retail").select(*source.columns)
    write_table(source_profile(loaded), root, "report_source")
    write_table(monthly_row_counts(loaded), root, "report_months")
    return checks


def table_counts_of(checks: DataFrame) -> DataFrame:
    """Just the table names and row counts of a build's checks."""
    return checks.select("table_name", "row_count")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
