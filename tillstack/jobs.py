"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``invoice_lines.parquet`` (the raw export), ``invoice_feed.parquet``
(lines of the CSV files stores deliver) and ``user_rollup.parquet`` (a stored customer
summary).  Every job reads whole tables and returns a DataFrame; jobs that store tables
write them to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.operators import baskets, cleaning, metrics, prices, quality, repurchase_model, segment_model, segmentation, summaries
from tillstack.operators.ranking import with_positions
from tillstack.plans import forget, refresh, warehouse
from tillstack.plans.workspace import fresh_folder
from tillstack.sources import feed, sinks
from tillstack.sources.tables import conform_raw, read_invoice_lines, read_table


# ---------------------------------------------------------------- inputs


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice export, bound to the raw layout."""
    return conform_raw(read_invoice_lines(spark, data_dir))


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sales_detail(raw_lines(spark, data_dir))


def _stored_detail(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    # For queries that pass over the sales more than once: the raw lines are cleaned only once.
    root = fresh_folder(spark, "sales")
    sinks.write_table(_detail(spark, data_dir).select(*columns), root, "sales")
    return read_table(spark, root, "sales")


def _customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_detail(
        spark, data_dir, ("invoice_no", "stock_code", "quantity", "customer_id", "order_date", "amount", "country"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _customer_sales(spark, data_dir)
    return summaries.customer_summary(sales, parts=summaries.counting_parts(sales))


def _stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_rollup")


def _fitted_users(users: DataFrame) -> DataFrame:
    # Clustering passes over the users several times (statistics, K-means, refinement,
    # profile, labels).  Writing the user table once to a fresh folder in the shared
    # checkpoint folder cuts the lineage back to the raw lines, so each pass reads the
    # small stored table; unlike an eager checkpoint it computes the table only once.
    spark = users.sparkSession
    root = fresh_folder(spark, "users")
    sinks.write_table(users, root, "users")
    return read_table(spark, root, "users")


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_returns(cleaning.dedup_lines(raw_lines(spark, data_dir)))


# ---------------------------------------------------------------- detail layer


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with repeated (invoice, product, invoice time) keys removed."""
    return cleaning.dedup_lines(raw_lines(spark, data_dir))


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its return flag."""
    return cleaning.flag_returns(raw_lines(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated non-return lines with positive quantity and price, uncleaned."""
    return cleaning.valid_sales(_flagged(spark, data_dir))


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated return lines, uncleaned."""
    return cleaning.return_lines(_flagged(spark, data_dir))


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's parsed invoice time and calendar parts."""
    out = cleaning.with_calendar(raw_lines(spark, data_dir))
    return out.select(
        "invoice_no", "stock_code", "invoice_date", "order_date", "year", "month", "quarter", "dayofweek", "hour"
    )


def with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's recomputed amount."""
    out = cleaning.with_amount(raw_lines(spark, data_dir))
    return out.select("invoice_no", "stock_code", "quantity", "unit_price", "amount")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's country and description without edge spaces."""
    out = cleaning.trim_text(raw_lines(spark, data_dir))
    return out.select("invoice_no", "stock_code", "country", "description")


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales fact table."""
    return _detail(spark, data_dir)


def known_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales fact table restricted to known customers."""
    return cleaning.sales_detail(raw_lines(spark, data_dir), require_customer=True)


# ---------------------------------------------------------------- summary layer


def with_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each user's last purchase to the latest sale date."""
    return summaries.with_recency(_detail(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """dws_user: per (customer, country) purchase figures."""
    return _users(spark, data_dir)


def customer_summary_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer across countries purchase figures."""
    return summaries.customer_summary_by_customer(_customer_sales(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """dws_product: per product figures."""
    return summaries.product_summary(_detail(spark, data_dir))


def product_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product figures with approximate distinct counts."""
    return summaries.product_summary_approx(_detail(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """dws_daily: per day figures."""
    return summaries.daily_summary(_detail(spark, data_dir))


def daily_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day figures with approximate distinct counts."""
    return summaries.daily_summary_approx(_detail(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """dws_country: per country figures."""
    return summaries.country_summary(_detail(spark, data_dir))


# ---------------------------------------------------------------- metrics


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """ads_monthly_trend from the daily summary."""
    return metrics.monthly_trend(summaries.daily_summary(_detail(spark, data_dir)))


def monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """True distinct customers and invoices per month."""
    return metrics.monthly_unique_customers(_detail(spark, data_dir))


def trend_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly revenue and the peak month."""
    return metrics.trend_highlights(monthly_trend(spark, data_dir))


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """ads_repurchase_rate over (customer, country) users."""
    return metrics.repurchase_rate(_users(spark, data_dir))


def repurchase_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase rate with each customer counted once across countries."""
    return metrics.repurchase_rate(summaries.customer_summary_by_customer(_customer_sales(spark, data_dir)))


def repurchase_rate_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase rate over the stored customer summary."""
    return metrics.repurchase_rate(_stored_users(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """ads_top_products: the 20 products with the highest revenue."""
    return metrics.top_products(summaries.product_summary(_detail(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 countries with the highest revenue."""
    return metrics.top_countries(summaries.country_summary(_detail(spark, data_dir)))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with returns: returned lines, units, credit and share of units sold."""
    flagged = _flagged(spark, data_dir)
    return metrics.returns_by_product(cleaning.return_lines(flagged), cleaning.clean_sales(flagged))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return line with the customer's latest earlier purchase of the product."""
    flagged = _flagged(spark, data_dir)
    return baskets.match_returns_to_sales(cleaning.return_lines(flagged), _detail(spark, data_dir))


def net_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its returned units and its amount net of them."""
    flagged = _flagged(spark, data_dir)
    return baskets.net_sales_detail(cleaning.return_lines(flagged), _detail(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price each product had from when to when, and what sold in that time."""
    return prices.product_price_history(_detail(spark, data_dir))


def predict_repurchase(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """The chance that each customer buys again within ``days``, as of the last sale date and ``days`` before it.

    Each forecast is learned from what customers did in the ``days`` before its cutoff, so the
    earlier one can be held against what happened since.
    """
    sales = _detail(spark, data_dir).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    root = fresh_folder(spark, "purchases")
    sinks.write_table(sales.select("customer_id", "invoice_no", "order_date").distinct(), root, "purchases")
    purchases = read_table(spark, root, "purchases")
    last = purchases.agg(F.max("order_date")).first()[0]
    learned, tested, current = [last and last - timedelta(days=k * days) for k in (2, 1, 0)]
    sinks.write_table(repurchase_model.customers_at(purchases, [learned, tested, current], days), root, "customers")
    customers = read_table(spark, root, "customers")
    forecasts = [
        repurchase_model.with_probability(
            customers.where(F.col("cutoff_date") == F.lit(before)), customers.where(F.col("cutoff_date") == F.lit(cutoff)))
        for before, cutoff in ((learned, tested), (tested, current))]
    known = F.when(F.col("cutoff_date") < F.lit(current), F.col("bought_again")).alias("bought_again")
    earlier, now = [f.select("cutoff_date", "customer_id", "total_orders", known, "probability") for f in forecasts]
    return earlier.union(now)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on at least 1% of all invoices, with support, confidence and lift."""
    return baskets.products_bought_together(_stored_detail(spark, data_dir, ("invoice_no", "stock_code")))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each tenth of the customers, from the highest spenders down."""
    customers = summaries.customer_summary_by_customer(_customer_sales(spark, data_dir))
    amount = F.coalesce("total_amount", F.lit(0)).desc()
    return metrics.spend_concentration(with_positions(customers.select("customer_id", "total_amount"), amount, F.col("customer_id")))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer cohorts by first purchase month."""
    return metrics.cohort_summary(_detail(spark, data_dir))


# ---------------------------------------------------------------- quality


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and columns of the raw input."""
    return quality.source_profile(read_invoice_lines(spark, data_dir))


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per source year and month."""
    return quality.monthly_row_counts(conform_raw(read_invoice_lines(spark, data_dir), fill_missing=False))


def dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after deduplication."""
    return quality.dedup_stats(raw_lines(spark, data_dir))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of return lines among valid sales and returns."""
    return quality.return_rate(raw_lines(spark, data_dir))


def raw_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row accounted as duplicate, return, rejected or sale."""
    return quality.raw_row_reconciliation(raw_lines(spark, data_dir))


def sales_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with each defect that drops them or leaves a gap in the totals."""
    return quality.sales_line_defects(_flagged(spark, data_dir))


def detail_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of the sales fact table."""
    return quality.detail_quality(_detail(spark, data_dir))


def customer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """User count, mean spend and mean invoices over the customer summary."""
    return quality.customer_averages(_users(spark, data_dir))


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days and mean daily revenue over the daily summary."""
    return quality.daily_averages(summaries.daily_summary(_detail(spark, data_dir)))


# ---------------------------------------------------------------- segmentation


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user recency, frequency and spend."""
    return segmentation.rfm_features(_users(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user feature vector."""
    return segmentation.assemble_features(_users(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user z-scores."""
    return segmentation.standardize_features(_users(spark, data_dir))


def fit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user z-scores and K-means cluster."""
    assigned, _ = segmentation.fit_clusters(_fitted_users(_users(spark, data_dir)))
    return assigned


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the user clusters."""
    return segmentation.cluster_centers(fit_clusters(spark, data_dir))


def _store_segments(spark: SparkSession, segments: DataFrame, purpose: str) -> DataFrame:
    root = fresh_folder(spark, purpose)
    sinks.write_table(segments, root, "ads_rfm")
    return sinks.register_view(read_table(spark, root, "ads_rfm"), "ads_rfm")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """ads_rfm: users segmented by K-means, stored and registered for SQL."""
    users = _fitted_users(_users(spark, data_dir))
    return _store_segments(spark, segmentation.rfm_segments(users), "rfm")


def rfm_segments_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers (all countries together) segmented by K-means."""
    users = _fitted_users(summaries.customer_summary_by_customer(_customer_sales(spark, data_dir)))
    return segmentation.rfm_segments(users, id_columns=("customer_id",))


def rfm_segments_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation rerun from the stored customer summary alone; stores ads_rfm."""
    segments = segmentation.rfm_segments(_stored_users(spark, data_dir))
    return _store_segments(spark, segments, "rfm-stored")


def segment_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users in the segments of a model learned from the stored customer summary."""
    root = fresh_folder(spark, "segment-model")
    sinks.write_table(segment_model.learn_segment_model(_stored_users(spark, data_dir)), root, "segment_model")
    return segment_model.apply_segment_model(_users(spark, data_dir), read_table(spark, root, "segment_model"))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learned segment figures and revenue share."""
    return segmentation.segment_report(rfm_segments(spark, data_dir))


def segment_report_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learned segment figures of the stored customer summary."""
    return segmentation.segment_report(rfm_segments_stored(spark, data_dir))


def rfm_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment table queried by name through SQL."""
    rfm_segments(spark, data_dir)
    return spark.sql("SELECT customer_id, R, F, M, cluster, user_segment FROM ads_rfm")


# ---------------------------------------------------------------- layers and builds


def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer as stored: the export unchanged."""
    return warehouse.load_raw_layer(spark, read_invoice_lines(spark, data_dir), fresh_folder(spark, "raw"))


def clean_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail layer rebuilt from the stored raw input; returns the stored sales fact."""
    return warehouse.clean_detail_layer(spark, raw_lines(spark, data_dir), fresh_folder(spark, "detail"))


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.table_counts(tables)


def build_summary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary layer rebuilt from a stored sales fact table; one row per table."""
    root = fresh_folder(spark, "summary")
    detail = warehouse.clean_detail_layer(spark, raw_lines(spark, data_dir), root)
    return _counts(warehouse.build_summary_layer(spark, detail, root))


def build_metrics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics layer rebuilt from stored summaries and exported; one row per table."""
    root = fresh_folder(spark, "metrics")
    detail = warehouse.clean_detail_layer(spark, raw_lines(spark, data_dir), root)
    dws = warehouse.build_summary_layer(spark, detail, root)
    ads = warehouse.build_metrics_layer(spark, dws["dws_user"], dws["dws_daily"], dws["dws_product"], root)
    return _counts(ads)


def export_metric_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metric tables exported as CSV: header line and data rows of each file."""
    root = fresh_folder(spark, "export")
    detail = warehouse.clean_detail_layer(spark, raw_lines(spark, data_dir), root)
    dws = warehouse.build_summary_layer(spark, detail, root)
    warehouse.build_metrics_layer(spark, dws["dws_user"], dws["dws_daily"], dws["dws_product"], root)
    parts = [
        sinks.export_summary(spark, name, warehouse.export_path(root, name)) for name in warehouse.EXPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole layered build; one row per stored table with its row count."""
    checks = warehouse.build_warehouse(spark, read_invoice_lines(spark, data_dir), fresh_folder(spark, "warehouse"))
    return warehouse.table_counts_of(checks)


def rebuild_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail layer of a stored warehouse rebuilt from its raw layer; one row per table."""
    root = fresh_folder(spark, "rebuilt")
    warehouse.build_warehouse(spark, read_invoice_lines(spark, data_dir), root)
    return warehouse.table_counts_of(warehouse.rebuild_layer(spark, root, "detail"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every warehouse table after a full build."""
    return build_warehouse(spark, data_dir)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count checks of every layer built (minimum one row per table).

    When a table fails its bound the build stops; the checks up to and including the
    failing layer are returned.
    """
    try:
        return warehouse.build_warehouse(
            spark, read_invoice_lines(spark, data_dir), fresh_folder(spark, "checked")
        )
    except warehouse.LayerCheckFailed as failure:
        return failure.checks


# ---------------------------------------------------------------- delivered files


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_feed")


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines parsed into typed rows; rejected lines stored in a quarantine."""
    root = fresh_folder(spark, "feed")
    accepted, quarantine = feed.ingest_feed_lines(_feed_lines(spark, data_dir))
    sinks.write_table(quarantine, root, "feed_quarantine")
    sinks.write_table(accepted, root, "feed_accepted")
    return read_table(spark, root, "feed_accepted")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines rejected as malformed, with their origin."""
    _, quarantine = feed.ingest_feed_lines(_feed_lines(spark, data_dir))
    return quarantine


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, empty lines, quarantined and accepted lines, resend."""
    return feed.feed_file_report(_feed_lines(spark, data_dir))


def feed_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines cleaned into the sales fact layout; resends and repeats count once."""
    accepted, _ = feed.ingest_feed_lines(_feed_lines(spark, data_dir))
    return cleaning.sales_detail(accepted, order_by=feed.FEED_SURVIVOR_ORDER)


def daily_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files, then rebuild the warehouse over all raw lines."""
    root = fresh_folder(spark, "daily")
    accepted, quarantine = feed.ingest_feed_lines(_feed_lines(spark, data_dir))
    sinks.write_table(quarantine, root, "feed_quarantine")
    sinks.write_table(accepted, root, "feed_accepted")
    raw = raw_lines(spark, data_dir).unionByName(
        feed.feed_as_raw(read_table(spark, root, "feed_accepted"))
    )
    checks = warehouse.build_warehouse(spark, raw, f"{root}/warehouse")
    return warehouse.table_counts_of(checks)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines added to a stored warehouse; each changed day before and after."""
    root = fresh_folder(spark, "refreshed")
    warehouse.build_warehouse(spark, read_invoice_lines(spark, data_dir), root, by_day=True)
    accepted, _ = feed.ingest_feed_lines(_feed_lines(spark, data_dir))
    sinks.write_table(accepted, root, "feed_accepted")
    return refresh.refresh_changed_days(spark, read_table(spark, root, "feed_accepted"), root)


def forget_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored warehouse without the identities of customers inactive for over a year; one row per table."""
    root = fresh_folder(spark, "forgotten")
    warehouse.build_warehouse(spark, read_invoice_lines(spark, data_dir), root)
    return forget.forget_customers(spark, root)
