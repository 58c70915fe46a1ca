"""Segmentation: labels on separable groups, and the clustering laws on real data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstack import jobs
from tillstack.operators import segmentation, summaries

USERS_SCHEMA = "customer_id bigint, country string, recency_days int, total_orders bigint, total_amount decimal(14,2)"

# Four made-up groups of 25 customers each, far apart in recency, frequency and spend.
GROUPS = [
    (5, 80, 100000, "high_value"),
    (20, 40, 40000, "potential"),
    (60, 5, 2000, "regular"),
    (300, 1, 200, "churned"),
]


def separable(spark):
    rows = []
    for g, (r, f, m, _) in enumerate(GROUPS):
        for i in range(25):
            rows.append((100 * g + i, "UK", r + i % 3, f + i % 3, Decimal(m + i % 3)))
    return spark.createDataFrame(rows, USERS_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_separable_groups_get_their_labels(spark, partitions):
    users = separable(spark).repartition(partitions)
    out = segmentation.rfm_segments(users)
    got = {r["customer_id"]: r["user_segment"] for r in out.collect()}
    for g, (_, _, _, label) in enumerate(GROUPS):
        assert {got[100 * g + i] for i in range(25)} == {label}


def check_laws(assigned, tolerance=1e-3):
    """Each user is (nearly) nearest to the centroid of its own cluster; numbering is dense."""
    fitted = assigned.filter(F.col("cluster").isNotNull())
    cents = {
        r["cluster"]: (r["center_r"], r["center_f"], r["center_m"])
        for r in segmentation.cluster_centers(assigned).collect()
    }
    assert sorted(cents) == list(range(len(cents))) and len(cents) <= 4
    for r in fitted.collect():
        z = (r["z_r"], r["z_f"], r["z_m"])
        d = {c: sum((a - b) ** 2 for a, b in zip(z, v)) for c, v in cents.items()}
        assert d[r["cluster"]] - min(d.values()) <= tolerance


def test_clustering_laws_on_real_users(spark, small_dir):
    assigned, centres = segmentation.fit_clusters(jobs.customer_summary(spark, small_dir))
    check_laws(assigned)
    sizes = segmentation.cluster_centers(assigned).agg(F.sum("user_count")).first()[0]
    assert sizes == assigned.filter(F.col("z_r").isNotNull()).count()


def test_segment_labels_follow_mean_spend(spark, small_dir):
    segs = jobs.rfm_segments(spark, small_dir)
    report = {r["user_segment"]: r for r in segmentation.segment_report(segs).collect()}
    order = [x for x in segmentation.SEGMENT_LABELS if x in report]
    means = [report[x]["avg_M"] for x in order]
    assert means == sorted(means, reverse=True) and len(set(means)) == len(means)
    assert abs(sum(r["amount_share_pct"] for r in report.values()) - 100) < 0.05
    per_cluster = segs.groupBy("cluster").agg(F.count_distinct("user_segment").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_cluster if r["cluster"] is not None)


def test_standardized_columns_have_zero_mean_and_unit_variance(spark, small_dir):
    z = segmentation.standardize_features(jobs.customer_summary(spark, small_dir))
    stats = z.agg(*[F.avg(c) for c in segmentation.Z_COLUMNS], *[F.var_samp(c) for c in segmentation.Z_COLUMNS]).first()
    for i in range(3):
        assert abs(stats[i]) < 1e-9
        assert abs(stats[3 + i] - 1) < 1e-9


def test_null_feature_and_constant_feature(spark):
    rows = [
        (1, "UK", 10, 2, Decimal("5.00")),
        (2, "UK", 20, 2, Decimal("9.00")),
        (3, "UK", None, 2, Decimal("1.00")),
    ]
    users = spark.createDataFrame(rows, USERS_SCHEMA)
    z = {r["customer_id"]: r for r in segmentation.standardize_features(users).collect()}
    assert z[3]["z_r"] is None and z[3]["z_f"] is None
    assert z[1]["z_f"] == 0.0 and z[2]["z_f"] == 0.0
    assert z[1]["z_r"] == pytest.approx(-0.7071067811865476)
    segs = {r["customer_id"]: r for r in segmentation.rfm_segments(users).collect()}
    assert segs[3]["cluster"] is None and segs[3]["user_segment"] is None
    assert segs[1]["user_segment"] is not None


def test_fewer_users_than_clusters(spark):
    rows = [(1, "UK", 1, 1, Decimal("1.00")), (2, "UK", 100, 9, Decimal("900.00"))]
    out = segmentation.rfm_segments(spark.createDataFrame(rows, USERS_SCHEMA))
    got = {r["customer_id"]: r["user_segment"] for r in out.collect()}
    assert got == {2: "high_value", 1: "potential"}


def test_empty_users_give_empty_segments(spark):
    out = segmentation.rfm_segments(spark.createDataFrame([], USERS_SCHEMA))
    assert out.count() == 0
    assert out.columns == ["customer_id", "R", "F", "M", "cluster", "user_segment"]


def test_feature_vector(spark):
    rows = [(1, "UK", 3, 2, Decimal("5.50")), (2, "FR", None, 1, Decimal("1.00"))]
    out = {r["customer_id"]: r["features"] for r in segmentation.assemble_features(spark.createDataFrame(rows, USERS_SCHEMA)).collect()}
    assert out == {1: [3.0, 2.0, 5.5], 2: None}


def test_label_clusters_ties_and_fewer_clusters(spark):
    profile = spark.createDataFrame([(2, 5.0), (0, 5.0), (1, 9.0)], "cluster int, avg_M double")
    got = [tuple(r) for r in segmentation.label_clusters(profile).orderBy("label_rank").collect()]
    assert got == [(1, 9.0, 1, "high_value"), (0, 5.0, 2, "potential"), (2, 5.0, 3, "regular")]


def test_by_customer_segments_one_row_per_customer(spark, small_dir):
    out = jobs.rfm_segments_by_customer(spark, small_dir)
    assert out.count() == out.select("customer_id").distinct().count()
    users = summaries.customer_summary_by_customer(jobs.sales_detail(spark, small_dir))
    assert out.count() == users.count()


def test_refitting_gives_the_same_clusters(spark, small_dir):
    users = jobs.customer_summary(spark, small_dir).cache()
    first = sorted(map(tuple, segmentation.rfm_segments(users).collect()), key=repr)
    again = sorted(map(tuple, segmentation.rfm_segments(users.repartition(5)).collect()), key=repr)
    assert first == again
