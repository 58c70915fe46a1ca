"""Customer segmentation: recency, frequency and spend clustered with MLlib K-means.

Features per user are R = recency_days, F = total_orders and M = total_amount.  Users with
a NULL feature take no part in any statistic and get NULL outputs.  The features are
z-scored with the sample standard deviation (0 where it is 0 or undefined), clustered with
K-means (k = 4, seed 42, at most 100 iterations, Euclidean distance, tolerance 1e-4), and
the clusters are named by falling mean spend: high_value, potential, regular, churned.

Users go to the nearest of MLlib's centres, in a projection with the centres as constants, so the
assignment is cheap to repeat and does not depend on any cache.  The fitting input is laid out by
user id (hash partitioning, sorted within parts), so fitting the same users again gives the same
clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillstack.functions.money import money_sum, percent, share_percent
from tillstack.schema import SEGMENT_LABELS

FEATURES = (("R", "recency_days"), ("F", "total_orders"), ("M", "total_amount"))
Z_COLUMNS = ("z_r", "z_f", "z_m")
ID_COLUMNS = ("customer_id", "country")


def rfm_features(users: DataFrame) -> DataFrame:
    """Per user row: customer_id, R, F, M; country is dropped, NULLs pass unchanged."""
    return users.select("customer_id", *[F.col(src).alias(dst) for dst, src in FEATURES])


def _complete(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def assemble_features(users: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Per user: [R, F, M] as an array of doubles, NULL when any feature is NULL."""
    srcs = [src for _, src in FEATURES]
    vec = F.array(*[F.col(s).cast("double") for s in srcs])
    return users.select(*id_columns, F.when(_complete(users, srcs), vec).alias("features"))


def standardize_features(
    users: DataFrame, id_columns: Sequence[str] = ID_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Per user: z-scores of R, F and M over the users with no NULL feature.

    z = (x − mean) / s with the sample standard deviation s; 0 when s is 0 or undefined.
    The six statistics come from one aggregation used as a scalar subquery, so the
    transformation stays lazy and the statistics are computed once.  ``keep`` names user
    columns carried along unchanged.
    """
    srcs = [src for _, src in FEATURES]
    complete = _complete(users, srcs)
    stats = (
        users.filter(complete)
        .agg(
            F.struct(
                *[F.avg(F.col(s).cast("double")).alias(f"mean{i}") for i, s in enumerate(srcs)],
                *[F.stddev_samp(F.col(s).cast("double")).alias(f"sd{i}") for i, s in enumerate(srcs)],
            ).alias("stats")
        )
        .scalar()
    )
    zs = {}
    for i, (s, z) in enumerate(zip(srcs, Z_COLUMNS)):
        sd = stats[f"sd{i}"]
        centred = F.col(s).cast("double") - stats[f"mean{i}"]
        zs[z] = F.when(complete, F.coalesce(F.try_divide(centred, F.nullif(sd, F.lit(0.0))), F.lit(0.0)))
    return users.select(*id_columns, *keep, *[zs[z].alias(z) for z in Z_COLUMNS])


def nearest_centre(centres: Sequence[Sequence[float]], cols: Sequence[str] = Z_COLUMNS) -> Column:
    """Index of the nearest centre by squared Euclidean distance; the lower index wins ties."""
    if not centres:
        return F.lit(None).cast("int")
    if len(centres) == 1:
        nearest = F.lit(0)
    else:
        candidates = []
        for i, c in enumerate(centres):
            dist = sum(((F.col(col) - F.lit(float(v))) ** 2 for col, v in zip(cols, c)), F.lit(0.0))
            candidates.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
        nearest = F.least(*candidates)["i"]
    # A point with a missing coordinate has no distance and no cluster.
    return F.when(_complete(None, cols), nearest)


# Users in a part of the clustering input.  The number of parts follows the data alone; if it
# followed the cluster's size, segments would too.
USERS_PER_PART = 500_000


def _kmeans_centres(points: DataFrame, k: int, seed: int, max_iter: int, tol: float) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(points)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean", featuresCol="features"
    ).fit(vectors)
    return [list(map(float, c)) for c in model.clusterCenters()]


def fit_clusters(
    users: DataFrame,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 100,
    tol: float = 1e-4,
    id_columns: Sequence[str] = ID_COLUMNS,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster users on standardized R, F, M; returns the assignments and the centres.

    The assignments hold the id columns, the ``keep`` columns, z_r, z_f, z_m and cluster
    (0..c−1, every number used, c ≤ k); users with a NULL feature get NULL z-scores and
    cluster.
    """
    z = standardize_features(users, id_columns, keep)
    # K-means|| seeding samples by partition and row position.  A hash partitioning on the
    # user ids into parts of a constant size, sorted by id within each part, gives the same
    # input layout on every cluster, so a rebuild reproduces the same clusters.
    parts = users.count() // USERS_PER_PART + 4
    points = (
        z.filter(F.col("z_r").isNotNull())
        .repartition(parts, *id_columns)
        .sortWithinPartitions(*id_columns)
        .select(*Z_COLUMNS)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # MLlib needs at least k distinct points; with fewer, fit one cluster per point.
        distinct_points = points.dropDuplicates().limit(k).count()
        if distinct_points == 0:
            centres: list[list[float]] = []
        elif min(k, distinct_points) == 1:
            centres = [list(points.agg(*[F.avg(z_) for z_ in Z_COLUMNS]).first())]
        else:
            centres = _kmeans_centres(points, min(k, distinct_points), seed, max_iter, tol)
    finally:
        points.unpersist()
    return z.withColumn("cluster", nearest_centre(centres)), centres


def cluster_centers(assigned: DataFrame) -> DataFrame:
    """Per non-empty cluster: the mean z-vector of its users and their number."""
    return (
        assigned.filter(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.avg("z_r").alias("center_r"),
            F.avg("z_f").alias("center_f"),
            F.avg("z_m").alias("center_m"),
            F.count(F.lit(1)).alias("user_count"),
        )
    )


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: mean R, F and M in original units and the number of users."""
    return (
        clustered.filter(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.avg(F.col("R").cast("double")).alias("avg_R"),
            F.avg(F.col("F").cast("double")).alias("avg_F"),
            F.avg(F.col("M")).cast("double").alias("avg_M"),
            F.count(F.lit(1)).alias("user_count"),
        )
    )


def label_clusters(profile: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Name clusters in order of falling mean spend (ties by cluster number).

    The profile has one row per cluster, at most k, so the ranking window is tiny.  With
    fewer clusters than labels only the leading labels are used; more clusters than labels
    raise an error when the result is computed.
    """
    rank = F.row_number().over(Window.orderBy(F.col("avg_M").desc_nulls_last(), F.col("cluster")))
    names = F.array(*[F.lit(x) for x in labels])
    ranked = profile.select("cluster", "avg_M", rank.alias("label_rank"))
    too_many = F.raise_error(F.lit(f"more clusters than the {len(labels)} labels")).cast("string")
    named = F.when(F.col("label_rank") <= len(labels), F.element_at(names, F.col("label_rank"))).otherwise(too_many)
    return ranked.withColumn("user_segment", named)


def attach_segments(clustered: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each user's segment through their cluster; country is dropped.

    The label table from :func:`label_clusters` has at most one row per label (four), so it
    is broadcast and the user rows are not shuffled.
    """
    names = F.broadcast(labelled.select("cluster", "user_segment"))
    return clustered.join(names, "cluster", "left").select(
        "customer_id", "R", "F", "M", "cluster", "user_segment"
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Users per segment label."""
    return (
        segments.filter(F.col("user_segment").isNotNull())
        .groupBy("user_segment")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def _segment_figures(segments: DataFrame) -> DataFrame:
    return (
        segments.filter(F.col("user_segment").isNotNull())
        .groupBy("user_segment")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.avg(F.col("R").cast("double")).alias("avg_R"),
            F.avg(F.col("F").cast("double")).alias("avg_F"),
            F.avg(F.col("M")).cast("double").alias("avg_M"),
            money_sum("M").alias("total_amount"),
        )
    )


def segment_share(segments: DataFrame) -> DataFrame:
    """Per segment: users, mean R/F/M, revenue and its shares of users and revenue.

    Totals are windows over the per-segment rows, at most one per label.
    """
    everyone = Window.partitionBy()
    fig = _segment_figures(segments)
    return fig.select(
        "user_segment",
        "user_count",
        "avg_R",
        "avg_F",
        "avg_M",
        "total_amount",
        percent(F.col("user_count"), F.sum("user_count").over(everyone)).alias("user_share_pct"),
        share_percent(F.col("total_amount"), F.sum("total_amount").over(everyone)).alias(
            "amount_share_pct"
        ),
    )


def segment_report(segments: DataFrame) -> DataFrame:
    """Per learned segment: users, mean R/F/M and share of revenue."""
    share = segment_share(segments)
    return share.select("user_segment", "user_count", "avg_R", "avg_F", "avg_M", "amount_share_pct")


def rfm_segments(
    users: DataFrame,
    k: int = 4,
    seed: int = 42,
    labels: Sequence[str] = SEGMENT_LABELS,
    id_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """ads_rfm: every user with R, F, M, cluster and segment label.

    Clusters are fitted on standardized features, profiled in original units, named by
    falling mean spend and attached back; users with a NULL feature keep NULL labels.
    """
    if k > len(labels):
        raise ValueError(f"need one label per cluster: k={k}, {len(labels)} labels")
    sources = [src for _, src in FEATURES]
    assigned, _ = fit_clusters(users, k=k, seed=seed, id_columns=id_columns, keep=sources)
    clustered = assigned.select(
        *id_columns, *[F.col(src).alias(dst) for dst, src in FEATURES], "cluster"
    )
    labelled = label_clusters(cluster_profile(clustered), labels)
    return attach_segments(clustered, labelled)
