"""A segmentation that is learned once, stored, and then applied to users without learning again.

The model is a table with one row per cluster: its number, centre and segment label, and the
scaling of the features, which is the same in every row.  It has everything that assigning a user
needs, so it can be stored and used by later runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstack.operators.segmentation import FEATURES, ID_COLUMNS, Z_COLUMNS, fit_clusters, label_clusters, nearest_centre
from tillstack.schema import SEGMENT_LABELS

CENTRES = ("center_r", "center_f", "center_m")
MEANS = ("mean_r", "mean_f", "mean_m")
DEVIATIONS = ("deviation_r", "deviation_f", "deviation_m")
SOURCES = tuple(source for _, source in FEATURES)


def learn_segment_model(users: DataFrame, k: int = 4, seed: int = 42, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Fit the clusters of ``users`` and name them; at most ``k`` rows.

    Users with a missing feature take no part.  Without any others the model has no rows.
    """
    assigned, _ = fit_clusters(users, k=k, seed=seed, keep=SOURCES)
    clusters = assigned.where("cluster IS NOT NULL").groupBy("cluster").agg(
        *[F.avg(z).alias(centre) for z, centre in zip(Z_COLUMNS, CENTRES)], F.avg("total_amount").cast("double").alias("avg_M"))
    named = label_clusters(clusters, labels).select("cluster", "user_segment")
    scaling = users.dropna(subset=SOURCES).agg(F.struct(
        *[F.avg(F.col(s).cast("double")).alias(mean) for s, mean in zip(SOURCES, MEANS)],
        *[F.stddev_samp(F.col(s).cast("double")).alias(deviation) for s, deviation in zip(SOURCES, DEVIATIONS)])).scalar()
    return clusters.join(F.broadcast(named), "cluster").select(
        "cluster", *CENTRES, "user_segment", *[scaling[name].alias(name) for name in (*MEANS, *DEVIATIONS)])


def apply_segment_model(users: DataFrame, model: DataFrame) -> DataFrame:
    """Each user's scaled features, nearest cluster with its centre, and segment; NULLs if a feature is missing.

    The model's rows, one per cluster, become constants of the plan, so the users are neither
    shuffled nor read twice, and never change the model.
    """
    rows = model.orderBy("cluster").collect()
    complete = F.lit(bool(rows))
    for source in SOURCES:
        complete = complete & F.col(source).isNotNull()
    z = {}
    for source, name, mean, deviation in zip(SOURCES, Z_COLUMNS, MEANS, DEVIATIONS):
        # A feature that was the same for all users tells nothing.
        spread = rows[0][deviation] if rows else None
        scaled = (F.col(source).cast("double") - F.lit(rows[0][mean])) / F.lit(spread) if spread else F.lit(0.0)
        z[name] = F.when(complete, scaled)
    scaled = users.select(*ID_COLUMNS, *[column.alias(name) for name, column in z.items()])
    kinds = {"cluster": "int", **dict.fromkeys(CENTRES, "double"), "user_segment": "string"}
    clusters = F.array(*[F.struct(*[F.lit(r[name]).cast(kind).alias(name) for name, kind in kinds.items()]) for r in rows])
    if not rows:
        return scaled.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])
    nearest = F.get(clusters, nearest_centre([[r[c] for c in CENTRES] for r in rows]))
    return scaled.withColumn("_nearest", nearest).select(*ID_COLUMNS, *Z_COLUMNS, *[f"_nearest.{name}" for name in kinds])
