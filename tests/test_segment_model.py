"""A stored segmentation model applied to other users."""

from __future__ import annotations

import statistics

import pytest

from tillstack.operators.segment_model import apply_segment_model, learn_segment_model
from tillstack.sources.sinks import write_table
from tillstack.sources.tables import read_table


def test_users_go_to_the_nearest_stored_centre(spark, small_dir, tmp_path):
    learned = read_table(spark, small_dir, "user_rollup")
    write_table(learn_segment_model(learned), str(tmp_path), "model")
    model = read_table(spark, str(tmp_path), "model")
    rows = {r["cluster"]: r for r in model.collect()}
    complete = [r for r in learned.collect() if None not in (r["recency_days"], r["total_orders"], r["total_amount"])]
    scaling = [(statistics.fmean(map(float, xs)), statistics.stdev(map(float, xs)))
               for xs in zip(*[(r["recency_days"], r["total_orders"], r["total_amount"]) for r in complete])]
    others = [(1, "UK", 3, 9, 500), (2, None, 400, 1, 3), (3, "UK", None, 1, 3), (4, "UK", 1, 90, 90_000)]
    table = spark.createDataFrame(others, "customer_id bigint, country string, recency_days int, total_orders bigint, total_amount int")
    got = {r["customer_id"]: r for r in apply_segment_model(table, model).collect()}
    assert all(v is None for v in got[3][2:])
    for i, _, *features in others[:2] + others[3:]:
        z = [(x - mean) / deviation for x, (mean, deviation) in zip(features, scaling)]
        assert [got[i][f"z_{k}"] for k in "rfm"] == pytest.approx(z)
        apart = {c: sum((a - r[f"center_{k}"]) ** 2 for a, k in zip(z, "rfm")) for c, r in rows.items()}
        assert apart[got[i]["cluster"]] == min(apart.values())
        assert tuple(got[i][5:]) == tuple(rows[got[i]["cluster"]][name] for name in ("cluster", "center_r", "center_f", "center_m", "user_segment"))
    # Centres are the means of the learned users nearest to them, and labels follow their spend.
    back = apply_segment_model(learned, model).join(learned.select("customer_id", "country", "total_amount"), ["customer_id", "country"])
    spend = {}
    for r in back.where("cluster IS NOT NULL").groupBy("user_segment", "center_r", "center_m").agg({"z_r": "avg", "z_m": "avg", "total_amount": "avg"}).collect():
        spend[r["user_segment"]] = r["avg(total_amount)"]
        assert r["center_r"] == pytest.approx(r["avg(z_r)"], abs=0.05) and r["center_m"] == pytest.approx(r["avg(z_m)"], abs=0.05)
    assert sorted(spend, key=spend.get, reverse=True) == ["high_value", "potential", "regular", "churned"]


def test_models_of_few_or_no_users(spark):
    users = spark.createDataFrame([(1, "UK", 3, 9, None)], "customer_id bigint, country string, recency_days int, total_orders bigint, total_amount decimal(14,2)")
    assert all(v is None for v in apply_segment_model(users, learn_segment_model(users)).first()[2:])
    one = users.na.fill({"country": "UK"}).withColumn("total_amount", users["recency_days"].cast("decimal(14,2)"))
    assert tuple(apply_segment_model(one, learn_segment_model(one)).first()) == (1, "UK", 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, "high_value")
