"""Laws of the similarity, CF and report queries on the test tables."""

import pytest
from pyspark.sql import functions as F
from ratecast.plans import queries as q


def test_weights_symmetric_and_bounded(spark, sf001):
    w = q.pearson_corated(spark, sf001)
    rows = {(r["business_id"], r["neighbor_id"]): (r["n_corated"], r["weight"]) for r in w.collect()}
    for (a, b), (n, x) in rows.items():
        assert rows[(b, a)][0] == n and rows[(b, a)][1] == pytest.approx(x, abs=1e-12)
        assert -1.0 <= x <= 1.0


def test_prefix_last_step_equals_corated(spark, sf0001):
    p = q.pearson_prefix(spark, sf0001)
    last = p.groupBy("business_id", "neighbor_id").agg(F.max_by("weight", "step").alias("w"), F.max("step").alias("n"))
    c = q.pearson_corated(spark, sf0001)
    j = last.join(c, ["business_id", "neighbor_id"], "full").collect()
    for r in j:
        assert r["n"] == r["n_corated"]
        assert r["w"] == pytest.approx(r["weight"], abs=1e-9)


def test_strict_support_is_a_subset(spark, sf001):
    base = {(r["user_id"], r["business_id"]): r for r in q.item_cf_predict(spark, sf001).collect()}
    strict = q.item_cf_strict_support(spark, sf001).collect()
    for r in strict:
        b = base[(r["user_id"], r["business_id"])]
        if r["route"] == "neighbors":
            assert b["route"] == "neighbors" and b["prediction"] == pytest.approx(r["prediction"])
        if r["route"] in ("cold_user", "cold_item"):
            assert b["route"] == r["route"]


def test_encode_ids_dense_and_stable(spark, sf001):
    codes = q.encode_ids(spark, sf001)
    for kind in ("user", "business"):
        idx = sorted(r["idx"] for r in codes.where(F.col("kind") == kind).collect())
        assert idx == list(range(len(idx)))
    again = q.encode_ids(spark, sf001)
    assert sorted(map(tuple, codes.collect())) == sorted(map(tuple, again.collect()))


def test_approximations_within_bounds(spark, sf001):
    exact = {r["kind"]: r["train"] for r in q.distinct_id_counts(spark, sf001).collect()}
    for r in q.approx_distinct_ids(spark, sf001).collect():
        assert abs(r["estimate"] - exact[r["kind"]]) <= 0.05 * exact[r["kind"]]
    quant = {(r["kind"], r["q"]): r["value"] for r in q.approx_history_quantiles(spark, sf001).collect()}
    top = q.user_means(spark, sf001).agg(F.max("n")).first()[0]
    assert quant[("user", 1.0)] == top


def test_quarantine_and_valid_rows_are_all_rows(spark, sf001):
    from ratecast.plans.tables import Tables
    from ratecast.sources import ratings as rr

    t = Tables(spark, sf001)
    raw = t.ratings_raw()
    assert q.quarantine_training_ratings(spark, sf001).count() + rr.valid_rating_rows(raw).count() == raw.count()


def test_coverage_report_laws(spark, sf001):
    r = q.holdout_coverage_report(spark, sf001).first()
    assert r["cold_user_rows"] + r["cold_business_rows"] <= r["rows"]
    assert r["distinct_pairs"] <= r["rows"]
    j = q.join_coverage_report(spark, sf001).first()
    assert max(j["with_business"], j["with_user"], j["with_checkin"]) <= j["ratings"]
