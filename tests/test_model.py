"""Boosted trees learn a planted signal, split like brute force, and a stopped fit resumes."""

import itertools
import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from ratecast.operators import boosting, model


def _planted(spark, n=600):
    # Made-up feature table: stars depend on x1 and x2 plus hash noise.
    df = spark.range(n).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"),
        F.concat(F.lit("b"), (F.col("id") % 37).cast("string")).alias("business_id"),
        (F.col("id") % 5).cast("double").alias("x1"),
        ((F.col("id") * 7) % 11).cast("double").alias("x2"))
    noise = (F.abs(F.xxhash64("user_id")) % 100) / 100.0 - 0.5
    stars = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.round(1 + F.col("x1") * 0.8 + (F.col("x2") > 5).cast("double") + noise)))
    return df.withColumn("stars", stars)


def test_learns_planted_signal(spark):
    df = _planted(spark)
    s = model.TreeSettings(trees=20, depth=3, chunk_trees=10, step_size=0.3)
    m = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="planted")
    summary = model.training_summary(spark, m, df, s).first()
    assert summary["trees"] == 20
    assert summary["train_rmse"] < 0.7 * summary["baseline_rmse"]
    p = model.predict(m, df).collect()
    assert all(1.0 <= r["prediction"] <= 5.0 for r in p)


def test_stopped_fit_resumes_from_saved_chunks(spark, monkeypatch):
    df = _planted(spark, 300)
    s = model.TreeSettings(trees=6, depth=2, chunk_trees=3, trees_per_round=1, step_size=0.3, seed=7)
    whole = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="whole")
    real, calls = boosting.grow_round, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(boosting, "grow_round", stopping)
    with pytest.raises(RuntimeError):
        model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="resume")
    m = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="resume")
    # Three trees were saved, so three rounds are left.
    assert len(calls) == 5 + 3 and m.trees == 6
    assert sorted(map(tuple, model.predict(m, df).collect())) == sorted(map(tuple, model.predict(whole, df).collect()))
    again = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="resume")
    assert len(calls) == 8 and again.trees == 6


def test_models_fitted_together_equal_models_fitted_alone(spark):
    df = _planted(spark, 300)
    s = model.TreeSettings(trees=6, depth=3, chunk_trees=4, trees_per_round=2, step_size=0.3)
    sets = {"both": ["x1", "x2"], "first": ["x1"]}
    together = model.fit_together(spark, df, sets, settings=s, table_name="together", version="a")
    for name, features in sets.items():
        alone = model.fit_boosted_trees(spark, df.select("user_id", "business_id", "x1", "x2", "stars"), features, settings=s,
                                        name=name, version="b")
        assert together[name].features == alone.features and together[name].trees == alone.trees == 6


def test_first_split_is_the_best_of_all(spark):
    df = _planted(spark, 200)
    s = model.TreeSettings(trees=1, depth=1, trees_per_round=1, row_share=1.0, step_size=1.0, l2=0.0)
    m = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="stump")
    rows = [(r["x1"], r["x2"], r["stars"]) for r in df.collect()]

    def squares(part):
        mean = sum(r[2] for r in part) / len(part)
        return sum((r[2] - mean) ** 2 for r in part)

    cuts = [(f, r[f]) for f, r in itertools.product((0, 1), rows)]
    best = min(squares([r for r in rows if r[f] <= c]) + squares([r for r in rows if r[f] > c])
               for f, c in cuts if any(r[f] > c for r in rows))
    got = sum((p["raw"] - p["stars"]) ** 2 for p in m.raw(df).collect())
    assert got == pytest.approx(best, rel=1e-4)


def test_missing_values_count_as_the_lowest(spark):
    rows = [("u", "b", None, 1.0), ("u", "b", None, 1.0), ("u", "c", float("nan"), 1.0), ("u", "d", 0.5, 1.0), ("v", "b", 2.0, 5.0), ("v", "c", 2.0, 5.0)]
    df = spark.createDataFrame(rows, "user_id string, business_id string, x double, stars double")
    s = model.TreeSettings(trees=20, depth=2, trees_per_round=1, row_share=1.0, step_size=0.5)
    m = model.fit_boosted_trees(spark, df, ["x"], settings=s, name="missing")
    got = {r["stars"]: r["raw"] for r in m.raw(df).collect()}
    assert got[1.0] < 2 and got[5.0] > 4


def test_search_scores_each_setting_on_unseen_rows(spark):
    df = _planted(spark, 400)
    grid = [model.TreeSettings(trees=t, depth=3, trees_per_round=1, row_share=1.0, step_size=0.3) for t in (1, 15)]
    scores, best, chosen = model.tune(spark, df, ["x1", "x2"], grid, F.sqrt(F.col("sse") / F.col("n")), name="planted")
    assert best == 1 and scores[1] < scores[0] and chosen.trees == 15
    folds = model.cross_validate(spark, df, ["x1", "x2"], grid, name="planted").collect()
    assert len(folds) == 10 and sum(r["n"] for r in folds if r["setting"] == 0) == 400
    # The same by hand: a model of the other folds, scored on the fold left out.
    fold = model.fold_column(df)
    part = next(r for r in folds if r["setting"] == 1 and r["fold"] == 0)
    m = model.fit_boosted_trees(spark, fold.filter("_fold <> 0").drop("_fold"), ["x1", "x2"], settings=grid[1], name="by-hand")
    sse = m.raw(fold.filter("_fold = 0")).agg(F.sum((F.col("raw") - F.col("stars")) ** 2)).first()[0]
    assert part["sse"] == pytest.approx(sse, rel=0.05)


def test_l1_penalty_pulls_leaves_to_zero(spark):
    df = _planted(spark, 200)
    sizes = []
    for l1 in (0.0, 20.0, 1e6):
        s = model.TreeSettings(trees=1, depth=2, trees_per_round=1, row_share=1.0, l1=l1)
        m = model.fit_boosted_trees(spark, df, ["x1", "x2"], settings=s, name="l1")
        sizes.append(m.raw(df).agg(F.stddev_pop("raw")).first()[0])
    assert sizes[0] > sizes[1] > sizes[2] == 0


def test_fit_does_not_depend_on_partitioning(spark):
    df = _planted(spark, 400)
    s = model.TreeSettings(trees=4, depth=3, chunk_trees=2, step_size=0.3)
    got = []
    for parts in (3, 11):
        m = model.fit_boosted_trees(spark, df.repartition(parts, "x2"), ["x1", "x2"], settings=s, name="parts", version=f"in-{parts}")
        got.append(sorted(map(tuple, model.predict(m, df).collect())))
    assert got[0] == got[1]


def test_only_splits_reach_the_driver(spark, monkeypatch):
    sizes, collect = [], RDD.collect

    def measured(rdd):
        out = collect(rdd)
        sizes.append(len(pickle.dumps(out)))
        return out

    monkeypatch.setattr(RDD, "collect", measured)
    s = model.TreeSettings(trees=10, depth=3)
    model.fit_boosted_trees(spark, _planted(spark, 400), ["x1", "x2"], settings=s, name="small-results")
    assert sizes and max(sizes) < 12_000


def test_blocks_hold_many_batches():
    batch = pa.RecordBatch.from_pydict({"x": [0.5, None, 2.0], "_label": [1.0, 2.0, 5.0], "_draw": [1, 2, 3], "_fold": [0, 0, 1]})
    blocks = [b.to_pylist()[0] for b in boosting.to_blocks(iter([batch] * 4), ["x"], {"x": [1.0]})]
    assert len(blocks) == 1 and list(blocks[0]["bins"]) == [0, 0, 1] * 4 and list(blocks[0]["fold"]) == [0, 0, 1] * 4


def test_features_are_counted_together():
    # Made-up bins, nodes and residuals.
    draw = np.random.default_rng(1)
    sizes, n, nodes = [64, 2, 9, 57, 64, 6], 90_000, 3
    bins = np.stack([draw.integers(0, size, n) for size in sizes]).astype(np.uint8)
    rows = np.flatnonzero(draw.random(n) < 0.7)
    node, residual = draw.integers(0, nodes, len(rows)), draw.integers(-1 << 22, 1 << 22, len(rows)).astype(np.int32)
    columns = boosting.combined(bins)
    assert len(columns) == 3
    sums = boosting.bin_sums(columns, rows, node, nodes, residual)
    for f in range(len(sizes)):
        plain = np.zeros((nodes, boosting.BINS, 2), np.int64)
        np.add.at(plain, (node, bins[f, rows]), np.stack([np.ones_like(residual), residual], 1))
        assert (sums[:, f] == plain).all()


def test_trees_scored_together_equal_trees_scored_alone(monkeypatch):
    # Made-up trees and bins; some nodes are not split.
    draw = np.random.default_rng(2)
    bins = draw.integers(0, boosting.BINS, (4, 1003)).astype(np.uint8)
    trees = [boosting.Tree(draw.integers(0, 4, 7), draw.choice([5, 30, boosting.BINS], 7), draw.integers(-99, 99, 8)) for _ in range(23)]
    alone = sum(t.leaf[boosting.place(bins, t, 3)] for t in trees)
    model_ = model.BoostedTrees(list("abcd"), {f: [k + 0.5 for k in range(63)] for f in "abcd"}, 7, trees)
    # Rows are not placed tree by tree.
    monkeypatch.delattr(boosting, "place")
    assert (model_.values(bins.T.astype(float)) == (7 + alone) * boosting.UNIT).all()
