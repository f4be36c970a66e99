"""Blending and switching rules on a small tree model, and the per-key rating views."""

import pytest

from ratecast.operators import features, model
from ratecast.plans import queries as q
from ratecast.plans.tables import Tables


SMALL = model.TreeSettings(trees=4, depth=2, chunk_trees=2, step_size=0.3)


@pytest.fixture(scope="module", autouse=True)
def small_trees():
    """The analyses with 4 trees in place of 600; their rules do not depend on the number."""
    fitted = q._fitted
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(q, "_fitted", lambda spark, t, feature_set="final": fitted(spark, t, feature_set, SMALL))
        yield


def _by_pair(df):
    rows = df.collect()
    out = {(r["user_id"], r["business_id"]): r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def blend(spark, sf0001):
    return _by_pair(q.blend_predictions(spark, sf0001))


@pytest.fixture(scope="module")
def item_cf(spark, sf0001):
    return _by_pair(q.item_cf_predict(spark, sf0001))


@pytest.fixture(scope="module")
def review_counts(spark, sf0001):
    return {r["business_id"]: r["review_count"] for r in Tables(spark, sf0001).business().collect()}


def test_blend_weighs_cf_by_a_tenth(spark, sf0001, blend, item_cf):
    trees = _by_pair(q.predict_rating_model(spark, sf0001))
    assert set(blend) == set(item_cf) == set(trees)
    for pair, r in blend.items():
        assert r["cf"] == pytest.approx(item_cf[pair]["prediction"])
        assert r["trees"] == pytest.approx(trees[pair]["prediction"])
        assert r["prediction"] == pytest.approx(0.1 * r["cf"] + 0.9 * r["trees"])


def test_aligned_rows_keep_each_pair_s_own_values(spark, sf0001, blend, item_cf, review_counts):
    rows = _by_pair(q.align_predictions(spark, sf0001))
    truth = _by_pair(q.read_holdout_truth(spark, sf0001))
    assert set(rows) == set(blend)
    for pair, r in rows.items():
        assert r["truth"] == (truth[pair]["stars"] if pair in truth else None)
        assert r["hybrid"] == pytest.approx(blend[pair]["prediction"])
        assert r["route"] == item_cf[pair]["route"] and r["n"] >= 1
        assert r["business_review_count"] == review_counts.get(pair[1])


def test_switch_takes_the_first_rule_that_fits(spark, sf0001, blend, item_cf, review_counts):
    rows = _by_pair(q.switch_hybrid(spark, sf0001))
    assert set(rows) == set(blend)
    for pair, r in rows.items():
        if (review_counts.get(pair[1]) or 0) >= 100:
            want = "blend", blend[pair]["prediction"]
        elif item_cf[pair]["route"] == "neighbors":
            want = "cf", blend[pair]["cf"]
        else:
            want = "trees", blend[pair]["trees"]
        assert r["source"] == want[0] and r["prediction"] == pytest.approx(want[1])


def test_snapping_changes_the_band_only(spark, sf0001, blend):
    rows = _by_pair(q.snap_band_predictions(spark, sf0001))
    assert set(rows) == set(blend)
    for pair, r in rows.items():
        assert r["snapped"] == (2.5 <= blend[pair]["prediction"] <= 2.75)
        if not r["snapped"]:
            assert r["prediction"] == pytest.approx(blend[pair]["prediction"])


def test_weight_search_marks_the_lowest_error(spark, sf0001):
    rows = sorted(q.blend_weight_search(spark, sf0001).collect(), key=lambda r: r["cf_weight"])
    assert [r["cf_weight"] for r in rows] == [round(k / 10, 1) for k in range(11)]
    assert [r["cf_weight"] for r in rows if r["best"]] == [min(rows, key=lambda r: (r["rmse"], r["cf_weight"]))["cf_weight"]]


def test_feature_trials_report_every_set(spark, sf0001):
    rows = {r["feature_set"]: r for r in q.feature_trials(spark, sf0001, SMALL).collect()}
    assert {s: r["n_features"] for s, r in rows.items()} == {s: len(f) for s, f in features.FEATURE_SETS.items()}
    assert len(rows) == 9 and all(0 < r["rmse"] < 4 for r in rows.values())


def test_searches_choose_the_best_setting(spark, sf0001):
    rows = q.model_tuning(spark, sf0001, grid=((4, 2, 0.0), (2, 2, 0.0), (2, 1, 1000.0))).collect()
    assert sorted((r["trees"], r["depth"], r["min_gain"]) for r in rows) == [(2, 1, 1000.0), (2, 2, 0.0), (4, 2, 0.0)]
    assert [r["cv_rmse"] for r in rows if r["chosen"]] == [min(r["cv_rmse"] for r in rows)]
    rows = q.l1_penalty_search(spark, sf0001, trees=2).collect()
    assert [r["alpha"] for r in rows] == [0.01, 0.1, 1.0, 10.0]
    assert [r["cv_r2"] for r in rows if r["best"]] == [max(r["cv_r2"] for r in rows)] and all(r["cv_r2"] <= 1 for r in rows)


def test_views_hold_every_rating_once(spark, sf0001):
    ratings = {(r["user_id"], r["business_id"]): r["stars"] for r in Tables(spark, sf0001).ratings().collect()}
    by_business = q.business_profiles(spark, sf0001).collect()
    assert {(u, r["business_id"]): s for r in by_business for u, s in r["raters"].items()} == ratings
    by_user = q.user_histories(spark, sf0001).collect()
    assert {(r["user_id"], e["business_id"]): e["stars"] for r in by_user for e in r["history"]} == ratings
    for r in by_user:
        ids = [e["business_id"].encode() for e in r["history"]]
        assert ids == sorted(ids)
