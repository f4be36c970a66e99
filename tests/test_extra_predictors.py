"""Friends' ratings, past-only features, drift, latent factors, stars from text, and comparison of predictors."""

import datetime as dt
import random

import numpy as np
import pytest

from ratecast.operators import drift, factors, friends, history, review_text
from ratecast.sources.ratings import valid_reviews

RATINGS = "user_id string, business_id string, stars double"


def test_friends_ratings_count_each_listed_friend_once(spark):
    ratings = spark.createDataFrame([("a", "x", 5.0), ("b", "x", 2.0), ("c", "x", 3.0), ("c", "y", 1.0), ("B", "x", 4.0)], RATINGS)
    requests = spark.createDataFrame([("a", "y"), ("a", "x"), ("new", "x")], "user_id string, business_id string")
    users = spark.createDataFrame([("a", "b, c ,a,b,, nobody"), ("a", "b, c ,a,b,, nobody"), ("b", "None"), ("c", None), ("B", "")],
                                  "user_id string, friends string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in friends.friend_ratings(ratings, requests, users).collect()}
    assert got == {("train", "a", "x"): (2, 2.5), ("train", "b", "x"): (0, None), ("train", "c", "x"): (0, None),
                   ("train", "c", "y"): (0, None), ("train", "B", "x"): (0, None), ("holdout", "a", "y"): (1, 1.0),
                   ("holdout", "a", "x"): (2, 2.5), ("holdout", "new", "x"): (0, None)}


def test_features_know_only_strictly_earlier_reviews(spark):
    rng, start = random.Random(3), dt.datetime(2020, 1, 1)
    # Half-day steps over a few days, so that many reviews share a moment.
    reviews = [(f"r{k}", f"u{rng.randint(0, 6)}", f"b{int(5 * rng.random() ** 3)}", float(rng.randint(1, 5)),
                start + dt.timedelta(hours=12 * rng.randint(0, 15))) for k in range(150)]
    reviews.append(("undated", "u1", "b1", 5.0, None))
    df = spark.createDataFrame(reviews + reviews[:9], "review_id string, user_id string, business_id string, stars double, date timestamp")
    got = {r["review_id"]: r for r in history.point_in_time_features(valid_reviews(df)).collect()}
    assert len(got) == len(reviews)

    def mean(stars):
        return sum(stars) / len(stars) if stars else None

    for i, user, business, stars, date in reviews:
        past = [r for r in reviews if date and r[4] and r[4] < date]
        for name, own in (("user", [r[3] for r in past if r[1] == user]), ("business", [r[3] for r in past if r[2] == business])):
            want = mean(own) if own else mean([r[3] for r in past])
            assert got[i][f"{name}_reviews"] == len(own) and got[i][f"{name}_mean_stars"] == (None if want is None else pytest.approx(want))


def test_drift_equals_a_scan_over_all_values(spark):
    rng = np.random.default_rng(1)
    sides = {"train": rng.normal(0, 1, 900), "request": rng.normal(0.3, 1, 400)}
    table = {s: spark.createDataFrame([(float(x), float(round(x)), None if k % 4 else 7.0, None if s == "train" else 1.0, float("nan") if k % 2 else 0.0)
                                       for k, x in enumerate(v)], "a double, b double, c double, d double, e double") for s, v in sides.items()}
    got = {r["feature"]: r for r in drift.feature_drift(spark, table["train"], table["request"], list("abcde")).collect()}
    for name, change in (("a", lambda v: v), ("b", np.round)):
        t, r = (np.sort(change(v)) for v in sides.values())
        both = np.concatenate([t, r])
        gaps = np.abs(np.searchsorted(t, both, "right") / len(t) - np.searchsorted(r, both, "right") / len(r))
        assert got[name]["drift"] == pytest.approx(gaps.max(), abs=1e-12)
    assert (got["c"]["train_missing"], got["c"]["drift"]) == (0.75, 0.0)
    assert (got["d"]["train_missing"], got["d"]["request_missing"], got["d"]["drift"]) == (1.0, 0.0, None)
    assert got["e"]["train_missing"] == 0.5
    empty = drift.feature_drift(spark, table["train"].limit(0), table["request"].limit(0), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", None, None, None)]


def test_factors_find_planted_tastes(spark):
    rng = np.random.default_rng(5)
    taste, trait = rng.choice([-1, 1], 80), rng.choice([-1, 1], 40)
    pairs = [(u, b) for u in range(80) for b in range(40)]
    rng.shuffle(pairs)
    known, asked = pairs[:1600], pairs[1600:2000]
    ratings = spark.createDataFrame([(f"u{u}", f"b{b}", float(3 + taste[u] * trait[b])) for u, b in known], RATINGS)
    requests = spark.createDataFrame([(f"u{u}", f"b{b}") for u, b in asked] + [("u0", "new"), ("new", "b0")], "user_id string, business_id string")
    got = {(r["user_id"], r["business_id"]): r for r in factors.predict_factors(spark, ratings, requests, ridge=1.0).collect()}
    errors = [got[f"u{u}", f"b{b}"]["prediction"] - (3 + taste[u] * trait[b]) for u, b in asked]
    assert np.sqrt(np.mean(np.square(errors))) < 0.3
    assert got["new", "b0"]["route"] == "cold_user" and got["u0", "new"]["route"] == "cold_item"
    assert got["u0", "new"]["prediction"] == pytest.approx(np.mean([3 + taste[u] * trait[b] for u, b in known if u == 0]))


def test_text_stars_are_learned_from_other_texts(spark):
    rng = random.Random(2)
    # Made-up reviews of neutral words and one that tells the stars.
    telling = {1.0: "awful", 3.0: "fair", 5.0: "superb"}
    reviews = []
    for k in range(600):
        stars = rng.choice(list(telling))
        words = [rng.choice(["table", "street", "lunch", "window", "music"]) for _ in range(8)] + [telling[stars], f"n{k}"]
        reviews.append((f"r{k}", stars, " ".join(words)))
    odd = [("same1", 1.0, "One odd TEXT"), ("same2", 5.0, " one\n odd  text "), ("empty", 5.0, ""), ("blank", 1.0, " \t"), ("null", 3.0, None), ("bad", 9.0, "x")]
    df = spark.createDataFrame(reviews + odd + reviews[:5], "review_id string, stars double, text string")
    got = {r["review_id"]: r for r in review_text.text_stars(spark, df).collect()}
    assert len(got) == 605 and "bad" not in got
    assert np.sqrt(np.mean([r["gap"] ** 2 for r in got.values()])) < 0.6
    assert got["same1"]["predicted_stars"] == got["same2"]["predicted_stars"]
    assert got["empty"]["predicted_stars"] == got["blank"]["predicted_stars"] == got["null"]["predicted_stars"]
    assert review_text.text_stars(spark, df.limit(0)).count() == 0
