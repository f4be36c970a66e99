"""Refreshed ratings, similarities kept up to date, the yearly backtest and recommendations, each against a plain version."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecast.operators import backtest, cf, recommend, similarity, similarity_store
from ratecast.operators.importance import shuffled
from ratecast.sources import records
from ratecast.sources.ratings import refresh_ratings, valid_reviews

RATINGS = "user_id string, business_id string, stars double"
REVIEWS = "review_id string, user_id string, business_id string, stars double, date timestamp"


def made_up_ratings(seed, users=40, businesses=12, n=260):
    rng = random.Random(seed)
    return {(f"u{int(users * rng.random() ** 2)}", f"b{int(businesses * rng.random() ** 2)}"): float(rng.randint(1, 5)) for _ in range(n)}


def rows(pairs):
    return [(u, b, s) for (u, b), s in pairs.items()]


def made_up_reviews(seed, n=400):
    rng, out = random.Random(seed), []
    for k in range(n):
        day = dt.datetime(2015 + rng.randint(0, 3), rng.randint(1, 12), 3)
        out.append((f"r{k:04}", f"u{int(30 * rng.random() ** 2)}", f"b{int(9 * rng.random() ** 2)}", float(rng.randint(1, 5)), day))
    return out + out[:20]


def test_the_latest_review_wins_and_a_second_refresh_changes_nothing(spark):
    old, reviews = made_up_ratings(1), made_up_reviews(2)
    odd = [("x1", " u1 ", "b0\t", 5.0, dt.datetime(2030, 1, 1)), ("x2", "", "b0", 5.0, dt.datetime(2031, 1, 1)),
           ("x3", "u1", "b0", 6.0, dt.datetime(2031, 1, 1)), ("x4", "u1", "b0", float("nan"), dt.datetime(2031, 1, 1))]
    new = valid_reviews(spark.createDataFrame(reviews + odd, REVIEWS))
    want = {pair: (s, None, "rating") for pair, s in old.items()}
    for i, u, b, s, day in sorted(reviews + [("x1", "u1", "b0", 5.0, dt.datetime(2030, 1, 1))], key=lambda r: (r[4], r[0])):
        want[u, b] = (s, day, "review")
    once = refresh_ratings(spark.createDataFrame(rows(old), RATINGS), new)
    assert {(r[0], r[1]): tuple(r[2:]) for r in once.collect()} == want
    again = refresh_ratings(once, new.orderBy(F.rand(1)))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    # An old delivery does not bring back old stars.
    late = refresh_ratings(once, new.where("date < '2017-01-01'"))
    assert sorted(map(str, late.collect())) == sorted(map(str, once.collect()))


def test_updated_similarities_equal_a_full_rebuild(spark):
    stored, store = made_up_ratings(1), tempfile.mkdtemp(prefix="ratecast-store-")
    similarity_store.create(spark, store, spark.createDataFrame(rows(stored), RATINGS))
    for seed in (2, 3, 4):
        new = made_up_ratings(seed, n=60)
        stored |= new
        delivery = spark.createDataFrame(rows(new), RATINGS)
        assert similarity_store.deliver(spark, store, delivery)
        assert not similarity_store.deliver(spark, store, delivery.orderBy("stars"))
    got = {(r["lo"], r["hi"]): r for r in similarity_store.similarities(spark, store).collect()}
    want = {(r["lo"], r["hi"]): r for r in similarity.corated_pearson(spark.createDataFrame(rows(stored), RATINGS)).collect()}
    assert got.keys() == want.keys()
    for pair, r in want.items():
        assert got[pair]["n_corated"] == r["n_corated"] and got[pair]["weight"] == pytest.approx(r["weight"], abs=1e-12)


def test_a_delivery_writes_only_changed_pairs_until_they_are_merged(spark, monkeypatch):
    monkeypatch.setattr(similarity_store, "MERGE_AFTER", 1)
    stored, store = made_up_ratings(1), tempfile.mkdtemp(prefix="ratecast-store-")
    similarity_store.create(spark, store, spark.createDataFrame(rows(stored), RATINGS))
    sizes = []
    for k in range(3):
        new = {("u1", f"new{k}"): 4.0}
        stored |= new
        assert similarity_store.deliver(spark, store, spark.createDataFrame(rows(new), RATINGS))
        state = similarity_store._latest(spark, store)
        sizes.append((len(state["moments"]), spark.read.parquet(state["moments"][-1]).count()))
    every = similarity.pair_moments(spark.createDataFrame(rows(stored), RATINGS)).count()
    assert [n for n, _ in sizes] == [2, 1, 2] and sizes[0][1] < every / 2 and sizes[2][1] < every / 2
    assert similarity_store.similarities(spark, store).count() == every


def test_backtest_years_equal_predictions_from_scratch(spark):
    reviews = made_up_reviews(5)
    df = valid_reviews(spark.createDataFrame(reviews, REVIEWS))
    got = {r["year"]: r for r in backtest.yearly_backtest(spark, df).collect()}
    assert sorted(got) == [2016, 2017, 2018]
    year = 2018
    known = {}
    for i, u, b, s, day in sorted(set(reviews), key=lambda r: (r[4], r[0])):
        if day.year < year:
            known[u, b] = s
    now = [r for r in set(reviews) if r[4].year == year]
    requests = spark.createDataFrame(sorted({(u, b) for _, u, b, _, _ in now}), "user_id string, business_id string")
    predicted = {(r["user_id"], r["business_id"]): r for r in cf.predict_item_cf(spark.createDataFrame(rows(known), RATINGS), requests).collect()}
    errors = [(predicted[u, b]["prediction"] - s) ** 2 for _, u, b, s, _ in now]
    assert got[year]["known"] == len(known) and got[year]["reviews"] == len(now)
    assert got[year]["rmse"] == pytest.approx((sum(errors) / len(errors)) ** 0.5)
    assert got[year]["neighbors"] == sum(predicted[u, b]["route"] == "neighbors" for _, u, b, _, _ in now)
    earlier = backtest.yearly_backtest(spark, df.where("date < '2018-01-01'")).collect()
    assert [tuple(r) for r in earlier] == [tuple(got[y]) for y in (2016, 2017)]


def test_backtest_stores_reviews_and_pair_changes_once_for_all_years(spark, tmp_path, monkeypatch):
    reviews = made_up_reviews(6)
    monkeypatch.setattr(backtest, "fresh_dir", lambda spark, kind: f"file://{tmp_path}/{kind}")
    backtest.yearly_backtest(spark, valid_reviews(spark.createDataFrame(reviews, REVIEWS))).collect()
    stored = {name: spark.read.parquet(f"file://{tmp_path}/backtest/{name}/attempt-*") for name in os.listdir(tmp_path / "backtest")}
    assert sorted(stored) == ["pair-changes", "reviews"]
    assert stored["reviews"].count() == len(set(reviews))
    known = refresh_ratings(spark.createDataFrame([], RATINGS), valid_reviews(spark.createDataFrame(reviews, REVIEWS)).where("date < '2018-01-01'"))
    sums = similarity.add_moments(stored["pair-changes"].where("year < 2018"))
    assert sorted(sums.collect()) == sorted(similarity.pair_moments(known).select(sums.columns).collect())


def test_recommendations_equal_scoring_every_business(spark):
    ratings = made_up_ratings(7, users=25, businesses=40, n=400)
    df = spark.createDataFrame(rows(ratings), RATINGS)
    offered = {b for _, b in ratings if b[-1] not in "37"}
    open_ids = spark.createDataFrame([(b,) for b in sorted(offered) + ["unrated"]], "business_id string")
    pairs = similarity.corated_pearson(df)
    got = {}
    for r in recommend.recommend(df, open_ids, pairs, top=6, neighbors=3).collect():
        got.setdefault(r["user_id"], {})[r["rank"]] = (r["business_id"], r["prediction"])

    mean = sum(ratings.values()) / len(ratings)
    b = {r["business_id"]: r["b"] for r in recommend.offsets(df, mean)[0].collect()}
    a = {r["user_id"]: r["a"] for r in recommend.offsets(df, mean)[1].collect()}
    near = {}
    for r in recommend.nearest(pairs, 3).collect():
        near.setdefault(r["candidate"], []).append((r["business_id"], r["w"]))
    for user in a:
        scores = []
        for candidate in offered:
            if (user, candidate) not in ratings:
                own = [(w, ratings[user, j] - mean - a[user] - b[j]) for j, w in near.get(candidate, []) if (user, j) in ratings]
                scores.append((-(mean + a[user] + b[candidate] + sum(w * x for w, x in own) / (sum(w for w, _ in own) + 1)), candidate))
        best = sorted(scores)[:6]
        assert sorted(got.get(user, {})) == list(range(1, len(best) + 1))
        assert [got[user][k + 1][1] for k in range(len(best))] == pytest.approx([min(5.0, max(1.0, -s)) for s, _ in best])


def test_shuffling_keeps_every_value(spark):
    df = spark.range(200).select(F.concat(F.lit("u"), F.col("id")).alias("user_id"), F.lit("b").alias("business_id"),
                                 F.col("id").cast("double").alias("x"), (F.col("id") % 3).cast("double").alias("y"))
    got = {r["user_id"]: r["shuffled"] for r in shuffled(df, ["x", "y"]).collect()}
    assert len(got) == 200 and sorted(m["x"] for m in got.values()) == list(range(200))
    assert sorted(m["y"] for m in got.values()) == sorted(k % 3 for k in range(200))
    assert sum(m["x"] == int(u[1:]) for u, m in got.items()) < 10
    assert got == {r["user_id"]: r["shuffled"] for r in shuffled(df.repartition(7), ["x", "y"]).collect()}


def test_unreadable_lines_are_kept_aside(spark):
    folder = tempfile.mkdtemp(prefix="ratecast-records-")
    # Made-up exports: a repeated line, an empty map, missing fields, and lines that are cut off or hold a wrong type.
    lines = {
        "business": ['{"business_id":"b1","stars":4.5,"review_count":3}', '{"review_count":3,"stars":4.5,"business_id":"b1"}', '{"business_id":"b2","st'],
        "users": ['{"user_id":"u1","useful":1,"funny":2,"cool":3,"elite":"2015, 2016","friends":"a2, b"}', '{"user_id":"u2","useful":"many"}'],
        "checkins": ['{"business_id":"b1","time":{"Fri-18":2,"Sat-9":5}}', '{"business_id":"b2","time":{}}', '{"business_id":"b3"}', "no record"]}
    for name, text in lines.items():
        with open(os.path.join(folder, f"{name}.json"), "w") as file:
            file.write("\n".join(text) + "\n")
    tables, aside = records.import_records(spark, {n: os.path.join(folder, f"{n}.json") for n in lines}, folder + "/tables")
    assert sorted(map(tuple, aside.collect())) == [("business", lines["business"][2]), ("checkins", "no record"), ("users", lines["users"][1])]
    assert tables["business"].columns == records.RECORDS["business"].fieldNames() and tables["business"].count() == 2
    got = {(r["id"], r["feature"]): r["value"] for r in records.feature_values(tables).collect()}
    assert got["b1", "business_stars"] == 4.5 and got["b1", "business_is_open"] is None
    assert got["u1", "useful"] == 6 and got["u1", "elite"] == 2 and got["u1", "yelping_since"] is None
    assert got["b1", "checkin"] == 7 and got["b2", "checkin"] == 0 and got["b3", "checkin"] is None and len(got) == 3 + 7 + 3
