"""Hand-computed CF cases reaching all five routes, and the variants."""

import pytest

from ratecast.operators import cf, similarity

# A small rating matrix made up for the test.
MATRIX = [("u1", "A", 5), ("u1", "B", 4), ("u1", "C", 1), ("u1", "E", 3),
          ("u2", "A", 3), ("u2", "B", 3), ("u2", "C", 3), ("u2", "E", 3),
          ("u3", "A", 1), ("u3", "B", 2), ("u3", "C", 5), ("u3", "E", 3),
          ("u4", "B", 5), ("u4", "C", 2), ("u5", "C", 4), ("u6", "B", 4), ("u6", "D", 5), ("u7", "E", 2)]
REQUESTS = [("u4", "A"), ("u5", "A"), ("u6", "A"), ("u7", "A"), ("u4", "Z"), ("u9", "A")]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame([(u, b, float(s)) for u, b, s in MATRIX],
                                 "user_id string, business_id string, stars double")


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "user_id string, business_id string")


def _by_key(df):
    return {(r["user_id"], r["business_id"]): r for r in df.collect()}


def test_routes_and_values(ratings, requests):
    out = _by_key(cf.predict_item_cf(ratings, requests, min_corated=3))
    assert out[("u4", "A")]["route"] == "neighbors" and out[("u4", "A")]["prediction"] == pytest.approx(1.5)
    assert out[("u5", "A")]["prediction"] == pytest.approx(-4.0)
    assert out[("u6", "A")]["route"] == "low_support" and out[("u6", "A")]["prediction"] == pytest.approx(3.75)
    assert out[("u7", "A")]["route"] == "zero_weight" and out[("u7", "A")]["prediction"] == pytest.approx(2.5)
    assert out[("u4", "Z")]["route"] == "cold_item" and out[("u4", "Z")]["prediction"] == pytest.approx(3.5)
    assert out[("u9", "A")]["route"] == "cold_user" and out[("u9", "A")]["prediction"] == pytest.approx(58 / 18)
    assert out[("u9", "A")]["min_corated_seen"] == 0


def test_skip_low_support_drops_the_weak_neighbour(ratings, requests):
    out = _by_key(cf.predict_item_cf(ratings, requests, min_corated=3, on_low_support="skip"))
    assert out[("u6", "A")]["route"] == "neighbors"
    assert out[("u6", "A")]["prediction"] == pytest.approx(4.0)


def test_all_ratings_variant(ratings, requests):
    out = _by_key(cf.predict_item_cf(ratings, requests, similarity_kind="all_ratings"))
    assert out[("u4", "A")]["prediction"] == pytest.approx(1.123651, abs=1e-6)
    w = {(r["lo"], r["hi"]): r["weight"] for r in similarity.all_ratings_pearson(ratings).collect()}
    assert w[("A", "B")] == pytest.approx(0.805823, abs=1e-6)


def test_corated_weights(ratings):
    w = {(r["lo"], r["hi"]): r for r in similarity.corated_pearson(ratings).collect()}
    assert w[("A", "B")]["weight"] == pytest.approx(1.0)
    assert w[("A", "C")]["weight"] == pytest.approx(-1.0)
    assert w[("A", "E")]["weight"] == 0.0
    assert ("A", "D") not in w


def test_prefix_last_step_equals_corated(ratings):
    steps = similarity.prefix_pearson(ratings, chunk_users=2).collect()
    last = {}
    for r in steps:
        key = (r["lo"], r["hi"])
        if key not in last or r["step"] > last[key][0]:
            last[key] = (r["step"], r["weight"])
    corated = {(r["lo"], r["hi"]): (r["n_corated"], r["weight"]) for r in similarity.corated_pearson(ratings).collect()}
    assert set(last) == set(corated)
    for key, (step, weight) in last.items():
        assert step == corated[key][0]
        assert weight == pytest.approx(corated[key][1], abs=1e-9)


def test_prefix_chunking_does_not_change_steps(ratings):
    small = sorted((r["lo"], r["hi"], r["step"], round(r["weight"], 9))
                   for r in similarity.prefix_pearson(ratings, chunk_users=1).collect())
    whole = sorted((r["lo"], r["hi"], r["step"], round(r["weight"], 9))
                   for r in similarity.prefix_pearson(ratings, chunk_users=1000).collect())
    assert small == whole


def test_ties_keep_the_smallest_ids(spark):
    # Nine neighbours with equal weight 1; made up for the test.
    rows = []
    for k in range(12):
        rows += [(f"v{k}", "T", float(1 + k % 5))]
        rows += [(f"v{k}", f"N{j}", float(1 + k % 5)) for j in range(9)]
    rows += [("w", f"N{j}", 5.0) for j in range(9)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    req = spark.createDataFrame([("w", "T")], "user_id string, business_id string")
    cands = cf.scored_candidates(cf.neighbor_candidates(ratings, req), similarity.corated_pearson(ratings))
    kept = sorted(r["neighbor_id"] for r in cf.top_neighbors(cands, 7).collect())
    assert kept == [f"N{j}" for j in range(7)]


def test_one_row_per_request_under_repartitioning(ratings, requests):
    a = cf.predict_item_cf(ratings.repartition(3), requests.repartition(2), min_corated=3)
    b = cf.predict_item_cf(ratings.coalesce(1), requests, min_corated=3)
    assert a.count() == len(REQUESTS)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
