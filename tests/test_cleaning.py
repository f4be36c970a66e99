"""Cleaning rules of the rating exports on rows made up for the test."""

from ratecast.sources import ratings as rr

RAW = [
    ("u1", "b1", "4.0"), ("u1", "b1", "4.0"), ("user_id", "business_id", "stars"),
    ("u2 ", "b1", " 4"), ("u3", "b2", "4.5"), ("u4", "b2", "NaN"), ("u5", "b2", "n/a"),
    ("u6", "b2", "0.0"), ("u7", "b2", "6.0"), ("u8", "b2", "4,0"), ("u9", "b2", "five"),
    ("u10", "b2", "-1"), ("u11", "b2", ""), ("u12", "b2", None), ("u13", None, None),
    ("  ", "b3", "3.0"), ("user_id", "business_id", "stars"), ("u14", "b3", "1"),
]


def _raw(spark):
    return spark.createDataFrame(RAW, "user_id string, business_id string, stars string")


def test_valid_ratings(spark):
    got = {(r["user_id"], r["business_id"]): r["stars"] for r in rr.clean_ratings(_raw(spark)).collect()}
    assert got == {("u1", "b1"): 4.0, ("u2", "b1"): 4.0, ("u3", "b2"): 4.5, ("u14", "b3"): 1.0}


def test_quarantine_reasons_and_law(spark):
    q = rr.quarantine_ratings(_raw(spark)).collect()
    reasons = sorted((r["user_id"], r["reason"]) for r in q)
    assert reasons.count(("user_id", "header")) == 2
    by_user = dict(reasons)
    assert by_user["u4"] == "bad_stars" and by_user["u8"] == "bad_stars" and by_user["u9"] == "bad_stars"
    assert by_user["u6"] == "out_of_range" and by_user["u7"] == "out_of_range" and by_user["u10"] == "out_of_range"
    assert by_user["u11"] == "bad_stars" and by_user["u12"] == "bad_stars" and by_user["u13"] == "missing_id"
    assert by_user["  "] == "missing_id"
    assert len(q) + rr.valid_rating_rows(_raw(spark)).count() == len(RAW)


def test_repeating_rows_changes_nothing(spark):
    raw = _raw(spark)
    once = sorted(map(tuple, rr.clean_ratings(raw).collect()))
    twice = sorted(map(tuple, rr.clean_ratings(raw.unionByName(raw)).collect()))
    assert once == twice


def test_duplicates_report(spark):
    d = {(r["user_id"], r["business_id"]): (r["copies"], r["distinct_stars"])
         for r in rr.duplicate_ratings(_raw(spark)).collect()}
    assert d == {("u1", "b1"): (2, 1)}


def test_truncated_parse_keeps_whole_stars(spark):
    got = {(r["user_id"], r["business_id"]): r["stars"] for r in rr.clean_ratings(_raw(spark), truncate=True).collect()}
    assert got[("u3", "b2")] == 4.0 and got[("u1", "b1")] == 4.0
