"""A stricter support threshold only moves requests to the low-support route."""

from ratecast.plans import queries as q


def test_prefix_strict_laws(spark, sf0001):
    rows = lambda df: {(r["user_id"], r["business_id"]): (r["route"], r["prediction"]) for r in df.collect()}
    strict, loose, support = (rows(f(spark, sf0001)) for f in (
        q.item_cf_prefix_strict, q.item_cf_prefix, q.item_cf_strict_support))
    fallback = {"cold_user", "cold_item", "low_support"}
    assert strict.keys() == loose.keys()
    for key, (route, prediction) in strict.items():
        assert (route in fallback) == (support[key][0] in fallback)
        if route != "low_support":
            assert loose[key][0] == route and abs(loose[key][1] - prediction) < 1e-9
