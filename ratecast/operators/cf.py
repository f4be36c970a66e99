"""Item-based collaborative filtering as joins, aggregates and windows.

For a request (u, i) the first matching rule wins:

==============  =====================================================  ==========================
route           condition                                              prediction
==============  =====================================================  ==========================
cold_user       u has no rating                                        mean of all ratings
cold_item       i has no rating                                        mean(u)
low_support     some j rated by u (i included) shares fewer than       (mean(u) + mean(i)) / 2
                ``min_corated`` raters with i (none counts as 0)
zero_weight     the top k weights are all 0                            (mean(u) + mean(i)) / 2
neighbors       otherwise                                              Σ w·r_uj / Σ |w| over top k
==============  =====================================================  ==========================

The per-request loop of a textbook implementation becomes one plan: the
requests are joined to the user's history (the candidates), each candidate
looks up its pair in a canonical similarity table, and one shuffle by request
serves the support gate (a ``min``), the top k (a ``row_number``) and the
weighted mean (a grouped sum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.functions.columns import round12
from ratecast.operators import similarity
from ratecast.operators.stats import business_means, user_means

KEYS = ["user_id", "business_id"]
ROUTES = ["cold_user", "cold_item", "low_support", "zero_weight", "neighbors"]


def scalar(df: DataFrame, column: str):
    """The value of one column of a one-row aggregate (a single number)."""
    return df.select(column).first()[0]


def _known(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests with the user's and the business's rating counts and means."""
    um = user_means(ratings).select("user_id", F.col("n").alias("u_n"), F.col("mean").alias("u_mean"))
    bm = business_means(ratings).select("business_id", F.col("n").alias("b_n"), F.col("mean").alias("b_mean"))
    return requests.select(*KEYS).join(um, "user_id", "left").join(bm, "business_id", "left")


def cold_start_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests CF cannot serve from neighbours, with the reason."""
    k = _known(requests, ratings)
    reason = F.when(F.col("u_n").isNull(), F.lit("cold_user")).when(F.col("b_n").isNull(), F.lit("cold_item"))
    return k.select(*KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())


def servable_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose user and business both have ratings."""
    users = ratings.select("user_id").distinct()
    items = ratings.select("business_id").distinct()
    return requests.select(*KEYS).join(users, "user_id", "left_semi").join(items, "business_id", "left_semi")


def neighbor_candidates(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Each servable request expanded by the user's history."""
    history = ratings.select("user_id", F.col("business_id").alias("neighbor_id"),
                             F.col("stars").alias("neighbor_stars"))
    return servable_requests(ratings, requests).join(history, "user_id")


def _with_pair_key(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("lo", F.least("business_id", "neighbor_id")).withColumn(
        "hi", F.greatest("business_id", "neighbor_id"))


def scored_candidates(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Candidates with the pair's co-rater count (0 when absent) and weight."""
    cols = ["lo", "hi", "n_corated"] + (["weight"] if "weight" in pairs.columns else [])
    joined = _with_pair_key(candidates).join(pairs.select(*cols), ["lo", "hi"], "left")
    out = joined.withColumn("n_corated", F.coalesce("n_corated", F.lit(0).cast("bigint")))
    if "weight" in pairs.columns:
        out = out.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    return out.drop("lo", "hi")


def support_gate(scored: DataFrame, min_corated: int) -> DataFrame:
    """Per request: the smallest co-rater count over the history and the verdict."""
    return (scored.groupBy(*KEYS).agg(F.min("n_corated").alias("min_corated_seen"))
            .withColumn("ok", F.col("min_corated_seen") >= F.lit(min_corated)))


def top_neighbors(weighted: DataFrame, k: int = 7, tie_cols=("neighbor_id",)) -> DataFrame:
    """The k largest weights per request (equal to 12 places tie; then by id)."""
    order = [round12(F.col("weight")).desc()] + [F.col(c).asc() for c in tie_cols]
    w = Window.partitionBy(*KEYS).orderBy(*order)
    return weighted.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def weighted_rating(top: DataFrame, *keep: str) -> DataFrame:
    """Σ w·r / Σ |w| per request; null when every kept weight is 0.  ``keep`` are columns with one value per request."""
    agg = top.groupBy(*KEYS, *keep).agg(
        F.sum(F.col("weight") * F.col("neighbor_stars")).alias("num"),
        F.sum(F.abs(F.col("weight"))).alias("den"),
        F.sum(F.abs(round12(F.col("weight")))).alias("den12"))
    return agg.select(*KEYS, *keep, F.when(F.col("den12") != 0, F.col("num") / F.col("den")).alias("value"))


def _with_least_support(scored: DataFrame) -> DataFrame:
    """The candidates with the smallest co-rater count of their request, as in :func:`support_gate`."""
    return scored.withColumn("min_corated_seen", F.min("n_corated").over(Window.partitionBy(*KEYS)))


def fallback_rating(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Global mean, user mean, or the midpoint of user and business means."""
    g = scalar(ratings.agg(F.avg("stars").alias("g")), "g")
    k = _known(requests, ratings)
    value = (F.when(F.col("u_n").isNull(), F.lit(g))
             .when(F.col("b_n").isNull(), F.col("u_mean"))
             .otherwise((F.col("u_mean") + F.col("b_mean")) / 2))
    kind = (F.when(F.col("u_n").isNull(), F.lit("global"))
            .when(F.col("b_n").isNull(), F.lit("user")).otherwise(F.lit("midpoint")))
    return k.select(*KEYS, value.cast("double").alias("fallback"), kind.alias("kind"))


def _assemble(ratings: DataFrame, requests: DataFrame, value: DataFrame, min_corated: int, skip_mode: bool) -> DataFrame:
    """``value`` has the weighted ratings, and each request's smallest co-rater count unless weak neighbours are skipped."""
    g = scalar(ratings.agg(F.avg("stars").alias("g")), "g")
    if skip_mode:
        value = value.withColumn("min_corated_seen", F.lit(None).cast("bigint"))
    k = _known(requests, ratings).join(value.select(*KEYS, "value", "min_corated_seen", F.lit(True).alias("_has")), KEYS, "left")
    midpoint = (F.col("u_mean") + F.col("b_mean")) / 2
    if skip_mode:
        low = F.col("_has").isNull()
    else:
        low = F.col("min_corated_seen") < F.lit(min_corated)
    route = (F.when(F.col("u_n").isNull(), F.lit("cold_user"))
             .when(F.col("b_n").isNull(), F.lit("cold_item"))
             .when(low, F.lit("low_support"))
             .when(F.col("value").isNull(), F.lit("zero_weight"))
             .otherwise(F.lit("neighbors")))
    prediction = (F.when(route == "cold_user", F.lit(g))
                  .when(route == "cold_item", F.col("u_mean"))
                  .when(route == "neighbors", F.col("value"))
                  .otherwise(midpoint))
    seen = F.when(route.isin("cold_user", "cold_item"), F.lit(0).cast("bigint")).otherwise(F.col("min_corated_seen"))
    return k.select(*KEYS, prediction.cast("double").alias("prediction"), route.alias("route"),
                    seen.alias("min_corated_seen"))


def predict_item_cf(ratings: DataFrame, requests: DataFrame, similarity_kind: str = "corated",
                    k: int = 7, min_corated: int | None = None, on_low_support: str = "reject",
                    pairs: DataFrame | None = None, steps: DataFrame | None = None) -> DataFrame:
    """Item-CF prediction and route for every request.

    ``similarity_kind``: ``corated`` (Pearson on co-rater means, default
    support 10), ``all_ratings`` (centred on full business means, default
    support 1) or ``prefix`` (every running weight after each co-rater is a
    candidate, default support 10).  ``on_low_support``: ``reject`` (one weak
    neighbour sends the request to the midpoint) or ``skip`` (weak
    neighbours are left out).  ``pairs`` may pass a precomputed canonical
    similarity table of the same kind; for ``prefix``, ``steps`` may pass the
    running weights, which also tell how many co-raters a pair has.

    Output: (user_id, business_id, prediction, route, min_corated_seen).
    """
    if min_corated is None:
        min_corated = 1 if similarity_kind == "all_ratings" else 10
    candidates = neighbor_candidates(ratings, requests)
    if similarity_kind == "prefix":
        steps = prefix_top_steps(steps if steps is not None else similarity.prefix_pearson(ratings), k)
        best = steps.groupBy("lo", "hi").agg(F.max("n_corated").alias("n_corated"), F.collect_list(F.struct("weight", "step")).alias("best"))
        scored = (_with_pair_key(candidates).join(best, ["lo", "hi"], "left").drop("lo", "hi")
                  .withColumn("n_corated", F.coalesce("n_corated", F.lit(0).cast("bigint"))))
        # A neighbour without weights stays as one row without a weight, which counts for the gate only.
        weighted = _with_least_support(scored).select(
            *KEYS, "neighbor_id", "neighbor_stars", "min_corated_seen", F.inline_outer("best"))
        top = top_neighbors(weighted, k, tie_cols=("neighbor_id", "step"))
        return _assemble(ratings, requests, weighted_rating(top, "min_corated_seen"), min_corated, skip_mode=False)
    if pairs is not None:
        pass
    elif similarity_kind == "corated":
        pairs = similarity.corated_pearson(ratings)
    elif similarity_kind == "all_ratings":
        pairs = similarity.all_ratings_pearson(ratings)
    else:
        raise ValueError(f"unknown similarity {similarity_kind!r}")
    scored = scored_candidates(candidates, pairs)
    if on_low_support == "skip":
        kept = scored.where(F.col("n_corated") >= F.lit(min_corated))
        value = weighted_rating(top_neighbors(kept, k))
        out = _assemble(ratings, requests, value, min_corated, skip_mode=True)
        return out.drop("min_corated_seen")
    if on_low_support != "reject":
        raise ValueError(f"unknown low-support rule {on_low_support!r}")
    top = top_neighbors(_with_least_support(scored), k)
    return _assemble(ratings, requests, weighted_rating(top, "min_corated_seen"), min_corated, skip_mode=False)


def prefix_top_steps(steps: DataFrame, k: int = 7) -> DataFrame:
    """Per canonical pair, the k largest running weights (ties: smaller step).

    A request's top k over all steps of all its neighbours lies within the
    union of each neighbour's own top k, so pairs are cut to k steps before
    they meet the requests.
    """
    w = Window.partitionBy("lo", "hi").orderBy(round12(F.col("weight")).desc(), F.col("step").asc())
    return steps.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def route_counts(predictions: DataFrame, spark: SparkSession) -> DataFrame:
    """Requests per route, all five routes present (0 when unused)."""
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    counts = predictions.groupBy("route").agg(F.count(F.lit(1)).alias("requests"))
    return routes.join(counts, "route", "left").select(
        "route", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))
