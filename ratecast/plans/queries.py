"""Named analyses over a data folder.

Each function takes ``(spark, data_dir)``, reads the folder's tables with
declared schemas (see :class:`ratecast.plans.tables.Tables`) and returns a
DataFrame.  Nothing is collected except scalars (means, bounds) and fitted
models; tables that later steps or users reuse (the id dictionary, the
quarantine, feature tables, models) are written under the session's work
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp, snap_band
from ratecast.operators import (
    backtest, cf, drift, factors, features, friends, history, importance, model, recommend, review_text, similarity, stats)
from ratecast.plans.tables import Tables
from ratecast.session import fresh_dir
from ratecast.sources import ratings as rr

KEYS = ["user_id", "business_id"]
FLAG_KEYS = ["BikeRacks", "AcceptsCards", "KidFriendly", "PatioSeating", "TakeoutOffered", "TvOnSite",
             "PetsWelcome", "AppointmentOnly", "ServesAlcohol"]
FINAL_TREES = model.TreeSettings()
#: For searches over models of few trees: each tree sees all rows and takes a longer step.
SHORT_FIT = {"step_size": 0.2, "trees_per_round": 1, "row_share": 1.0}
CF_WEIGHT = 0.1

_models: dict = {}


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---------------------------------------------------------------- readers

def read_training_ratings(spark, data_dir):
    """Typed training ratings: one per trimmed pair, stars parsed in full."""
    return _t(spark, data_dir).ratings()


def quarantine_training_ratings(spark, data_dir):
    """Every unusable training row with its reason, written to a quarantine table."""
    q = rr.quarantine_ratings(_t(spark, data_dir).ratings_raw())
    return model.persist_table(spark, q, "quarantine-ratings")


def duplicate_ratings_report(spark, data_dir):
    return rr.duplicate_ratings(_t(spark, data_dir).ratings_raw())


def read_holdout_pairs(spark, data_dir):
    return _t(spark, data_dir).requests()


def read_holdout_truth(spark, data_dir):
    return rr.holdout_truth(_t(spark, data_dir).holdout_raw())


def business_features(spark, data_dir):
    return features.business_features(_t(spark, data_dir).business())


def user_features(spark, data_dir):
    return features.user_features(_t(spark, data_dir).users())


def checkin_totals(spark, data_dir):
    return features.checkin_totals(_t(spark, data_dir).checkins())


# ------------------------------------------------------------ statistics

def global_mean(spark, data_dir):
    return stats.global_mean(_t(spark, data_dir).ratings())


def user_means(spark, data_dir):
    return stats.user_means(_t(spark, data_dir).ratings())


def business_means(spark, data_dir):
    return stats.business_means(_t(spark, data_dir).ratings())


def distinct_id_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return stats.distinct_id_counts(t.ratings(), t.requests())


def id_universe(spark, data_dir):
    t = _t(spark, data_dir)
    return stats.id_universe(t.ratings(), t.requests())


def encode_ids(spark, data_dir):
    """Dense per-kind codes, saved as a dictionary table for decoding."""
    t = _t(spark, data_dir)
    ids = stats.id_universe(t.ratings(), t.requests()).select("kind", "id")
    return model.persist_table(spark, stats.encode_ids(ids), "id-dictionary")


def approx_distinct_ids(spark, data_dir):
    return stats.approx_distinct_ids(_t(spark, data_dir).ratings())


def approx_history_quantiles(spark, data_dir):
    return stats.approx_history_quantiles(_t(spark, data_dir).ratings())


# ----------------------------------------------------------------- views

def business_profiles(spark, data_dir):
    """Per business, the map of its raters to their stars."""
    r = _t(spark, data_dir).ratings()
    return r.groupBy("business_id").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "stars"))).alias("raters"))


def user_histories(spark, data_dir):
    """Per user, (business_id, stars) entries in business-id byte order."""
    r = _t(spark, data_dir).ratings()
    return r.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("business_id", "stars"))).alias("history"))


def preview_ratings(spark, data_dir, n: int = 5):
    """The first n ratings in user then business order (a top-n, not a sort)."""
    return _t(spark, data_dir).ratings().orderBy("user_id", "business_id").limit(n)


def _active_ids(t: Tables, col: str) -> DataFrame:
    return t.ratings().select(col).unionByName(t.requests().select(col)).distinct()


def active_business(spark, data_dir):
    t = _t(spark, data_dir)
    return t.business().join(_active_ids(t, "business_id"), "business_id", "left_semi")


def active_users(spark, data_dir):
    t = _t(spark, data_dir)
    cols = ["user_id", "review_count", "average_stars", "yelping_since", "elite", "friends"]
    users = features.distinct_users(t.users()).select(*cols)
    return users.join(_active_ids(t, "user_id"), "user_id", "left_semi")


# ------------------------------------------------------------ similarity

def co_raters(spark, data_dir):
    return similarity.mirror(similarity.co_raters(_t(spark, data_dir).ratings()))


def center_ratings(spark, data_dir):
    return similarity.center_ratings(_t(spark, data_dir).ratings())


def pearson_corated(spark, data_dir):
    return similarity.mirror(similarity.corated_pearson(_t(spark, data_dir).ratings()))


def pearson_all_ratings(spark, data_dir):
    return similarity.mirror(similarity.all_ratings_pearson(_t(spark, data_dir).ratings()))


def pearson_prefix(spark, data_dir):
    return similarity.mirror(_t(spark, data_dir).running_weights().drop("n_corated"))


# -------------------------------------------------------------- item CF

def cold_start_pairs(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.cold_start_pairs(t.ratings(), t.requests())


def neighbor_candidates(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.neighbor_candidates(t.ratings(), t.requests())


def _scored(t: Tables):
    r = t.ratings()
    candidates = cf.neighbor_candidates(r, t.requests())
    return cf.scored_candidates(candidates, t.similarity())


def support_gate(spark, data_dir, min_corated: int = 10):
    return cf.support_gate(_scored(_t(spark, data_dir)), min_corated)


def top_neighbors(spark, data_dir, min_corated: int = 10, k: int = 7):
    scored = _scored(_t(spark, data_dir))
    gate = cf.support_gate(scored, min_corated).where("ok").select(*KEYS)
    top = cf.top_neighbors(scored, k).join(gate, KEYS, "left_semi")
    return top.select(*KEYS, "rank", "neighbor_id", "weight", "neighbor_stars")


def weighted_rating(spark, data_dir, min_corated: int = 10, k: int = 7):
    scored = _scored(_t(spark, data_dir))
    gate = cf.support_gate(scored, min_corated).where("ok").select(*KEYS)
    return cf.weighted_rating(cf.top_neighbors(scored, k)).join(gate, KEYS, "left_semi")


def fallback_rating(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.fallback_rating(t.ratings(), t.requests())


def item_cf_predict(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity())


def item_cf_all_ratings(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity("all_ratings"), similarity_kind="all_ratings")


def item_cf_prefix(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), similarity_kind="prefix", steps=t.running_weights()).drop("min_corated_seen")


def item_cf_prefix_strict(spark, data_dir):
    """Running weights after each co-rater, for requests whose neighbours all share 85 raters with the business."""
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), similarity_kind="prefix", min_corated=85,
                              steps=t.running_weights()).drop("min_corated_seen")


def item_cf_strict_support(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity(), min_corated=85)


def item_cf_skip_low_support(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity(), on_low_support="skip")


def item_cf_route_counts(spark, data_dir):
    return cf.route_counts(item_cf_predict(spark, data_dir), spark)


def replace_nonpositive_cf(spark, data_dir):
    t = _t(spark, data_dir)
    r = t.ratings()
    p = cf.predict_item_cf(r, t.requests(), pairs=t.similarity())
    bm = stats.business_means(r).select("business_id", F.col("mean").alias("_b"))
    j = p.join(bm, "business_id", "left")
    replaced = F.col("prediction") <= 0
    return j.select(*KEYS, F.when(replaced, F.col("_b")).otherwise(F.col("prediction")).alias("prediction"),
                    replaced.alias("replaced"))


# -------------------------------------------------------------- features

def _train_table(t: Tables, feature_set: str = "final") -> DataFrame:
    return features.feature_table(t.ratings(), t.business(), t.users(), t.checkins(), feature_set)


def _holdout_table(t: Tables, feature_set: str = "final", train_means: bool = False) -> DataFrame:
    means_from = None
    if train_means:
        means_from = features.select_feature_set(
            features.wide_features(t.ratings(), t.business(), t.users(), t.checkins()), feature_set)
    return features.feature_table(t.requests(), t.business(), t.users(), t.checkins(), feature_set, means_from)


def feature_table_train(spark, data_dir):
    """The final training matrix, persisted for training and tuning."""
    return model.persist_table(spark, _train_table(_t(spark, data_dir)), "train-final", _t(spark, data_dir).version())


def feature_table_holdout(spark, data_dir):
    return _holdout_table(_t(spark, data_dir))


def feature_table_holdout_train_means(spark, data_dir):
    return _holdout_table(_t(spark, data_dir), train_means=True)


def flatten_attributes(spark, data_dir):
    return features.flatten_attributes(_t(spark, data_dir).business(), FLAG_KEYS)


def rating_stat_features(spark, data_dir):
    t = _t(spark, data_dir)
    return features.rating_stat_features(t.ratings(), t.requests())


def leave_one_out_user_mean(spark, data_dir):
    t = _t(spark, data_dir)
    return features.leave_one_out_mean(t.ratings(), t.users(), t.business())


def scale_low_label_features(spark, data_dir):
    return features.scale_low_labels(_train_table(_t(spark, data_dir)))


def review_length_feature(spark, data_dir):
    t = _t(spark, data_dir)
    return features.review_length(t.ratings(), t.reviews())


# ----------------------------------------------------------------- model

def _fitted(spark, t: Tables, feature_set: str = "final", settings: model.TreeSettings = FINAL_TREES):
    version = t.version()
    key = (id(spark), version, feature_set, settings)
    if key not in _models:
        names = [n for n, _ in features.FEATURE_SETS[feature_set]]
        _models[key] = model.fit_boosted_trees(spark, _train_table(t, feature_set), names,
                                               settings=settings, name=f"trees-{feature_set}", version=version)
    return _models[key]


def _tree_predictions(spark, t: Tables, feature_set: str = "final") -> DataFrame:
    return model.predict(_fitted(spark, t, feature_set), _holdout_table(t, feature_set))


def fit_rating_model(spark, data_dir):
    """Fit (or resume, or load) and save the 600-tree model; one summary row."""
    t = _t(spark, data_dir)
    m = _fitted(spark, t)
    train = model.persist_table(spark, _train_table(t), "train-final", t.version())
    return model.training_summary(spark, m, train, FINAL_TREES)


def predict_rating_model(spark, data_dir):
    t = _t(spark, data_dir)
    fitted = _fitted(spark, t)
    return model.predict(model.BoostedTrees.load(spark, fitted.path), _holdout_table(t))


def blend_predictions(spark, data_dir, cf_weight: float = CF_WEIGHT):
    t = _t(spark, data_dir)
    c = cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity()).select(*KEYS, F.col("prediction").alias("cf"))
    trees = _tree_predictions(spark, t).select(*KEYS, F.col("prediction").alias("trees"))
    j = c.join(trees, KEYS)
    return j.select(*KEYS, "cf", "trees",
                    (F.lit(cf_weight) * F.col("cf") + F.lit(1 - cf_weight) * F.col("trees")).alias("prediction"))


def align_predictions(spark, data_dir):
    t = _t(spark, data_dir)
    truth = rr.holdout_truth(t.holdout_raw()).select(*KEYS, F.col("stars").alias("truth"), F.col("n").alias("_nv"))
    counts = rr.request_rows(t.pairs_raw()).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    c = cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity()).select(*KEYS, F.col("prediction").alias("cf"), "route")
    trees = _tree_predictions(spark, t).select(*KEYS, F.col("prediction").alias("trees"))
    rc = t.business().select("business_id", F.col("review_count").alias("business_review_count"))
    j = (c.join(trees, KEYS).join(counts, KEYS, "left").join(truth, KEYS, "left")
         .join(rc, "business_id", "left"))
    return j.select(*KEYS, "truth", "n", "cf", "route", "trees",
                    (F.lit(CF_WEIGHT) * F.col("cf") + F.lit(1 - CF_WEIGHT) * F.col("trees")).alias("hybrid"),
                    "business_review_count")


def snap_band_predictions(spark, data_dir):
    b = blend_predictions(spark, data_dir)
    h = F.col("prediction")
    return b.select(*KEYS, snap_band(h).alias("prediction"), h.between(2.5, 2.75).alias("snapped"))


def _hybrid(spark, data_dir) -> DataFrame:
    return blend_predictions(spark, data_dir).select(*KEYS, "prediction")


def blend_weight_search(spark, data_dir):
    """Hold-out RMSE of w·cf + (1-w)·trees for w = 0, 0.1, ..., 1 in one pass."""
    t = _t(spark, data_dir)
    b = blend_predictions(spark, data_dir).select(*KEYS, "cf", "trees")
    rows = t.truth_rows().select(*KEYS, F.col("stars").alias("truth")).join(b, KEYS)
    weights = [round(k / 10, 1) for k in range(11)]
    agg = rows.agg(*[F.sqrt(F.avg((F.lit(w) * F.col("cf") + F.lit(1 - w) * F.col("trees") - F.col("truth")) ** 2))
                     .alias(f"w{k}") for k, w in enumerate(weights)])
    long = agg.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("cf_weight"), F.col(f"w{k}").alias("rmse")) for k, w in enumerate(weights)]))
        .alias("r")).select("r.cf_weight", "r.rmse")
    best = long.orderBy(F.col("rmse").asc(), F.col("cf_weight").asc()).limit(1).select(
        F.col("cf_weight").alias("_bw"))
    return long.join(best, F.col("cf_weight") == F.col("_bw"), "left").select(
        "cf_weight", "rmse", F.col("_bw").isNotNull().alias("best"))


def switch_hybrid(spark, data_dir, min_reviews: int = 100):
    t = _t(spark, data_dir)
    c = cf.predict_item_cf(t.ratings(), t.requests(), pairs=t.similarity()).select(*KEYS, F.col("prediction").alias("cf"), "route")
    trees = _tree_predictions(spark, t).select(*KEYS, F.col("prediction").alias("trees"))
    rc = t.business().select("business_id", F.col("review_count").alias("rc"))
    j = c.join(trees, KEYS).join(rc, "business_id", "left")
    source = (F.when(F.coalesce(F.col("rc") >= min_reviews, F.lit(False)), F.lit("blend"))
              .when(F.col("route") == "neighbors", F.lit("cf")).otherwise(F.lit("trees")))
    value = (F.when(source == "blend", F.lit(CF_WEIGHT) * F.col("cf") + F.lit(1 - CF_WEIGHT) * F.col("trees"))
             .when(source == "cf", F.col("cf")).otherwise(F.col("trees")))
    return j.select(*KEYS, value.alias("prediction"), source.alias("source"))


def tree_model_predict(spark, data_dir):
    return _tree_predictions(spark, _t(spark, data_dir)).select(*KEYS, "prediction")


def _tuning_table(spark, t: Tables) -> DataFrame:
    return model.persist_table(spark, _train_table(t), "train-final", t.version())


def model_tuning(spark, data_dir, grid=((20, 3, 0.0), (20, 5, 0.0), (40, 5, 0.0), (40, 5, 0.001))):
    """Five-fold CV of (trees, depth, min_gain) by RMSE; the best is refitted and saved."""
    t = _t(spark, data_dir)
    # Fewer trees, then smaller depth, first: the first of equal scores is chosen.
    grid = sorted(grid)
    settings = [model.TreeSettings(trees=n, depth=depth, min_gain=gain, **SHORT_FIT) for n, depth, gain in grid]
    scores, best, _ = model.tune(spark, _tuning_table(spark, t), features.FINAL_FEATURES, settings,
                                 F.sqrt(F.col("sse") / F.col("n")), name="settings", version=t.version())
    rows = [(*setting, scores[k], k == best) for k, setting in enumerate(grid)]
    return spark.createDataFrame(rows, "trees bigint, depth bigint, min_gain double, cv_rmse double, chosen boolean")


def l1_penalty_search(spark, data_dir, penalties=(0.01, 0.1, 1.0, 10.0), trees: int = 40):
    """Five-fold search of the L1 penalty on leaf values, by the share of variance explained; the best is refitted and saved."""
    t = _t(spark, data_dir)
    penalties = sorted(penalties)
    settings = [model.TreeSettings(trees=trees, l1=penalty, **SHORT_FIT) for penalty in penalties]
    scores, best, _ = model.tune(spark, _tuning_table(spark, t), features.FINAL_FEATURES, settings,
                                 1 - F.col("sse") / (F.col("n") * F.col("label_variance")), highest=True, name="l1",
                                 version=t.version())
    return spark.createDataFrame([(penalty, scores[k], k == best) for k, penalty in enumerate(penalties)],
                                 "alpha double, cv_r2 double, best boolean")


def feature_trials(spark, data_dir, settings: model.TreeSettings = FINAL_TREES):
    """Hold-out RMSE of the 600-tree model on each of the nine feature sets.

    All nine models are fitted in the same passes over one table that holds
    every candidate feature, and score the hold-out rows in one pass.
    """
    t = _t(spark, data_dir)
    sets = {f"trial-{s}": [column for _, column in spec] for s, spec in features.FEATURE_SETS.items()}

    def candidates(pairs):
        wide = features.wide_features(pairs, t.business(), t.users(), t.checkins())
        return features.impute_means(wide, features.CANDIDATES, features.column_means(wide, features.CANDIDATES))

    fitted = model.fit_together(spark, candidates(t.ratings()), sets, settings=settings, table_name="candidates", version=t.version())
    scored = candidates(t.requests()).select(*KEYS, *[clamp(m.output()).alias(name) for name, m in fitted.items()])
    errors = t.truth_rows().join(scored, KEYS).agg(
        *[F.sqrt(F.avg((F.col(f"`{name}`") - F.col("stars")) ** 2)).alias(name) for name in sets])
    return errors.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("feature_set"), F.lit(len(spec)).cast("bigint").alias("n_features"),
                 F.col(f"`trial-{s}`").alias("rmse")) for s, spec in features.FEATURE_SETS.items()])))


def clamp_predictions(df: DataFrame) -> DataFrame:
    """Opt-in: bound any prediction column to [1, 5]."""
    return df.withColumn("prediction", clamp(F.col("prediction")))


# ----------------------------------------------------------- diagnostics

def _flag(keys: DataFrame, cols: list[str], name: str) -> DataFrame:
    return keys.select(*cols).distinct().withColumn(name, F.lit(True))


def holdout_coverage_report(spark, data_dir):
    """Hold-out rows that repeat, are cold, unknown to the records, or already rated."""
    t = _t(spark, data_dir)
    r = t.ratings()
    rows = rr.request_rows(t.pairs_raw())
    j = (rows.join(_flag(r, ["user_id"], "u_rated"), "user_id", "left")
         .join(_flag(r, ["business_id"], "b_rated"), "business_id", "left")
         .join(r.select(*KEYS).withColumn("seen", F.lit(True)), KEYS, "left")
         .join(_flag(t.users(), ["user_id"], "u_known"), "user_id", "left")
         .join(_flag(t.business(), ["business_id"], "b_known"), "business_id", "left"))
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id", "business_id").alias("distinct_pairs"),
        F.count_if(F.col("u_rated").isNull()).alias("cold_user_rows"),
        F.count_if(F.col("u_rated") & F.col("b_rated").isNull()).alias("cold_business_rows"),
        F.count_if(F.col("seen").isNotNull()).alias("seen_pair_rows"),
        F.count_if(F.col("u_known").isNull()).alias("unknown_user_rows"),
        F.count_if(F.col("b_known").isNull()).alias("unknown_business_rows"))


def join_coverage_report(spark, data_dir):
    """Valid ratings whose business, user and check-in records exist."""
    t = _t(spark, data_dir)
    r = t.ratings()
    j = (r.join(_flag(t.business(), ["business_id"], "has_b"), "business_id", "left")
         .join(_flag(t.users(), ["user_id"], "has_u"), "user_id", "left")
         .join(_flag(t.checkins().where(F.col("time").isNotNull()), ["business_id"], "has_c"), "business_id", "left"))
    return j.agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_if(F.col("has_b").isNotNull()).alias("with_business"),
                 F.count_if(F.col("has_u").isNotNull()).alias("with_user"),
                 F.count_if(F.col("has_c").isNotNull()).alias("with_checkin"))


# ------------------------------------------------------------ batch jobs


def _written(spark, df: DataFrame, name: str) -> DataFrame:
    """The table written to a new folder and read back."""
    return spark.read.parquet(model.write_once(spark, df, fresh_dir(spark, name)))


def refresh_ratings(spark, data_dir):
    """The training ratings with each pair's latest review taken in, written as a table."""
    t = _t(spark, data_dir)
    return _written(spark, rr.refresh_ratings(t.ratings(), rr.valid_reviews(t.reviews())), "refreshed-ratings")


def yearly_backtest(spark, data_dir):
    """Item-CF error for each year's reviews, predicted from earlier reviews only."""
    return backtest.yearly_backtest(spark, rr.valid_reviews(_t(spark, data_dir).reviews()))


def recommend_businesses(spark, data_dir):
    """Ten open businesses for each user, written as a table."""
    t = _t(spark, data_dir)
    open_ids = t.business().where(F.col("is_open") == 1).select("business_id")
    return _written(spark, recommend.recommend(t.ratings(), open_ids, t.similarity()), "recommendations")


def feature_importance(spark, data_dir):
    """Rise of the tree model's hold-out error when one feature's values are shuffled."""
    t = _t(spark, data_dir)
    table = _written(spark, _holdout_table(t), "holdout-features")
    return importance.permutation_importance(_fitted(spark, t), table, t.truth_rows())


def friend_ratings(spark, data_dir):
    """For every rating and request, how many of the user's friends rated the business, and their mean stars."""
    t = _t(spark, data_dir)
    return friends.friend_ratings(t.ratings(), t.requests(), t.users())


def point_in_time_features(spark, data_dir):
    """For every review, what earlier reviews said about its user and business, written as a training table."""
    return _written(spark, history.point_in_time_features(rr.valid_reviews(_t(spark, data_dir).reviews())), "past-features")


def feature_drift(spark, data_dir):
    """How differently each model feature is distributed in the requests and in the training data."""
    t = _t(spark, data_dir)
    train, requests = (features.select_feature_set(features.wide_features(pairs, t.business(), t.users(), t.checkins()))
                       for pairs in (t.ratings(), t.requests()))
    return drift.feature_drift(spark, train, requests, features.FINAL_FEATURES)


def latent_factor_predict(spark, data_dir):
    """Predictions from tastes and traits learned from the ratings; the vectors are saved as tables."""
    t = _t(spark, data_dir)
    return factors.predict_factors(spark, t.ratings(), t.requests())


def review_text_stars(spark, data_dir):
    """The stars that each review's text suggests, and how far its own stars are from them."""
    return review_text.text_stars(spark, _t(spark, data_dir).reviews())
