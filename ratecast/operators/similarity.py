"""Item-item co-rating counts and Pearson similarity.

All three similarities come from one self-join of the ratings on the user.
Only unordered pairs are formed (``business_id <= neighbor_id``, the diagonal
included), which halves the pair rows; the ordered table is a mirror of it.
The pair rows are folded into per-pair sums right after the join, so the
map side aggregates before the shuffle on the pair key.  A user with a very
long history makes one join key heavy; adaptive execution splits such
partitions (``spark.sql.adaptive.skewJoin.enabled``).

Tables in canonical form carry ``lo`` and ``hi`` (``lo <= hi``) and stand for
both orientations; :func:`mirror` turns them into ordered
``(business_id, neighbor_id)`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.stats import business_means, encode_ids


def pair_rows(ratings: DataFrame) -> DataFrame:
    """Every co-rating (user_id, lo, hi, x, y): the one self-join that the running weights are made from."""
    r = ratings.select("user_id", "business_id", F.col("stars").alias("v"))
    return _pair_rows(r, r)


def _pair_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Co-rating rows (user_id, lo, hi, x, y) for lo <= hi, x the stars of lo."""
    a = left.select("user_id", F.col("business_id").alias("lo"), F.col("v").alias("x"))
    b = right.select("user_id", F.col("business_id").alias("hi"), F.col("v").alias("y"))
    return a.join(b, "user_id").where(F.col("lo") <= F.col("hi"))


def _bounded(w: F.Column) -> F.Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), w))


def pair_moments(ratings: DataFrame, value: str = "stars") -> DataFrame:
    """Per unordered pair: co-raters n and the sums of x, y, x², y², xy."""
    r = ratings.select("user_id", "business_id", F.col(value).alias("v"))
    rows = _pair_rows(r, r)
    return rows.groupBy("lo", "hi").agg(
        F.count(F.lit(1)).alias("n_corated"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"))


MOMENTS = ["n_corated", "sx", "sy", "sxx", "syy", "sxy"]


def _moments_touching(changed: DataFrame, ratings: DataFrame, sign: int) -> DataFrame:
    """Signed pair sums over the co-ratings in which at least one side is a changed rating; ``ratings`` holds them too."""
    a = changed.select("user_id", F.col("business_id").alias("a"), F.col("stars").alias("va"))
    marked = ratings.join(changed.select("user_id", "business_id", F.lit(True).alias("changed")), ["user_id", "business_id"], "left")
    b = marked.select("user_id", F.col("business_id").alias("b"), F.col("stars").alias("vb"), "changed")
    # Two changed ratings meet twice and count once.
    rows = a.join(b, "user_id").where(F.col("changed").isNull() | (F.col("a") <= F.col("b")))
    first = F.col("a") <= F.col("b")
    x, y = F.when(first, F.col("va")).otherwise(F.col("vb")), F.when(first, F.col("vb")).otherwise(F.col("va"))
    return (rows.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"), x.alias("x"), y.alias("y")).groupBy("lo", "hi")
            .agg((sign * F.count(F.lit(1))).alias("n_corated"), *[(sign * F.sum(v)).alias(n) for n, v in (
                ("sx", F.col("x")), ("sy", F.col("y")), ("sxx", F.col("x") * F.col("x")), ("syy", F.col("y") * F.col("y")),
                ("sxy", F.col("x") * F.col("y")))]))


def moment_changes(before: DataFrame, after: DataFrame, new: DataFrame) -> DataFrame:
    """What the ``new`` ratings, which turn the ratings ``before`` into ``after``, add to the sums of each pair.

    Only pairs of a new rating with its user's others are formed.  What a
    replaced rating had added is taken back.  Stars are multiples of a half,
    so the sums stay exact however often they are updated.
    """
    old = before.select("user_id", "business_id", F.col("stars").alias("old"))
    changed = new.select("user_id", "business_id", "stars").join(old, ["user_id", "business_id"], "left").where(
        F.col("old").isNull() | (F.col("old") != F.col("stars")))
    replaced = changed.where(F.col("old").isNotNull()).select("user_id", "business_id", F.col("old").alias("stars"))
    return _moments_touching(changed.drop("old"), after, 1).unionByName(_moments_touching(replaced, before, -1))


def add_moments(*tables: DataFrame) -> DataFrame:
    """The sums of each pair from tables of sums and changes to them."""
    rows = reduce(DataFrame.unionByName, [t.select("lo", "hi", *MOMENTS) for t in tables])
    return rows.groupBy("lo", "hi").agg(*[F.sum(c).alias(c) for c in MOMENTS]).where(F.col("n_corated") > 0)


def yearly_moment_changes(spans: DataFrame) -> DataFrame:
    """(lo, hi, year, and the sums of :func:`pair_moments`): what each year's ratings change in the sums of each pair.

    ``spans`` holds ratings with the year ``since`` which they count and the
    year ``until`` which they do, null if they still do.  The changes up to a
    year add up to the sums of the ratings that count at its end.
    """
    r = spans.select("user_id", "business_id", F.struct("stars", "since", "until").alias("v"))
    start, end = F.greatest("x.since", "y.since"), F.least("x.until", "y.until")
    both = _pair_rows(r, r).where(end.isNull() | (start < end))
    steps = F.array(F.struct(start.alias("year"), F.lit(1).alias("sign")), F.struct(end.alias("year"), F.lit(-1).alias("sign")))
    rows = both.select("lo", "hi", F.col("x.stars").alias("x"), F.col("y.stars").alias("y"), F.inline(steps)).where(F.col("year").isNotNull())
    x, y, sign = F.col("x"), F.col("y"), F.col("sign")
    # Dealt out by pair, so that storing them in buckets of pairs takes one file for each.
    return rows.repartition("lo", "hi").groupBy("lo", "hi", "year").agg(
        F.sum(sign).alias("n_corated"), *[F.sum(sign * v).alias(n) for n, v in (
            ("sx", x), ("sy", y), ("sxx", x * x), ("syy", y * y), ("sxy", x * y))])


def co_raters(ratings: DataFrame) -> DataFrame:
    """Canonical (lo, hi, n_corated) for pairs sharing at least one rater."""
    r = ratings.select("user_id", "business_id", F.lit(0.0).alias("v"))
    return _pair_rows(r, r).groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n_corated"))


def corated_pearson(ratings: DataFrame) -> DataFrame:
    """Canonical (lo, hi, n_corated, weight), centred on co-rater means.

    weight = (n·Sxy - Sx·Sy) / (sqrt(n·Sxx - Sx²)·sqrt(n·Syy - Sy²)), which is
    the co-rater-centred Pearson correlation; 0 when either variance is 0.
    """
    return pearson_from_moments(pair_moments(ratings))


def pearson_from_moments(m: DataFrame) -> DataFrame:
    """The similarity table of :func:`corated_pearson` from the sums of each pair."""
    num = F.col("n_corated") * F.col("sxy") - F.col("sx") * F.col("sy")
    da = F.col("n_corated") * F.col("sxx") - F.col("sx") * F.col("sx")
    db = F.col("n_corated") * F.col("syy") - F.col("sy") * F.col("sy")
    w = F.when((da > 0) & (db > 0), _bounded(num / (F.sqrt(da) * F.sqrt(db)))).otherwise(F.lit(0.0))
    return m.select("lo", "hi", "n_corated", w.alias("weight"))


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating minus its business's mean star over all its ratings."""
    means = business_means(ratings).select("business_id", F.col("mean").alias("_mean"))
    return (ratings.join(means, "business_id")
            .select("user_id", "business_id", "stars", (F.col("stars") - F.col("_mean")).alias("centered")))


def all_ratings_pearson(ratings: DataFrame) -> DataFrame:
    """Canonical (lo, hi, n_corated, weight), centred on full business means.

    weight = Σ c_i·c_j / (sqrt(Σ c_i²)·sqrt(Σ c_j²)) over co-raters, with c the
    rating minus its business's overall mean; 0 when a root is 0.
    """
    m = pair_moments(center_ratings(ratings), value="centered")
    w = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               _bounded(F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy")))).otherwise(F.lit(0.0))
    return m.select("lo", "hi", "n_corated", w.alias("weight"))


def prefix_pearson(ratings: DataFrame, chunk_users: int = 1 << 18) -> DataFrame:
    """Canonical (lo, hi, n_corated, step, weight): the weight after each co-rater.

    Co-raters of a pair are taken in user-id byte order; a and b are the
    stars minus their means over all co-raters of the pair, and step m holds
    Σ a·b / (sqrt(Σ a²)·sqrt(Σ b²)) over the first m co-raters.

    A pair has no more co-raters than either business has raters.  Only pairs
    of two businesses with more than ``chunk_users`` raters can be too long
    for one task; the co-ratings of all others are shuffled once.
    """
    raters = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    # At most one business for every ``chunk_users`` ratings.
    busy = raters.where(F.col("n") > chunk_users).select("business_id", F.lit(True).alias("busy"))
    marked = ratings.join(F.broadcast(busy), "business_id", "left").select(
        "user_id", "business_id", F.struct("stars", F.coalesce("busy", F.lit(False)).alias("busy")).alias("v"))
    short = _pair_rows(marked, marked).where(~(F.col("x.busy") & F.col("y.busy"))).select(
        "user_id", "lo", "hi", F.col("x.stars").alias("x"), F.col("y.stars").alias("y"))
    pair = Window.partitionBy("lo", "hi")
    n = F.count(F.lit(1)).over(pair)
    centred = short.select("user_id", "lo", "hi", n.alias("n_corated"), (F.col("x") - F.sum("x").over(pair) / n).alias("a"), (F.col("y") - F.sum("y").over(pair) / n).alias("b"))
    running = pair.orderBy("user_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = centred.select("lo", "hi", "n_corated", F.count(F.lit(1)).over(running).alias("step"), *[
        F.sum(F.col(p) * F.col(q)).over(running).alias(f"s{p}{q}") for p, q in ("ab", "aa", "bb")])
    weights = sums.select("lo", "hi", "n_corated", "step", _running_weight(F.col("sab"), F.col("saa"), F.col("sbb")).alias("weight"))
    long = _chunked_prefix_pearson(ratings.join(F.broadcast(busy), "business_id", "left_semi"), chunk_users)
    # Both parts are dealt out by pair, so that storing them in buckets of pairs takes one file for each.
    return weights.unionByName(long.repartition("lo", "hi"))


def _running_weight(sab: F.Column, saa: F.Column, sbb: F.Column) -> F.Column:
    return F.when((saa > 0) & (sbb > 0), _bounded(sab / (F.sqrt(saa) * F.sqrt(sbb)))).otherwise(F.lit(0.0))


def _chunked_prefix_pearson(ratings: DataFrame, chunk_users: int) -> DataFrame:
    """The table of :func:`prefix_pearson` for businesses with many raters.

    The running sums are a two-level scan so that no pair's co-raters go
    through one task: users get their byte-order rank, ranks fall into
    chunks of ``chunk_users``, each (pair, chunk) is scanned on its own, and
    the totals of earlier chunks (one row per pair and chunk) are added.
    """
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    codes = encode_ids(users).select(F.col("id").alias("user_id"), F.col("idx").alias("uidx"))
    rows = pair_rows(ratings)
    means = rows.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n_corated"), (F.sum("x") / F.count(F.lit(1))).alias("mx"),
                                         (F.sum("y") / F.count(F.lit(1))).alias("my"))
    centred = (rows.join(means, ["lo", "hi"]).join(codes, "user_id")
               .select("lo", "hi", "n_corated", "uidx",
                       (F.col("uidx") / F.lit(chunk_users)).cast("bigint").alias("chunk"),
                       (F.col("x") - F.col("mx")).alias("a"), (F.col("y") - F.col("my")).alias("b")))
    centred = centred.select("*", (F.col("a") * F.col("b")).alias("ab"),
                             (F.col("a") * F.col("a")).alias("aa"), (F.col("b") * F.col("b")).alias("bb"))
    running = Window.partitionBy("lo", "hi", "chunk").orderBy("uidx").rowsBetween(Window.unboundedPreceding, 0)
    local = centred.select(
        "lo", "hi", "n_corated", "chunk",
        F.count(F.lit(1)).over(running).alias("k"),
        F.sum("ab").over(running).alias("sab"), F.sum("aa").over(running).alias("saa"),
        F.sum("bb").over(running).alias("sbb"))
    totals = centred.groupBy("lo", "hi", "chunk").agg(
        F.count(F.lit(1)).alias("tk"), F.sum("ab").alias("tab"), F.sum("aa").alias("taa"), F.sum("bb").alias("tbb"))
    before = Window.partitionBy("lo", "hi").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "lo", "hi", "chunk",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias("o" + c[1:]) for c in ("tk", "tab", "taa", "tbb")])
    joined = local.join(offsets, ["lo", "hi", "chunk"])
    sab = F.col("sab") + F.col("oab")
    saa = F.col("saa") + F.col("oaa")
    sbb = F.col("sbb") + F.col("obb")
    return joined.select("lo", "hi", "n_corated", (F.col("k") + F.col("ok")).cast("bigint").alias("step"), _running_weight(sab, saa, sbb).alias("weight"))


def mirror(canonical: DataFrame) -> DataFrame:
    """Ordered (business_id, neighbor_id, ...) rows from a canonical table.

    Each off-diagonal row yields both orientations; a diagonal row yields one.
    """
    rest = [c for c in canonical.columns if c not in ("lo", "hi")]
    forward = F.struct(F.col("lo").alias("business_id"), F.col("hi").alias("neighbor_id"))
    backward = F.struct(F.col("hi").alias("business_id"), F.col("lo").alias("neighbor_id"))
    both = F.when(F.col("lo") == F.col("hi"), F.array(forward)).otherwise(F.array(forward, backward))
    return (canonical.select(F.explode(both).alias("p"), *rest)
            .select("p.business_id", "p.neighbor_id", *rest))
