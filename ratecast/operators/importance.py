"""How much each feature contributes to a model: the error after the feature's values are shuffled among the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp
from ratecast.operators.model import BoostedTrees
from ratecast.operators.stats import encode_ids

KEYS = ["user_id", "business_id"]


def shuffled(table: DataFrame, features: list[str], seed: int = 100) -> DataFrame:
    """(user_id, business_id, shuffled): for each row of distinct keys, every feature's value of another, random row.

    Rows are numbered in one random order, and once more in another for each
    feature.  A row gets the value of the row that has its number in the
    feature's order, so each value occurs as often as before.  The orders come
    from hashes of the keys: reruns agree, and no task sorts all rows.
    """
    def order(kind: str):
        return F.struct(F.lit(kind).alias("kind"), F.struct(F.xxhash64(F.lit(seed), F.lit(kind), *KEYS).alias("h"), *KEYS).alias("id"))

    places = encode_ids(table.select(F.explode(F.array(*[order(k) for k in ["", *features]])).alias("o")).select("o.kind", "o.id"))
    places = places.select("kind", "idx", "id.user_id", "id.business_id")
    values = table.select(*KEYS, F.explode(F.create_map(*[x for f in features for x in (F.lit(f), F.col(f))])).alias("kind", "value"))
    takers = places.where(F.col("kind") == "").drop("kind")
    return (places.join(values, [*KEYS, "kind"]).select("idx", "kind", "value").join(takers, "idx").groupBy(*KEYS)
            .agg(F.map_from_entries(F.collect_list(F.struct("kind", "value"))).alias("shuffled")))


def permutation_importance(model: BoostedTrees, table: DataFrame, truth: DataFrame, seed: int = 100) -> DataFrame:
    """(feature, rmse, permuted_rmse, increase, rank), the most important feature first in rank.

    ``table`` has one row per pair with the model's features; ``truth`` has
    the stars of its pairs, repeats included.  All features are shuffled, and
    the model applied, in one pass.
    """
    names = model.features
    rows = table.join(shuffled(table, names, seed), KEYS)
    outputs = {"": model.output()} | {f: model.output({f: F.element_at("shuffled", f)}) for f in names}
    scored = rows.select(*KEYS, *[clamp(c).alias(f"p_{f}") for f, c in outputs.items()])
    errors = truth.select(*KEYS, "stars").join(scored, KEYS).agg(
        *[F.sqrt(F.avg((F.col(f"p_{f}") - F.col("stars")) ** 2)).alias(f"e_{f}") for f in outputs])
    ranked = F.array_sort(F.array(*[
        F.struct((F.col("e_") - F.col(f"e_{f}")).alias("fall"), F.lit(f).alias("feature"), F.col("e_").alias("rmse"),
                 F.col(f"e_{f}").alias("permuted_rmse")) for f in names]))
    out = errors.select(F.posexplode(ranked).alias("place", "r"))
    return out.select("r.feature", "r.rmse", "r.permuted_rmse", (-F.col("r.fall")).alias("increase"), (F.col("place") + 1).cast("bigint").alias("rank"))
