"""Star predictions from boosted regression trees, with resumable training.

:mod:`ratecast.operators.boosting` grows the trees; this module keeps tables,
progress and models in the work folder and applies fitted models to tables.

A long fit (600 trees) saves its trees in chunks.  The model folder is named
by the version of its inputs and the settings, so a stopped fit resumes from
its last finished chunk and a changed input never meets a stale model.
"""

from __future__ import annotations

import hashlib
import json
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp
from ratecast.operators import boosting
from ratecast.operators.boosting import TreeSettings
from ratecast.session import path_exists, read_text, stable_dir, write_text

KEYS = ["user_id", "business_id"]
#: Training rows in a partition at most; small tables are spread over the cores.  Each partition adds its own sums to every level.
ROWS_PER_PARTITION = 2_000_000


def fingerprint(df: DataFrame) -> str:
    """Content hash of a table: row count and the sum of row hashes (one pass)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}".encode()).hexdigest()[:16]


def write_once(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write a table to a fresh attempt folder under ``base`` unless one is ready.

    A ``ready.txt`` marker, written after the table, names the finished
    attempt; an interrupted attempt is never read and never overwritten.
    """
    marker = base + "/ready.txt"
    if path_exists(spark, marker):
        return read_text(spark, marker).strip()
    path = f"{base}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    write_text(spark, marker, path)
    return path


def write_by_key(spark: SparkSession, df: DataFrame, base: str, keys: list[str]) -> DataFrame:
    """Write a table once, as :func:`write_once` does, in buckets of its keys, and read it back.

    Joins and groupings on the keys take the buckets as they are, so they do
    not shuffle this table again.  Spark keeps buckets only in tables of a
    catalog; the name is dropped as soon as the table is written or opened,
    which leaves the files.
    """
    marker = base + "/buckets.json"
    if not path_exists(spark, marker):
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        path, name = f"{base}/attempt-{uuid.uuid4().hex[:12]}", f"ratecast_{uuid.uuid4().hex}"
        df.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
        spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
        write_text(spark, marker, json.dumps({"path": path, "columns": columns, "keys": keys, "buckets": buckets}))
    stored, name = json.loads(read_text(spark, marker)), f"ratecast_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({stored['columns']}) USING parquet CLUSTERED BY ({', '.join(stored['keys'])}) "
              f"INTO {stored['buckets']} BUCKETS LOCATION '{stored['path']}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def persist_table(spark: SparkSession, df: DataFrame, name: str, version: str | None = None) -> DataFrame:
    """Write a table once under the work folder and read it back.

    The folder is named by ``version``, which names the inputs and rules the
    table is made from, or else by the table's content.

    Reading the written table cuts the lineage: later stages and retries
    start from the files, not from the joins that built them.
    """
    path = write_once(spark, df, stable_dir(spark, "tables", f"{name}-{version or fingerprint(df)}"))
    return spark.read.parquet(path)


class BoostedTrees:
    """Fitted trees over named features.

    The output is ``base`` plus one leaf value per tree.  A row goes to a
    node's second child if its value lies above the edge at the node's cut; a
    missing value never does.
    """

    def __init__(self, features: list[str], edges: dict[str, list[float]], base: int, trees: list[boosting.Tree],
                 path: str | None = None):
        self.features, self.base, self.path, self.trees = features, base, path, len(trees)
        self._edges, self._trees = [np.array(edges[f], float) for f in features], trees

    def values(self, table: np.ndarray) -> np.ndarray:
        """Model output for rows of feature values."""
        bins = boosting.bin_numbers(table.T, self._edges)
        return (self.base + boosting.leaf_sums(bins, self._trees)) * boosting.UNIT

    def output(self, other: dict[str, Column] | None = None) -> Column:
        """The unclamped model output as a column over a table with the features; ``other`` replaces some of them."""
        columns = {f: F.col(f) for f in self.features} | (other or {})

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(self.values(rows.to_numpy(float)))

        return score(F.struct(*[c.cast("double").alias(f) for f, c in columns.items()]))

    def raw(self, table: DataFrame, out: str = "raw") -> DataFrame:
        """The table with the unclamped model output in column ``out``."""
        return table.withColumn(out, self.output())

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedTrees":
        meta = json.loads(read_text(spark, path + "/model.json"))
        return BoostedTrees(meta["features"], meta["edges"], meta["base"], _saved_trees(spark, path), path)


def _save_trees(spark: SparkSession, path: str, trees: list[boosting.Tree]) -> None:
    """Add a chunk of trees; its marker, written last, names the file."""
    chunk = 0
    while path_exists(spark, f"{path}/chunk-{chunk:03d}.done"):
        chunk += 1
    file = f"{path}/chunk-{chunk:03d}-{uuid.uuid4().hex[:12]}.json"
    write_text(spark, file, json.dumps([[x.tolist() for x in tree] for tree in trees]))
    write_text(spark, f"{path}/chunk-{chunk:03d}.done", file)


def _saved_trees(spark: SparkSession, path: str) -> list[boosting.Tree]:
    trees, chunk = [], 0
    while path_exists(spark, marker := f"{path}/chunk-{chunk:03d}.done"):
        saved = json.loads(read_text(spark, read_text(spark, marker).strip()))
        trees += [boosting.Tree(*map(np.array, tree)) for tree in saved]
        chunk += 1
    return trees


def _training_blocks(spark: SparkSession, table: DataFrame, features: list[str], label: str, seed: int, name: str,
                     version: str, fold: str | None = None) -> tuple[DataFrame, dict]:
    """The binned rows of a stored table, themselves stored, and the edges of the bins."""
    edges = boosting.bin_edges(table, features)
    rows = table.count()
    parts = max(1, -(-rows // ROWS_PER_PARTITION), min(spark.sparkContext.defaultParallelism, rows // 3000))
    blocks = boosting.binned_blocks(table.repartition(parts), features, edges, label, seed, fold)
    return persist_table(spark, blocks, f"bins-{name}-s{seed}-p{parts}", version), edges


def fit_together(spark: SparkSession, train: DataFrame, feature_sets: dict[str, list[str]], label: str = "stars",
                 settings: TreeSettings = TreeSettings(), table_name: str = "model",
                 version: str | None = None) -> dict[str, BoostedTrees]:
    """Fit (or resume, or load) one model for each named list of features, all in the same passes over the table.

    ``version`` names the inputs of the table; by default the table's content does.
    """
    features = sorted({f for names in feature_sets.values() for f in names})
    table = persist_table(spark, train.select(*[c for c in train.columns if c in KEYS], *features, label),
                          f"train-{table_name}", version)
    version = version or fingerprint(table)
    paths = {name: stable_dir(spark, "models", f"{name}-{settings.key()}-{version}") for name in feature_sets}
    missing = [name for name, path in paths.items() if not path_exists(spark, path + "/model.json")]
    if missing:
        blocks, edges = _training_blocks(spark, table, features, label, settings.seed, table_name, version)
        base = round(table.agg(F.avg(label)).first()[0] / boosting.UNIT)
        models = [boosting.Model(feature_sets[name], settings, base=base, trees=_saved_trees(spark, paths[name])) for name in missing]
        boosting.boost(blocks, features, models, lambda k, trees: _save_trees(spark, paths[missing[k]], trees))
        for name, fitted in zip(missing, models):
            write_text(spark, paths[name] + "/model.json", json.dumps(
                {"features": fitted.features, "edges": {f: edges[f] for f in fitted.features}, "base": base}))
    return {name: BoostedTrees.load(spark, path) for name, path in paths.items()}


def fit_boosted_trees(spark: SparkSession, train: DataFrame, features: list[str], label: str = "stars",
                      settings: TreeSettings = TreeSettings(), name: str = "model",
                      version: str | None = None) -> BoostedTrees:
    """Fit (or resume, or load) one model."""
    return fit_together(spark, train, {name: features}, label, settings, name, version)[name]


def predict(model: BoostedTrees, table: DataFrame) -> DataFrame:
    """(user_id, business_id, raw, prediction): model output and its [1, 5] clamp."""
    scored = model.raw(table.select(*KEYS, *model.features))
    return scored.select(*KEYS, "raw", clamp(F.col("raw")).alias("prediction"))


def training_summary(spark: SparkSession, model: BoostedTrees, train: DataFrame, settings: TreeSettings,
                     label: str = "stars") -> DataFrame:
    """trees, depth, rows, train_rmse (unclamped) and baseline_rmse (label std)."""
    scored = model.raw(train.select(*model.features, label))
    return scored.agg(
        F.lit(model.trees).cast("bigint").alias("trees"),
        F.lit(settings.depth).cast("bigint").alias("depth"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("raw") - F.col(label)) ** 2)).alias("train_rmse"),
        F.stddev_pop(label).alias("baseline_rmse"))


def fold_column(df: DataFrame, folds: int = 5) -> DataFrame:
    """A deterministic fold id in [0, folds) from a hash of the pair."""
    return df.withColumn("_fold", F.pmod(F.xxhash64(*[F.col(k) for k in KEYS]), F.lit(folds)).cast("int"))


def cross_validate(spark: SparkSession, train: DataFrame, features: list[str], grid: list[TreeSettings],
                   folds: int = 5, label: str = "stars", name: str = "tuning", version: str | None = None) -> DataFrame:
    """(setting, fold, n, sse, label_variance): errors of each setting on the fold that it did not see.

    ``setting`` is the place in the grid.  The models of all settings and folds grow side by side.
    """
    table = persist_table(spark, fold_column(train.select(*KEYS, *features, label), folds), f"tune-{name}", version)
    blocks, _ = _training_blocks(spark, table, features, label, grid[0].seed, f"tune-{name}", version or fingerprint(table), "_fold")
    sums = {r["_fold"]: r for r in table.groupBy("_fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("sum"), F.var_pop(label).alias("variance")).collect()}
    n, total = sum(r["n"] for r in sums.values()), sum(r["sum"] for r in sums.values())
    cases = [(k, fold) for k in range(len(grid)) for fold in sums if n > sums[fold]["n"]]
    models = [boosting.Model(features, grid[k], fold, round((total - sums[fold]["sum"]) / (n - sums[fold]["n"]) / boosting.UNIT))
              for k, fold in cases]
    errors = boosting.boost(blocks, features, models)
    rows = [(k, fold, int(errors[m, fold, 0]), float(errors[m, fold, 1]), float(sums[fold]["variance"]))
            for m, (k, fold) in enumerate(cases)]
    return spark.createDataFrame(rows, "setting int, fold int, n bigint, sse double, label_variance double")


def tune(spark: SparkSession, train: DataFrame, features: list[str], grid: list[TreeSettings], score: Column,
         highest: bool = False, folds: int = 5, label: str = "stars", name: str = "tuning",
         version: str | None = None) -> tuple[list[float], int, BoostedTrees]:
    """(score of each setting, place of the best, its model fitted on all rows and saved).

    ``score`` is taken for each fold from the columns of :func:`cross_validate`
    and averaged.  Of equal scores the first in the grid wins.
    """
    errors = cross_validate(spark, train, features, grid, folds, label, name, version)
    means = {r["setting"]: r["score"] for r in errors.groupBy("setting").agg(F.avg(score).alias("score")).collect()}
    scores = [means[k] for k in range(len(grid))]
    best = scores.index(max(scores) if highest else min(scores))
    return scores, best, fit_boosted_trees(spark, train, features, label, grid[best], f"{name}-best", version)
