"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a given number of words.  Entropy balancing
picks the document rates that stay closest to 1 (take every document once)
while meeting these totals: among all rates between 0 and ``most`` copies it
minimises their relative entropy.  The solution tilts the rates
exponentially in the document's size, ``r = most / (1 + (most - 1) *
exp(-t * size))``, with one multiplier ``t`` per source.  The multipliers
solve the convex dual, found by Newton steps; every step is one aggregation
over counts by source and size.

Rates are then rounded to whole copies.  Rounding the running sum over sizes
leaves an error of up to half a long document per source, which a pass from
the longest to the shortest documents removes.

Everything here is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size that are ranked together when some of them get one copy more.
RANKED_TOGETHER = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, target): words each source should contribute.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words by weight.  A target stops at ``most``
    times its source's size; what it cannot take goes to the others by
    weight.  That fills sources in the order of size to weight, so the level
    follows from running sums over the sources, one row each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(w) for w in weights])
    fill = Window.orderBy("full_at", "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
              .withColumn("rank", F.row_number().over(order) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
              .withColumn("cap", most * F.col("source_size"))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # The first source that the level does not fill sets the level for itself and all after it.
    levels = ranked.withColumn("level", level).withColumn(
        "final", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything))
    return levels.select("source", "source_size", F.when(
        F.col("final").isNull() | (F.struct("full_at", "rank") < F.struct("final.full_at", "final.rank")),
        F.col("cap").cast("double")).otherwise(F.col("final.level") * F.col("weight")).alias("target"))


def rate(tilt: Column, size: Column, most: int) -> Column:
    """Copies of a document under a source's multiplier: 1 at multiplier 0, between 0 and ``most``."""
    return most / (1 + (most - 1) * F.exp(-tilt * size))


def solve_tilts(spark: SparkSession, sizes: DataFrame, targets: DataFrame, most: int, tolerance: float = 1e-6,
                steps: int = 60) -> DataFrame:
    """(source_key, tilt): the multiplier of each source, by Newton steps on the dual.

    A source whose target is all it can give, or that has no words, needs no
    step.  With ``most`` = 2 the steps approach the root from one side; for other
    limits they are clipped so that they cannot run away from it.
    """
    state = targets.filter("source_size > 0 and target < most_words").select(
        "source_key", "target", F.lit(0.0).alias("tilt"), F.lit(1.0).alias("error"))
    cells = sizes.filter("size > 0").select("source_key", F.col("size").cast("double").alias("size"), "n")
    for _ in range(steps):
        r = rate(F.col("tilt"), F.col("size"), most)
        sums = (cells.join(state, "source_key").groupBy("source_key").agg(
            F.first("target").alias("target"), F.first("tilt").alias("tilt"),
            F.sum(F.col("n") * F.col("size") * r).alias("words"),
            F.sum(F.col("n") * F.col("size") ** 2 * r * (1 - r / most)).alias("slope"),
            (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("typical")))
        gap, reach = F.col("target") - F.col("words"), 10 / F.col("typical")
        step = F.greatest(-reach, F.least(reach, gap / F.greatest(F.col("slope"), F.lit(1e-300))))
        state = stored(spark, sums.select("source_key", "target", (F.col("tilt") + step).alias("tilt"),
                                          F.abs(gap / F.col("target")).alias("error")), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            break
    return state.select("source_key", "tilt")


def allot_copies(cells: DataFrame, most: int) -> DataFrame:
    """(source_key, size, n, copies): whole copies for all documents of one source and size together.

    ``cells`` has source_key, size, n, rate and target.  Running sums from
    the longest to the shortest documents are rounded first.  Then, in the
    same order, copies are added or removed as long as they fit into what is
    left of the target.  Each change leaves less than the size that it used,
    so few sizes change and the rest is below one short document.
    """
    down = Window.partitionBy("source_key").orderBy(F.desc("size"))
    total = F.round(F.sum(F.col("n") * F.col("rate")).over(down))
    rounded = (cells.withColumn("total", total)
               .withColumn("copies", F.least(most * F.col("n"), (F.col("total") - F.coalesce(F.lag("total").over(down), F.lit(0.0))).cast("long"))))
    # A source has at most sqrt(2 * words) different sizes: one row of them per source stays small.
    listed = (rounded.filter("size > 0").groupBy("source_key").agg(
        F.sort_array(F.collect_list(F.struct("size", "n", "copies")), asc=False).alias("sizes"),
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).cast("double").alias("left")))

    def change(state: Column, cell: Column) -> Column:
        fit = (state["left"] / cell["size"]).cast("long")
        added = F.greatest(-cell["copies"], F.least(most * cell["n"] - cell["copies"], fit))
        moved = F.struct((state["left"] - added * cell["size"]).cast("double").alias("left"),
                         F.concat(state["changes"], F.array(F.struct(cell["size"].alias("size"), added.alias("added")))).alias("changes"))
        return F.when(added != 0, moved).otherwise(state)

    start = F.struct(F.col("left"), F.array().cast("array<struct<size:bigint,added:bigint>>").alias("changes"))
    changes = listed.select("source_key", F.explode(F.aggregate("sizes", start, change)["changes"]).alias("c")).select(
        "source_key", "c.size", "c.added")
    return (rounded.join(changes, ["source_key", "size"], "left")
            .select("source_key", "size", "n", (F.col("copies") + F.coalesce("added", F.lit(0))).alias("copies")))


def mix_sources(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2, ranked_together: int = RANKED_TOGETHER) -> DataFrame:
    """(id, text_hash, size, source, source_size, target, copies) for every document.

    ``copies`` is how often the mix takes the document, from 0 to ``most``.
    Null sources form a source of their own, null texts have size 0, and
    documents without words are taken once.  Which documents of one source
    and size get one copy more depends on a hash of the id, so reruns agree.
    Where ids repeat, ``text_hash`` (XXH64 of the text) tells the rows apart.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = stored(spark, docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                     F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")).withColumn("source_key", key), "document-sizes")
    sizes = stored(spark, rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = stored(spark, source_targets(sizes, weights, share, most).withColumn("source_key", key)
                     .withColumn("most_words", F.col("source_size") * most), "source-targets")
    tilts = solve_tilts(spark, sizes, targets, most)
    full = F.when(F.col("target") >= F.col("most_words"), F.lit(float(most)))
    cells = (sizes.drop("source").join(targets.drop("source"), "source_key").join(tilts, "source_key", "left")
             .withColumn("rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(
                 F.coalesce(full, rate(F.col("tilt"), F.col("size"), most)))))
    allotted = allot_copies(cells, most).select("source_key", "size", F.col("n").alias("of"), "copies").join(
        targets.select("source_key", "source_size", "target"), "source_key")

    # Documents of one source and size are ranked in parts.  The running sum over the parts is rounded, so together
    # they take exactly the copies allotted, whatever the size of a part.
    part = ["source_key", "size", "part"]
    placed = rows.join(allotted, ["source_key", "size"]).withColumn(
        "part", F.pmod(F.xxhash64("id", "text_hash"), F.ceil(F.col("of") / ranked_together)))
    upto = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("part"))
    extras = (placed.groupBy(*part, "of", "copies").agg(F.count("*").alias("n")).withColumn("upto", upto)
              .select(*part, (F.round((F.col("copies") % F.col("of")) * F.col("upto") / F.col("of"))
                              - F.round((F.col("copies") % F.col("of")) * (F.col("upto") - F.col("n")) / F.col("of"))).alias("extra")))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy(F.xxhash64("id", F.lit(1)), "id", "text_hash"))
    placed = placed.withColumn("rank", rank).join(extras, part)
    copies = F.floor(F.col("copies") / F.col("of")) + (F.col("rank") <= F.col("extra")).cast("long")
    return placed.select(F.col("id").alias(id_col), "text_hash", "size", F.col("source").alias(source_col), "source_size",
                         "target", copies.alias("copies"))
