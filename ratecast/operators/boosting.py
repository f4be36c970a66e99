"""Boosted regression trees over binned features, many models in one pass.

Every feature value is replaced by the number of its bin once, before
training.  A tree level then needs one aggregation over the rows: for each
node, feature and bin, how many rows there are and what their residuals sum
up to.  Models on other features, settings or folds share the same pass, so
comparing nine feature sets reads the data as often as fitting one model.

A round of boosting adds ``trees_per_round`` trees.  They see the same
residuals but other samples of the rows, which keeps them different, and
they grow side by side.

Residuals and leaf values are whole multiples of ``UNIT``, so sums do not
depend on the order of their terms: a model does not change with the
partitioning, and a repeated task gives the same result.

The rows stay in blocks of numpy arrays on the executors.  The sums of a tree
are added up in one task, which also chooses its splits, so only splits and
leaf values reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from math import isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Smallest step of residuals and leaf values.
UNIT = 2.0 ** -20
#: Bins of a feature; a bin number fits into a byte.
BINS = 64
#: Rows of a block at most, unless one Arrow batch has more.
BLOCK_ROWS = 1 << 17
#: Trees whose sums one task adds up.
TREES_PER_TASK = 10


@dataclass(frozen=True)
class TreeSettings:
    """A round's trees together take ``step_size`` of the residuals.

    ``min_gain`` is the least fall of a node's mean squared error that justifies a split.

    ``l1`` and ``l2`` shrink leaf values: the residual sum moves ``l1``
    towards 0 and is divided by the number of rows plus ``l2``.
    """

    trees: int = 600
    depth: int = 5
    seed: int = 100
    step_size: float = 0.5
    chunk_trees: int = 100
    min_gain: float = 0.0
    trees_per_round: int = 10
    row_share: float = 0.5
    l1: float = 0.0
    l2: float = 1.0

    def key(self) -> str:
        return (f"t{self.trees}-d{self.depth}-s{self.seed}-lr{self.step_size}-c{self.chunk_trees}-g{self.min_gain}"
                f"-r{self.trees_per_round}-b{self.row_share}-a{self.l1}-l{self.l2}")


class Tree(NamedTuple):
    """A complete binary tree.  Node k has the children 2k+1 and 2k+2; rows above the cut go to the second.

    ``feature`` counts within the model's features and ``cut`` is a bin number.
    A node that is not split sends all its rows to the first child.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray


class Block(NamedTuple):
    """Some rows of the training table: bins (feature, row), a random number, a fold and residuals (model, row)."""

    bins: np.ndarray
    draw: np.ndarray
    fold: np.ndarray
    residual: np.ndarray


@dataclass
class Model:
    """One model in training: the table's features that it uses, and the trees so far.  Rows of ``fold`` are left out."""

    features: list[str]
    settings: TreeSettings
    fold: int | None = None
    base: int = 0
    trees: list[Tree] = field(default_factory=list)


def bin_edges(table: DataFrame, features: list[str], bins: int = BINS) -> dict[str, list[float]]:
    """Per feature, at most ``bins - 1`` ascending edges that cut its rows into bins of similar size.

    A bin holds the values above one edge and up to the next.  Values are
    rounded to three significant digits before they are counted, so their
    number is bounded however many rows there are, and the edges are exact
    quantiles of the rounded values.
    """
    value = F.col("x.value")
    digit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))) - 2)
    rounded = F.when(value == 0, F.lit(0.0)).otherwise(F.round(value / digit) * digit)
    counts = (table.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                              for f in features])).alias("x"))
              .filter("x.value is not null and not isnan(x.value)")
              .groupBy("x.feature", rounded.alias("value")).agg(F.count(F.lit(1)).alias("n")))
    up = Window.partitionBy("feature").orderBy("value")
    share = F.sum("n").over(up) / F.sum("n").over(Window.partitionBy("feature"))
    placed = counts.withColumn("bin", F.floor(share * bins).cast("int"))
    edges = placed.groupBy("feature", "bin").agg(F.min("value").alias("edge")).filter(F.col("bin") < bins)
    found: dict[str, list[float]] = {f: [] for f in features}
    for row in edges.orderBy("feature", "bin").collect():
        found[row["feature"]].append(row["edge"])
    return {f: e[:bins - 1] for f, e in found.items()}


def bin_numbers(values: Iterable[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """Bins (feature, row) of each feature's values; missing values count as the lowest."""
    return np.stack([np.searchsorted(e, np.where(np.isnan(v), -np.inf, v)).astype(np.uint8) for v, e in zip(values, edges)])


def to_blocks(batches: Iterator[pa.RecordBatch], features: list[str], edges: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    """Rows of packed arrays, one for about ``BLOCK_ROWS`` table rows with the columns of the features, label, draw and fold."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        arrays = [np.concatenate(x, axis=-1).tobytes() for x in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in arrays], ["bins", "draw", "fold", "label"])

    parts, rows = [], 0
    for batch in batches:
        if rows and rows + batch.num_rows > BLOCK_ROWS:
            yield packed(parts)
            parts, rows = [], 0
        if batch.num_rows:
            column = {name: batch.column(k).to_numpy(zero_copy_only=False) for k, name in enumerate(batch.schema.names)}
            bins = bin_numbers([column[f] for f in features], [edges[f] for f in features])
            label = np.rint(column["_label"] / UNIT).astype(np.int32)
            parts.append((bins, column["_draw"].astype(np.uint32), column["_fold"].astype(np.uint8), label))
            rows += batch.num_rows
    if rows:
        yield packed(parts)


BLOCK_SCHEMA = "bins binary, draw binary, fold binary, label binary"


def binned_blocks(table: DataFrame, features: list[str], edges: dict[str, list[float]], label: str, seed: int,
                  fold: str | None = None) -> DataFrame:
    """The training table as packed blocks of its rows.

    A row's random number comes from a hash of its values, so it does not
    depend on where the row lies.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in sorted(table.columns)]), 32)
    rows = table.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"),
                        draw.alias("_draw"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"))
    return rows.mapInArrow(partial(to_blocks, features=features, edges=edges), BLOCK_SCHEMA)


def place(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """For each row, its node at the given depth, counted from 0 within the depth.

    Every node compares all rows: numpy does that for many bytes at once,
    which is faster than to look up each row's own node.
    """
    kind = np.uint8 if depth <= 8 else np.uint32

    def under(at: int, levels: int) -> np.ndarray:
        if not levels:
            return np.zeros(bins.shape[1], kind)
        first = under(2 * at + 1, levels - 1)
        if tree.cut[at] >= BINS:
            return first
        # All bits are set in the rows that go to the second child.
        above = np.negative(bins[tree.feature[at]] > tree.cut[at], dtype=kind)
        second = under(2 * at + 2, levels - 1) | kind(1 << levels - 1)
        return first ^ ((first ^ second) & above)

    return under(0, depth)


def leaf_sums(bins: np.ndarray, trees: list[Tree], together: int = 10) -> np.ndarray:
    """For each row, the sum of its leaf values over all trees, which have the same depth.

    Which rows lie above a cut is found once for all trees and takes one bit
    a row, so that many trees at a time find the ways of all rows.
    """
    rows = bins.shape[1]
    out = np.zeros(rows, np.int64)
    if not trees:
        return out
    depth = len(trees[0].leaf).bit_length() - 1
    cuts = np.stack([t.feature.astype(int) * (BINS + 1) + t.cut for t in trees])
    used, place_of = np.unique(cuts, return_inverse=True)
    place_of = place_of.reshape(cuts.shape)
    above = np.stack([np.packbits(bins[c // (BINS + 1)] > c % (BINS + 1)) for c in used.tolist()])
    for at in range(0, len(trees), together):
        some = trees[at:at + together]
        turns: list[np.ndarray] = []
        for level in range(depth):
            first = (1 << level) - 1
            turn = above[place_of[at:at + together, first:2 * first + 1]]
            # Each turn taken leaves half of the level's nodes to a row.
            for taken in turns:
                half = turn.shape[1] // 2
                turn = turn[:, :half] ^ ((turn[:, :half] ^ turn[:, half:]) & taken)
            turns.append(turn)
        leaf = np.zeros((len(some), rows), np.int64) + (np.arange(len(some)) << depth)[:, None]
        for level, turn in enumerate(turns):
            leaf += np.unpackbits(turn[:, 0], axis=1, count=rows).astype(np.int64) << (depth - 1 - level)
        out += np.concatenate([t.leaf for t in some]).take(leaf, mode="clip").sum(0)
    return out


def sampled(block: Block, fold: int | None, number: int, share: float) -> np.ndarray:
    """Which rows a tree sees: not those of the fold left out, and drawn anew for each tree."""
    mixed = (block.draw ^ np.uint32(number * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    keep = mixed < share * 2.0 ** 32 if share < 1 else np.ones(len(mixed), bool)
    return keep & (block.fold != fold) if fold is not None else keep


class Growing(NamedTuple):
    """A tree in the making: its model's place, columns, left-out fold and settings, its number for sampling and its step."""

    model: int
    columns: np.ndarray
    fold: int | None
    settings: TreeSettings
    number: int
    step: float
    tree: Tree


class Columns(NamedTuple):
    """A few features whose bins together make up one number for each row; ``sizes`` are their numbers of bins."""

    features: list[int]
    sizes: list[int]
    number: np.ndarray


def combined(bins: np.ndarray, cells: int = 1 << 12) -> list[Columns]:
    """The features (feature, row) put together into few columns of at most ``cells`` different numbers.

    Rows are then counted once for each column instead of once for each feature.
    """
    sizes = bins.max(1).astype(int) + 1
    groups: list[list[int]] = []
    for f in np.argsort(-sizes, kind="stable").tolist():
        fits = [g for g in groups if sizes[g].prod() * sizes[f] <= cells]
        if fits:
            fits[0].append(f)
        else:
            groups.append([f])
    out = []
    for group in groups:
        number = bins[group[0]].astype(np.uint16)
        for f in group[1:]:
            number = number * np.uint16(sizes[f]) + bins[f]
        out.append(Columns(group, sizes[group].tolist(), number))
    return out


def bin_sums(columns: list[Columns], rows: np.ndarray, node: np.ndarray, nodes: int, residual: np.ndarray) -> np.ndarray:
    """Number and residual sum (node, feature, bin, 2) of the given rows; ``node`` and ``residual`` have one value for each of them.

    Each row adds its residual plus ``one``, which is so large that the total
    tells the number of rows and the sum of residuals apart.  Few enough rows
    are taken at a time for these totals to be exact.
    """
    highest = max(1, int(np.abs(residual).max(initial=0)))
    step = max(1, isqrt((1 << 51) // highest))
    one = 3 * step * highest
    out = np.zeros((2, nodes, sum(len(c.features) for c in columns), BINS), np.int64)
    for at in range(0, len(rows), step):
        some, start, weights = rows[at:at + step], node[at:at + step], residual[at:at + step] + float(one)
        total = np.zeros(out.shape[1:])
        for features, sizes, number in columns:
            cells = prod(sizes)
            left = np.bincount(start * cells + number.take(some, mode="clip"), weights, nodes * cells)
            for f, size in zip(features, sizes):
                left = left.reshape(nodes, size, -1)
                total[:, f, :size] = left @ np.ones(left.shape[2])
                left = np.ones(size) @ left
        count = np.rint(total / one)
        out[0] += count.astype(np.int64)
        out[1] += (total - count * one).astype(np.int64)
    return np.stack(list(out), -1)


def level_sums(blocks: Iterator[Block], growing: dict[int, Growing], level: int) -> Iterator[tuple[int, np.ndarray]]:
    """(tree, rows and residual sums of its nodes at one level) over all blocks.

    Below the root only first children are summed up: their sisters have
    what is left of the parent's sums.
    """
    nodes = max(1, 1 << level >> 1)
    out: dict[int, np.ndarray] = {}
    for block in blocks:
        samples: dict[tuple, np.ndarray] = {}
        columns: dict[bytes, tuple[np.ndarray, list[Columns]]] = {}
        for k, g in growing.items():
            drawn = (g.fold, g.number, g.settings.row_share)
            if drawn not in samples:
                samples[drawn] = sampled(block, *drawn)
            seen, used = samples[drawn], g.columns.tobytes()
            if used not in columns:
                bins = block.bins[g.columns]
                columns[used] = bins, combined(bins)
            bins, together = columns[used]
            if level:
                node = place(bins, g.tree, level)
                rows = np.flatnonzero(seen & (node & 1 == 0))
                node = (node[rows] >> 1).astype(np.int64)
            else:
                rows = np.flatnonzero(seen)
                node = np.zeros(len(rows), np.int64)
            sums = bin_sums(together, rows, node, nodes, block.residual[g.model].take(rows))
            out[k] = out[k] + sums if k in out else sums
    yield from out.items()


def subtract(block: Block, grown: list[tuple[int, np.ndarray, Tree]]) -> Block:
    """The block with the leaf values of new trees taken off the residuals of their models."""
    residual = block.residual.copy()
    for model, columns, tree in grown:
        depth = len(tree.leaf).bit_length() - 1
        residual[model] -= tree.leaf[place(block.bins[columns], tree, depth)]
    return block._replace(residual=residual)


def added(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[dict[int, np.ndarray]]:
    """One table with the total of each tree's sums."""
    out: dict[int, np.ndarray] = {}
    for k, sums in parts:
        out[k] = out[k] + sums if k in out else sums
    yield out


def with_sisters(both: tuple[dict[int, np.ndarray], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The sums of all nodes, from those of the first children and of their parents."""
    first, parents = both
    return {k: np.stack([sums, parents[k] - sums], 1).reshape(-1, *sums.shape[1:]) for k, sums in first.items()}


def shrunk(residuals: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(residuals) * np.maximum(np.abs(residuals) - l1, 0.0)


def best_splits(sums: np.ndarray, settings: TreeSettings) -> tuple[np.ndarray, np.ndarray]:
    """(feature, cut) of every node; the cut is ``BINS`` where no split is worthwhile.

    Ties go to the first feature and the lowest cut.
    """
    def score(n: np.ndarray, r: np.ndarray) -> np.ndarray:
        return shrunk(r, settings.l1) ** 2 / np.maximum(n + settings.l2, 1e-9)

    n, r = sums[..., 0], sums[..., 1] * UNIT
    below_n, below_r = n.cumsum(-1), r.cumsum(-1)
    all_n, all_r = below_n[..., -1:], below_r[..., -1:]
    gain = score(below_n, below_r) + score(all_n - below_n, all_r - below_r) - score(all_n, all_r)
    useful = (below_n > 0) & (below_n < all_n) & (gain > 1e-9) & (gain >= settings.min_gain * all_n)
    gain = np.where(useful, gain, -1.0).reshape(len(gain), -1)
    best = gain.argmax(-1)
    split = np.take_along_axis(gain, best[:, None], -1)[:, 0] > 0
    return np.where(split, best // BINS, 0), np.where(split, best % BINS, BINS)


def leaf_values(sums: np.ndarray, feature: np.ndarray, cut: np.ndarray, settings: TreeSettings, step: float) -> np.ndarray:
    """Leaf values from the sums of the last level: a share of the mean residual on each side of the cut."""
    nodes = np.arange(len(sums))
    below = sums[nodes, feature].cumsum(1)
    first = below[nodes, np.minimum(cut, BINS - 1)]
    both = np.stack([first, below[:, -1] - first], 1).reshape(-1, 2)
    value = step * shrunk(both[:, 1] * UNIT, settings.l1) / np.maximum(both[:, 0] + settings.l2, 1e-9)
    return np.rint(value / UNIT).astype(np.int32)


def decide(sums: dict[int, np.ndarray], growing: dict[int, Growing], level: int) -> list[tuple]:
    """(tree, feature, cut, leaf) of the trees whose sums these are; the leaf values are None above a tree's last level."""
    out = []
    for k, s in sums.items():
        g = growing[k]
        feature, cut = best_splits(s, g.settings)
        out.append((k, feature, cut, leaf_values(s, feature, cut, g.settings, g.step) if level + 1 == g.settings.depth else None))
    return out


def grow_round(state: RDD, models: list[Model], columns: list[np.ndarray], active: list[int]) -> list[tuple[int, Tree]]:
    """The next trees of the active models, one aggregation for each level."""
    growing: dict[int, Growing] = {}
    for m in active:
        s, done = models[m].settings, len(models[m].trees)
        count = min(s.trees_per_round, s.trees - done)
        for number in range(done, done + count):
            empty = Tree(np.zeros((1 << s.depth) - 1, np.uint8), np.full((1 << s.depth) - 1, BINS, np.uint8), np.zeros(1 << s.depth, np.int32))
            growing[len(growing)] = Growing(m, columns[m], models[m].fold, s, s.seed + number, s.step_size / count, empty)
    grown = [(g.model, g.tree) for g in growing.values()]
    tasks = -(-len(growing) // TREES_PER_TASK)
    parents = None
    level = 0
    while growing:
        # Rows of a node that is not split all go to its first child.
        sums = state.mapPartitions(partial(level_sums, growing=growing, level=level)).partitionBy(tasks, int).mapPartitions(added)
        if parents:
            sums = sums.zip(parents).map(with_sisters)
        sums.persist(StorageLevel.MEMORY_AND_DISK)
        at = (1 << level) - 1
        for k, feature, cut, leaf in sums.flatMap(partial(decide, growing=growing, level=level)).collect():
            tree = growing[k].tree
            tree.feature[at:2 * at + 1], tree.cut[at:2 * at + 1] = feature, cut
            if leaf is not None:
                tree.leaf[:] = leaf
                del growing[k]
        if parents:
            parents.unpersist()
        parents = sums
        level += 1
    if parents:
        parents.unpersist()
    return grown


def unpack(row, models: list[Model], columns: list[np.ndarray]) -> Block:
    """A stored block with the residuals of the models as they are now."""
    label = np.frombuffer(row["label"], np.int32)
    bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label))
    residual = np.stack([label - np.int32(m.base) for m in models])
    block = Block(bins, np.frombuffer(row["draw"], np.uint32), np.frombuffer(row["fold"], np.uint8), residual)
    return subtract(block, [(k, columns[k], t) for k, m in enumerate(models) for t in m.trees])


def boost(blocks: DataFrame, table_features: list[str], models: list[Model],
          save: Callable[[int, list[Tree]], None] = lambda model, trees: None) -> np.ndarray:
    """Grow all models to their full number of trees; returns squared errors by model and fold.

    ``save`` gets a model's place and new trees after each chunk.  A lost
    executor's rows are made again from the stored blocks and the trees so far.
    The result (model, fold, 2) holds the number of rows and the sum of
    squared errors for each fold.
    """
    columns = [np.array([table_features.index(f) for f in m.features]) for m in models]
    saved = [len(m.trees) for m in models]
    state = blocks.rdd.map(partial(unpack, models=[replace(m, trees=list(m.trees)) for m in models], columns=columns)).persist(
        StorageLevel.MEMORY_AND_DISK)
    stale = None
    while active := [k for k, m in enumerate(models) if len(m.trees) < m.settings.trees]:
        grown = grow_round(state, models, columns, active)
        if stale:
            stale.unpersist()
        for m, tree in grown:
            models[m].trees.append(tree)
        after = partial(subtract, grown=[(m, columns[m], tree) for m, tree in grown])
        stale, state = state, state.map(after).persist(StorageLevel.MEMORY_AND_DISK)
        for k in active:
            done = len(models[k].trees)
            if done - saved[k] >= models[k].settings.chunk_trees or done == models[k].settings.trees:
                save(k, models[k].trees[saved[k]:])
                saved[k] = done
    errors = state.map(fold_errors).treeReduce(np.add)
    if stale:
        stale.unpersist()
    state.unpersist()
    return errors


def fold_errors(block: Block, folds: int = 256) -> np.ndarray:
    """Rows and squared errors (model, fold, 2)."""
    squares = (block.residual * UNIT) ** 2
    return np.stack([np.stack([np.bincount(block.fold, minlength=folds), np.bincount(block.fold, s, folds)], 1) for s in squares])
