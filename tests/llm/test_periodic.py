"""Runs of repeated words equal those found by trying every period at every place."""

import random

from pyspark.sql import functions as F

from ratecast.llm import periodic


def by_hand(words):
    """(start, period, length) of all runs."""
    out, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                block = words[start:start + period]
                if not any(period % d == 0 and block == block[:d] * (period // d) for d in range(1, period)):
                    out.append((start, period, length))
            start = max(end, start) + 1
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice([5, 60, 700]):
        block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40, 64]))]
        words += (block * rng.choice([1, 1, 2, 4, 5, 9]))[:rng.choice([10_000, 7, 130])]
    return words


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, period string").repartition(3)
    got = periodic.periodic_runs(spark, df).collect()
    return {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in got}, got


def test_equals_trying_everything(spark):
    texts = {k: made_up(k) for k in range(300)}
    got, _ = found(spark, [(k, " ".join(w), "clash", "clash") for k, w in texts.items()])
    want = {k: runs for k, w in texts.items() if (runs := by_hand(w))}
    assert len(want) > 100 and got == want


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a a a a a"), (5, "a\na\ta  a\x0ba a"), (6, "é " * 9), (7, "a a " * 6), (8, "x " * 20_000),
            (9, "same row " * 4), (9, "same row " * 4), (None, "no id " * 5), (10, "other text " * 4), (10, "and " * 7)]
    got, all_rows = found(spark, [(i, t, "", "") for i, t in rows])
    assert {k: v for k, v in got.items() if k != 10} == {5: [(0, 1, 6)], 6: [(0, 1, 9)], 7: [(0, 1, 6)], 8: [(0, 1, 20_000)], 9: [(0, 2, 8)], None: [(0, 2, 10)]}
    assert sorted(len(r["runs"]) for r in all_rows if r["doc_id"] == 10) == [1, 1] and len(all_rows) == 8
    assert found(spark, [])[0] == {}


def test_only_the_first_period_stays(spark):
    text = "start " + "one two three " * 5 + "end"
    runs = F.array(F.struct(F.lit(1).alias("start"), F.lit(3).alias("period"), F.lit(15).alias("length")))
    kept = spark.createDataFrame([(text,)], "text string").select(periodic.collapsed(periodic.words(F.col("text")), runs)).first()[0]
    assert " ".join(kept) == "start one two three end"
