"""Merkle fingerprints: equal texts, located edits, and likeness."""

from pyspark.sql import functions as F

from ratecast.llm import merkle

LINES = [f"Line {k} tells of thing {k * k}. It has a second sentence of number {k + 7}, too." for k in range(30)]


def compared(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    return df.select("a", "b", merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                     merkle.differing_sections(F.col("a"), F.col("b")).alias("edited")).collect()


def test_equal_texts_only_have_equal_fingerprints(spark):
    texts = [None, "", " ", "\n", "\n\n", "a", "a ", " a", "a\n", "a b", "a  b", "a\tb", "b a", "a. b", "x" * 50_000, "é", "é", "\n".join(LINES), "\n".join(LINES) + "\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", merkle.fingerprint(F.col("t")).alias("f")).collect()
    by_text = {r["t"] or "": r["f"] for r in found}
    assert len(set(by_text.values())) == len(by_text) == len(texts) - 1
    assert len({f[:16] for f in by_text.values()}) == len(by_text)


def test_edits_are_located(spark):
    changed = LINES[:4] + ["Something else."] + LINES[5:]
    inserted = LINES[:10] + ["New line here."] + LINES[10:]
    rows = compared(spark, [("\n".join(LINES), "\n".join(x)) for x in (LINES, changed, inserted)] + [("\n".join(inserted), "\n".join(LINES))])
    assert [r["edited"] for r in rows] == [[], [4], [], [10]]
    assert rows[0]["near"] == 1 and all(0.9 < r["near"] < 1 for r in rows[1:])


def test_likeness_of_other_repeated_and_empty_texts(spark):
    same_word = "word " * 300
    rows = compared(spark, [("\n".join(LINES), "Nothing of this is in the other text. " * 9), (same_word, same_word[:1000] + "new ending of it " * 29),
                            ("", None), ("", "\n"), ("one two three four five six", "one two three four five sxx")])
    assert rows[0]["near"] < 0.05 and 0.6 < rows[1]["near"] < 0.75 and rows[2]["near"] == 1 and rows[3]["near"] == 0 and rows[4]["near"] == 0.5


def test_no_python_runs(spark):
    df = spark.createDataFrame([("a", "b")], "a string, b string")
    plan = df.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
