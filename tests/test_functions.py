"""Column expressions on values made up for the test."""

import pytest
from pyspark.sql import functions as F

from ratecast.functions import columns as c


def test_counting_modes_and_age(spark):
    df = spark.createDataFrame([("2015, 2016, 2020", "a20b, cd, ef", "2015-09-28"),
                                ("None", "None", "2015-09-28 10:11:12"),
                                ("", "", None)], "elite string, friends string, since string")
    rows = df.select(c.count_20(F.col("elite")).alias("e20"), c.comma_tokens(F.col("elite")).alias("et"),
                     c.count_20(F.col("friends")).alias("f20"), c.comma_tokens(F.col("friends")).alias("ft"),
                     c.account_age(F.col("since")).alias("age")).collect()
    assert (rows[0]["e20"], rows[0]["et"], rows[0]["f20"], rows[0]["ft"]) == (4, 3, 1, 3)
    assert rows[0]["age"] == pytest.approx(6.261465, abs=1e-6)
    assert (rows[1]["e20"], rows[1]["et"]) == (0, 1)
    assert rows[1]["age"] == pytest.approx(6.261465, abs=1e-6)
    assert rows[2]["et"] == 1 and rows[2]["age"] is None


def test_map_total(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},), ({},), (None,)], "m map<string,bigint>")
    assert [r[0] for r in df.select(c.map_total(F.col("m"))).collect()] == [3, 0, None]


def test_clamp_and_band(spark):
    df = spark.createDataFrame([(0.4,), (3.2,), (5.7,), (2.5,), (2.75,), (2.76,), (None,)], "x double")
    got = df.select(c.clamp(F.col("x")).alias("c"), c.snap_band(F.col("x")).alias("s")).collect()
    assert [r["c"] for r in got] == [1.0, 3.2, 5.0, 2.5, 2.75, 2.76, None]
    assert [r["s"] for r in got] == [0.4, 3.2, 5.7, 2.0, 2.0, 2.76, None]


def test_parse_stars(spark):
    df = spark.createDataFrame([("4",), ("4.5",), ("4.",), (".5",), ("5.0",), ("5.01",), ("1e0",)], "s string")
    assert [r[0] for r in df.select(c.parse_stars(F.col("s"))).collect()] == [4.0, 4.5, None, None, 5.0, None, None]
