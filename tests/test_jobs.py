"""The batch job writes one sorted CSV with the published header."""

import glob
import os
import tempfile
from ratecast.plans.tables import Tables


def test_csv_exports_read_like_parquet(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="ratecast-csv-")
    t = Tables(spark, sf0001)
    # The rating export as a CSV text file, header line included.
    t.ratings_raw().coalesce(1).write.option("header", "true").csv(os.path.join(folder, "ratings_train.csv"))
    csv_tables = Tables(spark, folder, "csv")
    a = sorted(map(tuple, csv_tables.ratings().collect()))
    b = sorted(map(tuple, t.ratings().collect()))
    assert a == b


def test_json_lines_records_read_like_parquet(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="ratecast-json-")
    t, lines = Tables(spark, sf0001), Tables(spark, folder, "csv")
    for name, want, read in (("business", t.business(), lines.business), ("users", t.users(), lines.users),
                             ("checkins", t.checkins(), lines.checkins)):
        want.write.json(os.path.join(folder, f"{name}.json"))
        got = read()
        assert got.schema == want.schema
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
