"""Compare a Spark result with its expected-result SQL run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ratecast" / "plans" / "sql"
TABLES = ["ratings_train", "ratings_holdout", "business", "users", "checkins", "reviews"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def assert_same(spark_df, data_dir: str, name: str, tol: float = 1e-6):
    cols, expected = run_sql(data_dir, expected_sql(name))
    got_rows = [tuple(_norm(r[c]) for c in spark_df.columns) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got_rows) == len(exp_rows), (name, len(got_rows), len(exp_rows))
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (name, g, e)
                if a is not None:
                    assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (name, g, e)
            else:
                assert a == b, (name, g, e)
