"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("log_events", "song_docs", "log_lines", "song_files")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, exp) -> bool:
    return len(got) == len(exp) and all(
        len(g) == len(e) and all(_same_value(x, y) for x, y in zip(g, e)) for g, e in zip(got, exp)
    )


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalized(tuple(r) for r in df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if not same_rows(got, exp):
        bad = [(g, e) for g, e in zip(got, exp) if not same_rows([g], [e])][:3]
        raise AssertionError(f"rows differ (got, expected): {bad}")
