"""Row-set comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(actual_df, expected: list[dict], columns: list[str] | None = None, limit: int = 5):
    columns = columns or actual_df.columns
    got = rows_of([r.asDict(recursive=True) for r in actual_df.collect()], columns)
    exp = rows_of(expected, columns)
    if got != exp:
        gs, es = set(got), set(exp)
        extra = [r for r in got if r not in es][:limit]
        missing = [r for r in exp if r not in gs][:limit]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected\ncolumns {columns}\n"
            f"unexpected: {extra}\nmissing: {missing}")


def duck_rows(base_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB with every table of ``base_dir`` registered as a view."""
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]
