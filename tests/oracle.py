"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6) + 0.0)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if hasattr(v, "tolist"):
        return (4, str(v.tolist()))
    if isinstance(v, (list, tuple)):
        return (4, str(list(v)))
    return (5, str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _close(a, b, atol: float) -> bool:
    if a[0] == 2 and b[0] == 2:
        return abs(a[1] - b[1]) <= atol
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, atol: float | None = None) -> int:
    """Same column names and the same multiset of rows (floats to 1e-6).

    With ``atol``, rows are aligned on their non-float values and floats may
    differ by up to ``atol`` (for results rounded at a representation half).
    """
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    assert s_cols == d_cols, f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    if atol is not None:
        def key(r):
            return tuple(v for v in r if v[0] != 2 or float(v[1]).is_integer())

        s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=key)
        d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=key)
        assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
        for a, b in zip(s, d):
            assert all(_close(x, y, atol) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"
        return len(s)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s), sorted(d)
    if s != d:
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        raise AssertionError(
            f"rows differ: spark {len(s)} duckdb {len(d)}\n only spark: {only_s}\n only duckdb: {only_d}"
        )
    return len(s)
