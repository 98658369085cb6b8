"""Compare a Spark result with SQL evaluated by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64").astype("Int64").astype(object)
        elif col.dtype == object:
            out[c] = col.map(_scalar)
        elif pd.api.types.is_float_dtype(col):
            out[c] = pd.Series([None if v is None or math.isnan(v) else float(v) for v in col.astype(object)], index=col.index, dtype=object)
        else:
            out[c] = col.astype(object).where(col.notna(), None)
    return out


def _scalar(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    if isinstance(v, dict):
        return tuple(sorted((k, v[k]) for k in v))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted(v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list:
    norm = _normalise(df)
    return sorted((tuple(r) for r in norm.itertuples(index=False)), key=_sort_key)


def _sort_key(t):
    return tuple((x is None, round(x, 3) if isinstance(x, float) else 0, "" if isinstance(x, float) else str(x)) for x in t)


def assert_same(spark_df, sql: str, data_dir: str):
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), \
            f"first difference: spark {a} vs sql {b}"


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _close(x, y):
    if _missing(x) or _missing(y):
        return _missing(x) and _missing(y)
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y
