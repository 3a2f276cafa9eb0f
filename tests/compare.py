"""Multiset comparison of a Spark result with rows from DuckDB."""

import datetime
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, float_tol=1e-6):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return
    # Retry with float tolerance by sorting both sides.
    sa = sorted(spark_rows, key=repr)
    sb = sorted(duck_rows, key=repr)
    assert len(sa) == len(sb), f"row counts differ: {len(sa)} vs {len(sb)}; only left {list((a - b).items())[:5]}, only right {list((b - a).items())[:5]}"
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= float_tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
