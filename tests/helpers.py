"""Row normalization for comparing Spark results with reference results."""

import datetime
import decimal
import math


def norm_value(v, digits=9):
    if v is None or isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits) + 0.0  # -0.0 and 0.0 are one value
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "toArray"):
        return tuple(norm_value(float(x), digits) for x in v.toArray())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, digits=9):
    out = [tuple(norm_value(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
