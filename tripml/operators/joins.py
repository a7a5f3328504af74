"""Join helpers."""

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping one copy of each key column.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join, so this
    costs the same as a plain equi-join."""
    cols = list(cols)
    r = right.select(*[right[c].alias(f"_r_{c}") for c in cols],
                     *[right[c] for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{c}" for c in cols])
