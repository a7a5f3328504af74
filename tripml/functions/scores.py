"""Score extraction from prediction vectors or arrays.

Models write a two-element ``[-m, m]`` margin and, when they have one, a
``[1-p, p]`` probability. These columns pull the class-1 element out as a
plain double, taking the first element of a one-element array, so that
evaluation can group and rank by score without shipping vectors anywhere.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_array(c, dtype=None) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if dtype is not None and not isinstance(dtype, T.ArrayType):
        from pyspark.ml.functions import vector_to_array

        return vector_to_array(c)
    return c


def class_one(c, dtype=None) -> Column:
    """Element 1 of an array or ML vector; element 0 when it has one element."""
    a = _as_array(c, dtype)
    return F.when(F.size(a) >= 2, F.get(a, 1)).when(F.size(a) == 1, F.get(a, 0)).cast("double")


def margin(df, col="raw_prediction") -> Column:
    return class_one(col, df.schema[col].dataType)


def probability(df, col="probability") -> Column:
    return class_one(col, df.schema[col].dataType)


def curve_score(df, probability_col="probability", margin_col="raw_prediction") -> Column:
    """Probability of class 1 where the model gives one, else the margin."""
    if probability_col not in df.columns:
        return margin(df, margin_col)
    p = F.col(probability_col)
    return F.when(p.isNotNull(), probability(df, probability_col)).otherwise(margin(df, margin_col))
