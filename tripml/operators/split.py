"""Train/test splits of the feature table.

* ``hash_split``: membership is a pure function of the trip key, so it is the
  same under any partitioning, row order, retry or rerun, and equal keys always
  land together. It adds one column and never shuffles.
* ``random_split``: per-row Bernoulli draw under a seed, as MLlib's
  ``randomSplit`` does; membership depends on partitioning.
* ``stratified_split``: each class sends exactly the first floor(train * n)
  rows, in seeded-digest order, to training. Exact ranks are computed with
  range offsets instead of one window over a whole class (see below).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripml.functions.trips import hash_bucket, key_digest
from tripml.operators.joins import join_null_safe
from tripml.schema import LABEL, TRIP_KEY


def hash_split(df: DataFrame, train: float = 0.8, seed: int = 42, keys=TRIP_KEY,
               n_buckets: int = 10000, bucket_col: str = None) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded MD5 bucket of the key."""
    bucket = hash_bucket(seed, keys, n_buckets)
    out = df
    if bucket_col:
        out = out.withColumn(bucket_col, bucket)
        bucket = F.col(bucket_col)
    cut = int(round(train * n_buckets))
    return out.withColumn("split", F.when(bucket < cut, "train").otherwise("test"))


def random_split(df: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` from an independent seeded uniform draw per row."""
    return df.withColumn("split", F.when(F.rand(seed) < train, "train").otherwise("test"))


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42, keys=None) -> DataFrame:
    """Add ``split``: by seeded key hash when ``keys`` are given (reproducible under
    any partitioning), else by a seeded per-row draw."""
    if keys:
        return hash_split(df, train=train, seed=seed, keys=keys)
    return random_split(df, train=train, seed=seed)


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Rows per split and their share of all rows, in percent."""
    counts = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0))))


def class_distribution_by_split(split_df: DataFrame, label=LABEL) -> DataFrame:
    """Rows per (split, label) and their share of the split, in percent."""
    counts = split_df.groupBy("split", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def stratified_split(df: DataFrame, label=LABEL, train: float = 0.8, seed: int = 42, keys=TRIP_KEY,
                     n_ranges_hex: int = 3, block: int = 10_000) -> DataFrame:
    """Add ``split`` so that each class sends exactly floor(train * n_class) rows to training.

    Rows of a class are ordered by the hex digest of '<seed>:<key>', then by the
    other columns. Ranks come from prefix counts without a window over a class:

    1. identical rows collapse into one group with a count (map-side combined,
       so a key repeated a billion times is one row from here on);
    2. groups fall into 16^n_ranges_hex ranges by the leading digest digits
       (uniform, because the digest is), range totals give each range's offset,
       and a window inside each (class, range) ranks groups;
    3. the first k copies of a group go to training, as far as the class cut reaches. Copies
       are identical, so rows are made from the groups again, not joined back: a group of
       more than ``block`` copies as blocks that are dealt out over the cluster first.

    Grouping makes -0.0 of a floating-point column 0.0.
    """
    others = [c for c in df.columns if c != label]
    ordered = [F.col(c) for c in others]
    digest = key_digest(seed, keys)
    group_cols = [label, "_digest", *others]
    groups = df.withColumn("_digest", digest).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_m"))
    groups = groups.withColumn("_range", F.substring("_digest", 1, n_ranges_hex))

    totals = groups.groupBy(label, "_range").agg(F.sum("_m").alias("_r_rows"))
    w_class = Window.partitionBy(label).orderBy("_range")
    offsets = totals.select(
        label,
        "_range",
        F.coalesce(F.sum("_r_rows").over(w_class.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_r_off"),
        F.sum("_r_rows").over(Window.partitionBy(label)).alias("_n_class"),
    )
    w_range = Window.partitionBy(label, "_range").orderBy("_digest", *ordered).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = groups.withColumn("_before_in_range", F.coalesce(F.sum("_m").over(w_range), F.lit(0)))
    ranked = join_null_safe(ranked, offsets, [label, "_range"])
    ranked = ranked.select(
        *group_cols,
        "_m",
        (F.col("_r_off") + F.col("_before_in_range")).alias("_before"),
        F.floor(F.col("_n_class") * F.lit(train)).cast("bigint").alias("_cut"),
    )
    # Number of copies of each group that go to training.
    ranked = ranked.withColumn(
        "_k", F.greatest(F.lit(0), F.least(F.col("_m"), F.col("_cut") - F.col("_before")))
    ).withColumn("_first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_m") - 1, F.lit(block).cast("bigint"))))

    large = ranked.where(F.col("_m") > block).repartition("_digest", "_first")
    blocks = ranked.where(F.col("_m") <= block).unionByName(large)
    last = F.least(F.col("_first") + block, F.col("_m")) - 1
    copies = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_first"), last)))
    return copies.select(*df.columns, F.when(F.col("_copy") < F.col("_k"), "train").otherwise("test").alias("split"))


def split_leakage(split_df: DataFrame, keys=TRIP_KEY) -> DataFrame:
    """Trip keys whose rows fall in both the training and the test set, with the
    rows on each side. A key-hash split never leaks; a per-row split can."""
    return (
        split_df.groupBy(*keys)
        .agg(F.count_if(F.col("split") == "train").alias("n_train"),
             F.count_if(F.col("split") == "test").alias("n_test"))
        .where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    )
