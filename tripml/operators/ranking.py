"""Exact running label counts over distinct scores, without a global window.

ROC curves, precision-recall curves and exact AUC all need, for every distinct
score of a model, how many positives and negatives score at or below it. A
window partitioned only by model would send a whole model's scores to one
task, and one model can hold a third of all rows. Instead:

1. count positives and negatives per (group, score): map-side combined, so
   repeated scores collapse before the shuffle;
2. cut the score axis into ranges at approximate quantiles of the scores
   (one sketch pass; the cut list has a fixed length and is the only thing
   that reaches the driver). Cuts follow the pooled distribution, so a group
   that holds much of the data also gets many ranges;
3. total each (group, range) and turn the totals into range offsets with a
   window over that small table;
4. add a window sum inside each (group, range), whose size is bounded by the
   range, and the range offset.

NaN scores rank above every number, matching Spark's ordering.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripml.operators.joins import join_null_safe

LEAST_RANGES = 256
MOST_BROADCAST_GROUPS = 1000


def range_count(df: DataFrame) -> int:
    """Score ranges for a table: as many as the session has shuffle partitions, 256 at least."""
    return max(LEAST_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def label_counts_by_score(scored: DataFrame, by, score: str = "score", label: str = "label",
                          every_row: bool = False, weight: str = None) -> DataFrame:
    """(by..., score, pos, neg) for rows with a score and a 0/1 label, each counted ``weight`` times if given.

    With ``every_row`` the other rows count too, under a NULL score without positives or
    negatives, so no group is lost."""
    lab = F.col(label)
    usable = F.col(score).isNotNull() & lab.isin(0, 1)
    if every_row:
        scored = scored.withColumn("_key", F.when(usable, F.col(score)))
        key = F.col("_key").alias(score)
    else:
        scored, key = scored.where(usable), F.col(score)
    def count(condition):
        if weight is None:
            return F.count_if(condition)
        return F.sum(F.when(condition, F.col(weight)).otherwise(0))

    return scored.groupBy(*by, key).agg(
        count(usable & (lab == 1)).alias("pos"), count(usable & (lab == 0)).alias("neg"))


def score_cuts(scored: DataFrame, score: str = "score", n_ranges: int = None) -> list:
    """Sorted distinct cut points at approximate quantiles of the score column."""
    n_ranges = n_ranges or range_count(scored)
    relative_error = 1 / (4 * n_ranges)
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = scored.where(F.col(score).isNotNull()).approxQuantile(score, probs, relative_error)
    return sorted({float(c) for c in cuts if c == c and c not in (float("inf"), float("-inf"))})


def score_cuts_for(scored: DataFrame, scores, n_ranges: int = None) -> dict:
    """Cut points for several score columns from one pass over ``scored``."""
    n_ranges = n_ranges or range_count(scored)
    relative_error = 1 / (4 * n_ranges)
    if n_ranges <= 1:
        return {c: [] for c in scores}
    probs = [i / n_ranges for i in range(1, n_ranges)]
    found = scored.approxQuantile(list(scores), probs, relative_error)
    return {c: sorted({float(v) for v in cuts if v == v and v not in (float("inf"), float("-inf"))})
            for c, cuts in zip(scores, found)}


def with_score_range(df: DataFrame, cuts, score: str = "score", out: str = "_range") -> DataFrame:
    """Add the index of the score range; NaN gets the last index."""
    if not cuts:
        return df.withColumn(out, F.when(F.isnan(score), 1.0).otherwise(0.0))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep").transform(df)


def cumulative_label_counts(scored: DataFrame, by, score: str = "score", label: str = "label",
                            n_ranges: int = None, cuts=None, every_row: bool = False, weight: str = None) -> DataFrame:
    """One row per (group, distinct score) with exact running counts.

    Columns: by..., score, pos, neg, pos_le and neg_le (counts at or below the
    score), n_pos and n_neg (group totals), prev_pos and prev_neg (counts at the
    next lower distinct score; NULL for the lowest). ``every_row`` and ``weight``
    are as in :func:`label_counts_by_score`."""
    by = list(by)
    if cuts is None:
        cuts = score_cuts(scored, score, n_ranges)
    counts = label_counts_by_score(scored, by, score, label, every_row, weight)
    counts = with_score_range(counts, cuts, score)

    totals = counts.groupBy(*by, "_range").agg(
        F.sum("pos").alias("_r_pos"),
        F.sum("neg").alias("_r_neg"),
        F.max_by(F.struct("pos", "neg"), F.col(score)).alias("_r_last"),
    )
    w_ranges = Window.partitionBy(*by).orderBy("_range")
    before = w_ranges.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_r_pos").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_r_neg").over(before), F.lit(0)).alias("_neg_off"),
        F.sum("_r_pos").over(Window.partitionBy(*by)).alias("n_pos"),
        F.sum("_r_neg").over(Window.partitionBy(*by)).alias("n_neg"),
        F.lag("_r_last").over(w_ranges).alias("_prev_range_last"),
    )

    w_in = Window.partitionBy(*by, "_range").orderBy(score)
    running = w_in.rowsBetween(Window.unboundedPreceding, 0)
    within = counts.select(
        *by,
        "_range",
        score,
        "pos",
        "neg",
        F.sum("pos").over(running).alias("_pos_cum"),
        F.sum("neg").over(running).alias("_neg_cum"),
        F.lag("pos").over(w_in).alias("_lag_pos"),
        F.lag("neg").over(w_in).alias("_lag_neg"),
    )
    return join_null_safe(within, offsets, [*by, "_range"]).select(
        *by,
        score,
        "pos",
        "neg",
        (F.col("_pos_off") + F.col("_pos_cum")).alias("pos_le"),
        (F.col("_neg_off") + F.col("_neg_cum")).alias("neg_le"),
        "n_pos",
        "n_neg",
        F.coalesce("_lag_pos", F.col("_prev_range_last.pos")).alias("prev_pos"),
        F.coalesce("_lag_neg", F.col("_prev_range_last.neg")).alias("prev_neg"),
    )


def group_cuts(scored: DataFrame, by, score: str = "score", n_ranges: int = 1000) -> DataFrame:
    """(by..., _cuts): each group's own distinct cut points, in blocks of 32, at approximate quantiles.

    Up to a thousand groups the cuts are marked for broadcast, at 8 bytes a cut; beyond that
    the join of the caller is planned by size."""
    number = F.nanvl(score, F.lit(None).cast("double"))
    quantiles = F.percentile_approx(number, [i / n_ranges for i in range(n_ranges + 1)], 10 * n_ranges)
    cuts = scored.groupBy(*by).agg(F.array_sort(F.array_distinct(quantiles)).alias("_all")).select(
        *by, F.transform(F.sequence(F.lit(0), F.greatest(F.size("_all") - 1, F.lit(0)), F.lit(32)),
                         lambda i: F.slice("_all", i + 1, 32)).alias("_cuts"))
    few = cuts.limit(MOST_BROADCAST_GROUPS + 1).collect()
    if len(few) > MOST_BROADCAST_GROUPS:
        return cuts
    return F.broadcast(scored.sparkSession.createDataFrame(few, cuts.schema))


def range_totals(scored: DataFrame, by, score: str = "score", label: str = "label",
                 n_ranges: int = 1000) -> DataFrame:
    """Label counts per (group, score range) with the counts of all lower ranges.

    Ranges follow each group's own scores, so a small group beside a large one is cut as
    finely. A score that is itself a cut has a range of its own: heavy ties stay apart from
    their neighbours. Every group has a row, with zero counts if no row is usable."""
    by = list(by)
    lab, value = F.col(label), F.col(score)
    usable = value.isNotNull() & lab.isin(0, 1)
    ranged = join_null_safe(scored, group_cuts(scored.where(usable), by, score, n_ranges), by, "left")
    block = F.greatest(F.size(F.filter("_cuts", lambda c: c[0] <= value)), F.lit(1))
    inside = F.element_at("_cuts", block)
    place = block * 64 + F.size(F.filter(inside, lambda c: c < value)) + F.size(F.filter(inside, lambda c: c <= value))
    totals = ranged.withColumn("_range", F.when(usable, place)).groupBy(*by, "_range").agg(
        F.count_if(usable & (lab == 1)).alias("pos"), F.count_if(usable & (lab == 0)).alias("neg")
    )
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *by,
        "_range",
        "pos",
        "neg",
        F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(Window.partitionBy(*by)).alias("n_pos"),
        F.sum("neg").over(Window.partitionBy(*by)).alias("n_neg"),
    )
