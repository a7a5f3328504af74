"""Evaluation of scored rows, for any number of models in one job.

Every operator takes a scored table and ``by`` columns (say ``run_id``) and
returns one result per group, so ten models cost one scan and one set of
shuffles, not ten. Nothing is collected: label and score pairs stay in the
cluster and only per-group results come out.

Conventions: label 1 is the positive class and other labels are ignored;
scores rank ascending, NaN above every number; ties count one half in AUC,
and -0.0 ties with 0.0 (SQL grouping semantics).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripml.operators.ranking import cumulative_label_counts, range_totals

_EXACT = T.DecimalType(38, 0)


def _ratio(num, den):
    """num / den as double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def auc_from_cumulative(cum: DataFrame, by) -> DataFrame:
    """Exact AUC per group: sum over scores of pos * (neg_below + neg / 2) / (P * N).

    Twice the area is a sum of integers, kept as a 38-digit decimal so the
    result is exact and the same under any partitioning."""
    twice = F.col("pos").cast(_EXACT) * (2 * F.col("neg_le") - F.col("neg")).cast(_EXACT)
    agg = cum.groupBy(*by).agg(
        F.sum(twice).alias("_twice_area"),
        F.max("n_pos").alias("n_pos"),
        F.max("n_neg").alias("n_neg"),
    )
    den = 2 * F.col("n_pos").cast(_EXACT) * F.col("n_neg").cast(_EXACT)
    return agg.select(
        *by,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_twice_area").cast("double") / den.cast("double")).alias("auc"),
    )


def auc_roc(scored: DataFrame, by, score: str = "score", label: str = "label",
            n_ranges: int = None, cuts=None, weight: str = None) -> DataFrame:
    """Exact area under the ROC curve per group: (by..., n_pos, n_neg, auc).

    Every group has a row; its AUC is NULL when it lacks a class.

    ``cuts`` are precomputed range cut points (any sorted list gives the same
    exact result; good ones keep ranges even). ``weight`` names a column that says for
    how many rows each one stands."""
    cum = cumulative_label_counts(scored, by, score, label, n_ranges, cuts, every_row=True, weight=weight)
    return auc_from_cumulative(cum, by)


def binned_auc(scored: DataFrame, by, score: str = "score", label: str = "label",
               n_bins: int = 1000) -> DataFrame:
    """AUC from a ROC curve cut at ``n_bins`` quantiles of each group's scores.

    Every group has a row; its AUC is NULL when it lacks a class. Pairs inside one
    bin count one half, which is the trapezoid rule between the bin edges; no window over individual scores is needed."""
    t = range_totals(scored, by, score, label, n_bins)
    twice = F.col("pos").cast(_EXACT) * (2 * F.col("neg_below") + F.col("neg")).cast(_EXACT)
    agg = t.groupBy(*by).agg(F.sum(twice).alias("_twice"), F.max("n_pos").alias("n_pos"),
                             F.max("n_neg").alias("n_neg"))
    den = 2 * F.col("n_pos").cast(_EXACT) * F.col("n_neg").cast(_EXACT)
    return agg.select(
        *by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_twice").cast("double") / den.cast("double")).alias("auc"),
    )


def roc_points(cum: DataFrame, by, score: str = "score") -> DataFrame:
    """ROC points from running counts: one per distinct score, counting rows
    with score >= threshold as predicted positive."""
    tp = F.col("n_pos") - F.col("pos_le") + F.col("pos")
    fp = F.col("n_neg") - F.col("neg_le") + F.col("neg")
    return cum.select(
        *by,
        F.col(score).alias("threshold"),
        _ratio(fp, F.col("n_neg")).alias("fpr"),
        _ratio(tp, F.col("n_pos")).alias("tpr"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.col("pos"),
        F.col("neg"),
        F.col("prev_pos"),
        F.col("prev_neg"),
        F.col("n_pos"),
        F.col("n_neg"),
    )


def roc_curve(scored: DataFrame, by, score: str = "score", label: str = "label",
              drop_intermediate: bool = False, n_ranges: int = None, cuts=None) -> DataFrame:
    """(by..., threshold, fpr, tpr): one point per distinct score plus the origin
    with a NULL threshold.

    With ``drop_intermediate``, a point between two others is dropped when it is
    collinear with them, i.e. when the counts at its score equal the counts at
    the next lower score; the highest and lowest scores are always kept."""
    cum = cumulative_label_counts(scored, by, score, label, n_ranges, cuts)
    pts = roc_points(cum, by, score)
    top = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    if drop_intermediate:
        keep = (
            top
            | F.col("prev_pos").isNull()
            | (F.col("prev_pos") != F.col("pos"))
            | (F.col("prev_neg") != F.col("neg"))
        )
        pts = pts.where(keep)
    # The highest score brings the origin with it.
    point = F.struct("threshold", "fpr", "tpr")
    origin = F.struct(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.select(*by, F.inline(F.when(top, F.array(point, origin)).otherwise(F.array(point))))


def precision_recall_curve(scored: DataFrame, by, score: str = "score", label: str = "label",
                           n_ranges: int = None) -> DataFrame:
    """(by..., threshold, precision, recall) at every distinct score."""
    cum = cumulative_label_counts(scored, by, score, label, n_ranges)
    tp = F.col("n_pos") - F.col("pos_le") + F.col("pos")
    fp = F.col("n_neg") - F.col("neg_le") + F.col("neg")
    return cum.select(
        *by,
        F.col(score).alias("threshold"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, F.col("n_pos")).alias("recall"),
    )


def _hit(prediction: str, label: str):
    return F.coalesce(F.col(prediction).cast("double") == F.col(label).cast("double"), F.lit(False))


def _is(c, v):
    return F.col(c) == F.lit(v)


def confusion_matrix(scored: DataFrame, by, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(by..., tn, fp, fn, tp) from four conditional counts in one aggregation."""
    return scored.groupBy(*by).agg(
        F.count_if(_is(label, 0) & _is(prediction, 0)).alias("tn"),
        F.count_if(_is(label, 0) & _is(prediction, 1)).alias("fp"),
        F.count_if(_is(label, 1) & _is(prediction, 0)).alias("fn"),
        F.count_if(_is(label, 1) & _is(prediction, 1)).alias("tp"),
    )


def accuracy(scored: DataFrame, by, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(by..., n, accuracy): share of rows whose prediction equals the label."""
    hit = _hit(prediction, label)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit.cast("double")).alias("accuracy")
    )


def recall_at_precision(scored: DataFrame, by, least: float, score: str = "score", label: str = "label") -> DataFrame:
    """(by..., recall): the highest recall of any cut-off with a precision of ``least`` or more.

    It is 0 where no cut-off is that precise, and NULL without a positive row."""
    cum = cumulative_label_counts(scored, by, score, label, every_row=True)
    tp = F.col("n_pos") - F.col("pos_le") + F.col("pos")
    fp = F.col("n_neg") - F.col("neg_le") + F.col("neg")
    found = cum.groupBy(*by).agg(F.max(F.when(_ratio(tp, tp + fp) >= least, tp)).alias("tp"), F.max("n_pos").alias("n_pos"))
    return found.select(*by, _ratio(F.coalesce("tp", F.lit(0)), F.col("n_pos")).alias("recall"))


def precision_recall_f1(scored: DataFrame, by, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(by..., precision, recall, f1) of the positive class."""
    cm = confusion_matrix(scored, by, prediction, label)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = cm.select(*by, p.alias("precision"), r.alias("recall"))
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull()
        & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)


DEFAULT_CUTOFFS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def confusion_at_thresholds(scored: DataFrame, by, score: str = "score", label: str = "label",
                            thresholds=DEFAULT_CUTOFFS) -> DataFrame:
    """(by..., threshold, tn, fp, fn, tp), predicting positive when score > threshold.

    All cut-offs come from one aggregation with four conditional counts each,
    unpivoted afterwards; the data is scanned once."""
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col(score) > F.lit(float(t))
        aggs += [
            F.count_if(_is(label, 0) & ~above).alias(f"tn{i}"),
            F.count_if(_is(label, 0) & above).alias(f"fp{i}"),
            F.count_if(_is(label, 1) & ~above).alias(f"fn{i}"),
            F.count_if(_is(label, 1) & above).alias(f"tp{i}"),
        ]
    wide = scored.groupBy(*by).agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                 F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    return wide.select(*by, F.inline(cells))


def majority_class_baseline(scored: DataFrame, by, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy against always predicting the group's majority class."""
    hit = _hit(prediction, label)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(label, 1)).alias("n_pos"),
        F.avg(hit.cast("double")).alias("accuracy"),
    )
    base = F.greatest(F.col("n_pos"), F.col("n") - F.col("n_pos")) / F.col("n")
    return agg.select(
        *by, "n", "n_pos", base.alias("baseline_accuracy"), "accuracy",
        (F.col("accuracy") - base).alias("lift"),
    )


def probability_calibration(scored: DataFrame, by, score: str = "score", label: str = "label",
                            n_bins: int = 10) -> DataFrame:
    """Reliability table: per probability bin [k/n, (k+1)/n), the rows, the mean
    predicted probability and the observed positive rate (p = 1 joins the top
    bin; NaN is not a probability and is skipped)."""
    b = F.least(F.floor(F.col(score) * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        scored.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0, 1))
        .groupBy(*by, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_predicted"),
             F.avg(F.col(label).cast("double")).alias("observed_rate"))
    )


def probability_loss(scored: DataFrame, by, score: str = "score", label: str = "label",
                     eps: float = 1e-15) -> DataFrame:
    """Mean log loss (probabilities clipped to [eps, 1 - eps]) and Brier score;
    NaN probabilities are skipped."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    ll = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return (
        scored.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isin(0, 1))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss"),
             F.avg((F.col(score) - y) * (F.col(score) - y)).alias("brier"))
    )


def cumulative_gains(scored: DataFrame, by, score: str = "score", label: str = "label",
                     n_bins: int = 10, n_ranges: int = None) -> DataFrame:
    """Gains table: rows ranked by descending score fall into n_bins depth bins
    by the share of rows scoring at or above theirs (ties share a bin). Per bin:
    rows, positives, and the cumulative share of all positives captured."""
    cum = cumulative_label_counts(scored, by, score, label, n_ranges)
    n = F.col("n_pos") + F.col("n_neg")
    at_or_above = n - (F.col("pos_le") + F.col("neg_le")) + F.col("pos") + F.col("neg")
    depth = F.ceil(F.lit(n_bins) * at_or_above / n).cast("int")
    tp = F.col("n_pos") - F.col("pos_le") + F.col("pos")
    binned = cum.select(*by, depth.alias("depth_bin"), (F.col("pos") + F.col("neg")).alias("rows"),
                        F.col("pos"), tp.alias("tp"), F.col("n_pos"))
    return binned.groupBy(*by, "depth_bin").agg(
        F.sum("rows").alias("n"), F.sum("pos").alias("n_pos"),
        F.max(F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos"))).alias("gain"),
    )
