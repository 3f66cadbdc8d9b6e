"""Binary classification metrics, exact and grouped, computed as distributed aggregations.

The positive class is "persisted" (label 1) and the prediction is ``p >= threshold``.
Every function takes optional group columns, so the same code gives overall,
per-subgroup, per-term and per-model metrics.

Ranking metrics need running sums over the scores in order. A window over all
scores would run in one task, so the running sum is split by score: rows are
first reduced to distinct (group, score) counts, each group is cut into ranges
with about equally many scores (see ``value_ranges``),
per-range totals give each range its offset, and each range then sums its own
scores. The result is exact; ties in the score count half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwise.functions.columns import ratio_or_zero

#: Running sums are split into ranges of about so many distinct values.
VALUES_PER_RANGE = 50_000
#: Values of each range that are looked at to find the borders.
SAMPLES_PER_RANGE = 64
_ALL = "_all_rows"


def _keys(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _drop_all(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return df if groups else df.drop(_ALL)


def with_rates(df: DataFrame) -> DataFrame:
    """Add precision, recall and f1 (0 on a zero denominator) from tn, fp, fn, tp columns."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return (
        df.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", ratio_or_zero(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def score_counts(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    """Distinct (group, score) with the number of positive and negative rows at that score."""
    y = F.col(label)
    return df.groupBy(*groups, score).agg(
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
    )


def value_ranges(counts: DataFrame, groups: Sequence[str], order: str, values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Add ``_bucket``, which grows with ``order``, so that each bucket of a group holds about ``values_per_range`` values.

    ``counts`` holds one row per group and value. Borders are taken from a sample of the values, which a hash of the value
    draws: outliers and crowded values so change nothing, a small group is one bucket, and a task that runs again finds
    the same borders.
    """
    drawn = F.pmod(F.xxhash64(order), F.lit(values_per_range)) < SAMPLES_PER_RANGE
    sample = counts.where(drawn).groupBy(*groups).agg(F.array_sort(F.collect_list(order)).alias("_sample"))
    every = lambda values, step: F.filter(values, lambda _, i: (i + 1) % step == 0)
    borders = sample.select(*groups, every(F.col("_sample"), SAMPLES_PER_RANGE).alias("_borders"))
    borders = borders.withColumn("_step", F.greatest(F.ceil(F.sqrt(F.size("_borders"))), F.lit(1)).cast("int"))
    borders = borders.withColumn("_coarse", every(F.col("_borders"), F.col("_step")))
    # A value's bucket is the number of borders below it, found among every n-th border first.
    below = lambda values: F.size(F.filter(values, lambda border: border < F.col(order)))
    start = below(F.col("_coarse")) * F.col("_step")
    bucket = F.when(F.size("_borders") > 0, start + below(F.slice("_borders", start + 1, F.col("_step"))))
    return counts.join(borders, list(groups), "left").select(*counts.columns, F.coalesce(bucket, F.lit(0)).alias("_bucket"))


def running_sums(
    counts: DataFrame,
    groups: Sequence[str],
    order: str,
    value_cols: Sequence[str],
    values_per_range: int = VALUES_PER_RANGE,
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` over ``order`` within each group, split by value range.

    ``counts`` must hold one row per (group, order value).
    Output adds ``cum_<col>`` for each value column.
    """
    staged = value_ranges(counts, groups, order, values_per_range)
    per_bucket = staged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = staged.join(offsets, [*groups, "_bucket"], "inner")
    return joined.select(
        *counts.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in value_cols],
    )


def ranking_metrics(
    df: DataFrame,
    label: str,
    score: str,
    groups: Sequence[str] = (),
    values_per_range: int = VALUES_PER_RANGE,
    threshold: float = 0.5,
) -> DataFrame:
    """All binary metrics per group from one pass over the rows (labels must be 0 or 1).

    The rows are reduced once to distinct (group, score) counts; confusion counts at
    ``threshold``, the Brier score and the ranking metrics are all sums over that table:

    roc_auc  = sum over scores of pos * (neg below + neg at the score / 2) / (P * N), null with one class
    average_precision = sum over distinct scores, descending, of (pos / P) * precision at that score
    """
    df, keys = _keys(df, groups)
    counts = score_counts(df, label, score, keys)
    cum = running_sums(counts, keys, score, ["pos", "neg"], values_per_range)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    s = F.col(score).cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    neg_below = F.col("cum_neg") - F.col("neg")
    tp_at = F.col("_P") - (F.col("cum_pos") - F.col("pos"))
    fp_at = F.col("_N") - neg_below
    above = s >= F.lit(threshold)
    with_totals = cum.join(totals, keys, "inner")
    out = with_totals.groupBy(*keys).agg(
        F.sum(pos * (neg_below.cast("double") + neg / F.lit(2.0))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, pos * tp_at.cast("double") / (tp_at + fp_at).cast("double")).otherwise(F.lit(0.0))).alias("_ap_num"),
        F.sum(pos * F.pow(s - F.lit(1.0), 2) + neg * F.pow(s, 2)).alias("_sq"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.first("_P").alias("_P"),
        F.first("_N").alias("_N"),
    )
    P, N = F.col("_P").cast("double"), F.col("_N").cast("double")
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    res = out.select(
        *keys,
        (F.col("_P") + F.col("_N")).alias("n"),
        "tn",
        "fp",
        "fn",
        "tp",
        (P / (P + N)).alias("positive_rate"),
        (F.col("_sq") / (P + N)).alias("brier_score"),
        F.when(both, F.col("_auc_num") / (P * N)).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap_num") / P).alias("average_precision"),
    )
    return _drop_all(with_rates(res), groups)


def binary_metrics(
    df: DataFrame,
    label: str,
    prob: str,
    groups: Sequence[str] = (),
    threshold: float = 0.5,
    values_per_range: int = VALUES_PER_RANGE,
) -> DataFrame:
    """n, confusion counts, positive_rate, precision, recall, f1, brier_score, roc_auc, average_precision per group.

    Rows whose label is neither 0 nor 1 are ignored.
    """
    return ranking_metrics(df.where(F.col(label).isin(0, 1)), label, prob, groups, values_per_range, threshold)


METRIC_ORDER = (
    "tn",
    "fp",
    "fn",
    "tp",
    "n",
    "positive_rate",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "average_precision",
    "brier_score",
)


def metrics_long(wide: DataFrame, groups: Sequence[str] = (), metrics: Sequence[str] = METRIC_ORDER) -> DataFrame:
    """(groups..., metric, value) rows from a one-row-per-group metrics table."""
    return wide.select(*groups, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(groups) if groups else [], list(metrics), "metric", "value"
    )


def classification_report(df: DataFrame, label: str, prob: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, f1 and support; then accuracy, macro and weighted averages."""
    y, p = F.col(label), F.col(prob)
    pred = (p >= F.lit(threshold)).cast("int")
    c = df.agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    n = tn + fp + fn + tp

    def cls(name: str, tp_: Column, fp_: Column, fn_: Column, support: Column) -> Column:
        prec = ratio_or_zero(tp_, tp_ + fp_)
        rec = ratio_or_zero(tp_, tp_ + fn_)
        return F.struct(
            F.lit(name).alias("class_name"),
            prec.alias("precision"),
            rec.alias("recall"),
            ratio_or_zero(F.lit(2.0) * prec * rec, prec + rec).alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = c.select(
        cls("did_not_persist", tn, fn, fp, tn + fp).alias("a"),
        cls("persisted", tp, fp, fn, tp + fn).alias("b"),
        ratio_or_zero(tp + tn, n).alias("acc"),
        n.cast("long").alias("n"),
    )
    a, b = F.col("a"), F.col("b")
    wa, wb = a["support"].cast("double"), b["support"].cast("double")
    tot = F.col("n").cast("double")

    def avg_of(field: str, weighted: bool) -> Column:
        if weighted:
            return F.coalesce(F.try_divide(a[field] * wa + b[field] * wb, tot), F.lit(0.0))
        return (a[field] + b[field]) / F.lit(2.0)

    report = rows.select(
        F.array(
            a,
            b,
            F.struct(
                F.lit("accuracy").alias("class_name"),
                F.col("acc").alias("precision"),
                F.col("acc").alias("recall"),
                F.col("acc").alias("f1"),
                F.col("n").alias("support"),
            ),
            F.struct(
                F.lit("macro_avg").alias("class_name"),
                avg_of("precision", False).alias("precision"),
                avg_of("recall", False).alias("recall"),
                avg_of("f1", False).alias("f1"),
                F.col("n").alias("support"),
            ),
            F.struct(
                F.lit("weighted_avg").alias("class_name"),
                avg_of("precision", True).alias("precision"),
                avg_of("recall", True).alias("recall"),
                avg_of("f1", True).alias("f1"),
                F.col("n").alias("support"),
            ),
        ).alias("rows")
    )
    return report.select(F.inline("rows"))


def calibration_curve(df: DataFrame, label: str, prob: str, n_bins: int = 10) -> DataFrame:
    """Quantile-binned reliability curve; bins are right-closed and empty bins are omitted.

    Edges are the 0, 1/n_bins, ..., 1 quantiles of p with linear interpolation (computed by
    ``exact_quantiles``); a row's bin is the number of interior edges strictly below its p.
    """
    qs = [i / n_bins for i in range(n_bins + 1)]
    quantiles = exact_quantiles(df.select(prob), [], prob, qs)
    edges = quantiles.select(
        F.transform(F.array_sort(F.collect_list(F.struct("q", "quantile"))), lambda e: e["quantile"]).alias("e")
    ).scalar()
    p = F.col(prob)
    # The edges enter the plan once, as a column; the interior edges strictly below p are
    # counted with plain comparisons, as a subquery result cannot feed a higher-order function.
    below = F.lit(0)
    for i in range(2, n_bins + 1):
        below = below + F.when(F.element_at(F.col("_edges"), i) < p, 1).otherwise(0)
    binned = df.select(p, F.col(label), edges.alias("_edges")).select(
        below.alias("bin"),
        p.alias("_p"),
        F.col(label).cast("double").alias("_y"),
    )
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_p").alias("mean_predicted"), F.avg("_y").alias("observed_rate"))
        .orderBy("bin")
    )


def confusion_by_threshold(
    df: DataFrame, label: str, prob: str, thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7)
) -> DataFrame:
    """Confusion counts and rates at each threshold, from one pass over the rows."""
    y, p = F.col(label), F.col(prob)
    aggs = []
    for i, t in enumerate(thresholds):
        pred = p >= F.lit(float(t))
        aggs += [
            F.count_if((y == 0) & ~pred).alias(f"tn_{i}"),
            F.count_if((y == 0) & pred).alias(f"fp_{i}"),
            F.count_if((y == 1) & ~pred).alias(f"fn_{i}"),
            F.count_if((y == 1) & pred).alias(f"tp_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tn_{i}").alias("tn"),
                F.col(f"fp_{i}").alias("fp"),
                F.col(f"fn_{i}").alias("fn"),
                F.col(f"tp_{i}").alias("tp"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return with_rates(wide.select(F.inline(rows)))


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    values_per_range: int = VALUES_PER_RANGE,
) -> DataFrame:
    """(groups..., q, quantile) with linear interpolation between order statistics (position q * (n - 1)).

    Exact and distributed: values are reduced to distinct (group, value) counts, ranked by
    range-split running sums, and each distinct value checks which of the few requested
    ranks fall inside its own rank interval, so no task ever holds a whole group.
    """
    v = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    v, keys = _keys(v, groups)
    counts = v.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    cum = running_sums(counts, keys, value, ["c"], values_per_range)
    totals = counts.groupBy(*keys).agg(F.sum("c").alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    ranked = cum.join(totals, keys, "inner").select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        (F.col("cum_c") - F.col("c")).alias("_start"),
        F.col("cum_c").alias("_end"),
        "_n",
        F.explode(qs).alias("q"),
    )
    pos = F.col("q") * (F.col("_n") - 1)
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    holds = lambda r: (F.col("_start") <= r) & (r < F.col("_end"))
    picked = ranked.groupBy(*keys, "q").agg(
        F.max(F.when(holds(lo_rank), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(hi_rank), F.col("_v"))).alias("_hi"),
        F.first(pos - lo_rank).alias("_frac"),
    )
    out = picked.select(*keys, "q", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("quantile"))
    return _drop_all(out, groups)
