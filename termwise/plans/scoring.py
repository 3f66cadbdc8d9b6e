"""Scoring jobs: score the feature table with a model version and evaluate, explain and summarise it.

The active version's score card is compiled into column expressions (see
``operators.scorecard``), so scoring adds a projection to the feature plan and
every evaluation is a grouped aggregation over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import round_half_away, sigmoid
from termwise.operators import cohorts, drift, explain, metrics
from termwise.operators.scorecard import Scorecard, active_scorecard, load_scorecards
from termwise.operators.training import fit_platt
from termwise.plans.panel import feature_rows, last_term_order
from termwise.session import work_path
from termwise.sources.numbered import latest_record
from termwise.sources.tables import read_table

SCORED_COLUMNS = (
    "student_id",
    "term_id",
    "term_order",
    "split",
    "persisted_next_term",
    "persistence_probability",
    "risk_probability",
    "risk_category",
    "model_version",
)


#: Session setting that names the folder where switches of the active version are recorded.
REGISTRY_SETTING = "termwise.versions.dir"


def active_card(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> Scorecard:
    """The version last switched to, or the one marked active where no switch is recorded."""
    versions, weights = read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "model_weights")
    registry = registry_dir or spark.conf.get(REGISTRY_SETTING, None)
    switched = latest_record(spark, registry)[1] if registry else None
    if switched:
        versions = versions.withColumn("active", F.col("model_version") == switched["model_version"])
    return active_scorecard(versions, weights)


def scored_features(spark: SparkSession, data_dir: str, card: Scorecard | None = None, labeled_only: bool = True) -> tuple[DataFrame, Scorecard]:
    """Feature rows (labeled only by default) with split, margin, probabilities, tier and version."""
    card = card or active_card(spark, data_dir)
    rows = feature_rows(spark, data_dir)
    if labeled_only:
        rows = rows.where(F.col(spec.LABEL).isNotNull())
    scored = card.score(rows).withColumn("split", card.split()).withColumn("model_version", F.lit(card.version))
    return scored, card


def _test(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "test")


def score_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labeled feature row with the active model's calibrated scores, persisted for the cohort jobs."""
    scored, _ = scored_features(spark, data_dir)
    out = out_dir or work_path(spark, "scored-cohort")
    scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return cohorts.risk_distribution(scored)


def risk_histogram(spark: SparkSession, data_dir: str, n_bins: int = 30) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return drift.equal_width_histogram(scored.select("risk_probability"), "risk_probability", (), n_bins)


def intervention_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return cohorts.intervention_grid(scored, read_table(spark, data_dir, "intervention_scenarios"))


def rejected_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.rejected_scenarios(read_table(spark, data_dir, "intervention_scenarios"))


# -- evaluation on the test split -------------------------------------------------


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overall test-split metrics of the active version, one row per metric, also written as JSON."""
    scored, card = scored_features(spark, data_dir)
    wide = metrics.binary_metrics(_test(scored), spec.LABEL, "persistence_probability")
    long = metrics.metrics_long(wide).select(F.lit(card.version).alias("model_version"), "metric", "value")
    out = out_dir or work_path(spark, f"model-{card.version}")
    long.coalesce(1).write.mode("overwrite").json(f"{out}/evaluation_report")
    return spark.read.schema("model_version string, metric string, value double").json(f"{out}/evaluation_report")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return metrics.classification_report(_test(scored), spec.LABEL, "persistence_probability")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return metrics.calibration_curve(_test(scored), spec.LABEL, "persistence_probability")


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split metrics of the raw sigmoid(margin) and of the calibrated probability."""
    scored, _ = scored_features(spark, data_dir)
    both = _test(scored).select(
        spec.LABEL,
        F.explode(
            F.array(
                F.struct(F.lit("uncalibrated").alias("stage"), sigmoid(F.col("margin")).alias("p")),
                F.struct(F.lit("calibrated").alias("stage"), F.col("persistence_probability").alias("p")),
            )
        ).alias("_s"),
    ).select(spec.LABEL, "_s.stage", "_s.p")
    wide = metrics.binary_metrics(both, spec.LABEL, "p", ["stage"])
    names = ("precision", "recall", "f1", "roc_auc", "average_precision", "brier_score")
    return metrics.metrics_long(wide, ["stage"], names).orderBy(F.desc("stage"), "metric")


def error_analysis(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    y, pred = F.col(spec.LABEL), F.col("persistence_probability") >= threshold
    outcome = (
        F.when((y == 1) & pred, "true_positive")
        .when((y == 0) & ~pred, "true_negative")
        .when((y == 0) & pred, "false_positive")
        .otherwise("false_negative")
    )
    feats = list(spec.ERROR_ANALYSIS_FEATURES)
    wide = _test(scored).groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(f).cast("double")).alias(f) for f in feats]
    )
    long = wide.unpivot(["outcome", "n"], feats, "feature", "mean_value")
    return long.select("outcome", "feature", "n", round_half_away(F.col("mean_value"), 3).alias("mean_value"))


def subgroup_performance(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = spec.PROTECTED_ATTRIBUTES
) -> DataFrame:
    """Test-split metrics per (attribute, value); a one-class slice gets only n and a note."""
    scored, _ = scored_features(spark, data_dir)
    long = _test(scored).select(
        spec.LABEL, "persistence_probability", *[F.col(a).cast("string").alias(a) for a in attributes]
    ).unpivot([spec.LABEL, "persistence_probability"], list(attributes), "attribute", "value_label").where(
        F.col("value_label").isNotNull()
    )
    groups = ["attribute", "value_label"]
    wide = metrics.binary_metrics(long, spec.LABEL, "persistence_probability", groups)
    names = ("n", "positive_rate", "precision", "recall", "f1", "roc_auc", "average_precision", "brier_score")
    diverse = (F.col("tp") + F.col("fn") > 0) & (F.col("tn") + F.col("fp") > 0)
    full = metrics.metrics_long(wide.where(diverse), groups, names).withColumn("note", F.lit(None).cast("string"))
    single = wide.where(~diverse).select(
        *groups,
        F.explode(
            F.array(
                F.struct(F.lit("n").alias("metric"), F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("note")),
                F.struct(
                    F.lit("note").alias("metric"),
                    F.lit(None).cast("double").alias("value"),
                    F.lit("insufficient class diversity").alias("note"),
                ),
            )
        ).alias("_m"),
    ).select(*groups, "_m.metric", "_m.value", "_m.note")
    return full.unionByName(single)


def metrics_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    wide = metrics.binary_metrics(_test(scored), spec.LABEL, "persistence_probability", ["term_order"])
    return wide.select("term_order", "n", "positive_rate", "roc_auc", "brier_score").orderBy("term_order")


def confusion_by_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7)
) -> DataFrame:
    scored, _ = scored_features(spark, data_dir)
    return metrics.confusion_by_threshold(_test(scored), spec.LABEL, "persistence_probability", thresholds)


def version_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the active version's test rows with every version; quality, tier shares and tier agreement."""
    cards = load_scorecards(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "model_weights"))
    active = [c for c in cards.values() if c.active]
    if len(active) != 1:
        raise ValueError("expected exactly one active model version")
    act = active[0]
    rows = feature_rows(spark, data_dir).where(
        F.col(spec.LABEL).isNotNull() & (F.col("term_order") > act.validation_max_term_order)
    )
    per_version = []
    for name, card in sorted(cards.items()):
        m = card.margin()
        p = card.calibrated(m)
        per_version.append(F.struct(F.lit(name).alias("model_version"), p.alias("p"), card.tier(F.lit(1.0) - p).alias("tier")))
    act_tier = act.tier(F.lit(1.0) - act.calibrated(act.margin()))
    long = rows.select(spec.LABEL, act_tier.alias("_active_tier"), F.explode(F.array(*per_version)).alias("_v")).select(
        spec.LABEL, "_active_tier", "_v.model_version", "_v.p", "_v.tier"
    )
    quality = long.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("p") - F.col(spec.LABEL).cast("double"), 2)).alias("brier_score"),
        F.avg((F.col("tier") == "low").cast("double")).alias("share_low"),
        F.avg((F.col("tier") == "medium").cast("double")).alias("share_medium"),
        F.avg((F.col("tier") == "high").cast("double")).alias("share_high"),
        F.avg((F.col("tier") == F.col("_active_tier")).cast("double")).alias("tier_agreement"),
    )
    ranking = metrics.ranking_metrics(long, spec.LABEL, "p", ["model_version"]).select("model_version", "roc_auc")
    return quality.join(ranking, "model_version", "left").select(
        "model_version", "n", "roc_auc", "brier_score", "share_low", "share_medium", "share_high", "tier_agreement"
    ).orderBy("model_version")


# -- explanations -------------------------------------------------------------------


def background_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    rows = feature_rows(spark, data_dir).where(
        F.col(spec.LABEL).isNotNull() & (F.col("term_order") <= spec.TRAIN_MAX_TERM_ORDER)
    )
    return explain.background_sample(rows, n)


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.linear_contributions(feature_rows(spark, data_dir), active_card(spark, data_dir))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    card = active_card(spark, data_dir)
    rows = feature_rows(spark, data_dir).where(
        F.col(spec.LABEL).isNotNull() & (F.col("term_order") > card.validation_max_term_order)
    )
    return explain.global_importance(rows, card)


def permutation_contributions(spark: SparkSession, data_dir: str, background_rows: int = 100) -> DataFrame:
    """Permutation Shapley values of the active model's calibrated probability for every test row.

    The background is the reproducible training sample; each test row costs
    2 x 22 x ``background_rows`` model evaluations, done as matrices of running sums.
    """
    card = active_card(spark, data_dir)
    rows = feature_rows(spark, data_dir)
    train = rows.where(F.col(spec.LABEL).isNotNull() & (F.col("term_order") <= card.train_max_term_order))
    inputs = spec.MODEL_INPUTS
    background = [r.asDict() for r in explain.background_sample(train, background_rows, columns=inputs).collect()]
    test = rows.where(F.col(spec.LABEL).isNotNull() & (F.col("term_order") > card.validation_max_term_order))
    return explain.permutation_contributions(test, background, inputs, card.parts, card.probability_of_sum, additive=True)


def additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.additivity_check(feature_rows(spark, data_dir), active_card(spark, data_dir))


def term_risk_roster(spark: SparkSession, data_dir: str, term_order: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Every student enrolled in one term (default the last), scored, with tier and top factors; written out."""
    card = active_card(spark, data_dir)
    term = term_order if term_order is not None else last_term_order(spark, data_dir)
    rows = feature_rows(spark, data_dir).where(F.col("term_order") == term)
    roster = card.score(rows).select(
        "student_id",
        "term_id",
        "program",
        "persistence_probability",
        "risk_probability",
        "risk_category",
        card.top_factors().alias("top_factors"),
    )
    out = out_dir or work_path(spark, f"roster-{term}")
    roster.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- calibration and cut points of the active version -------------------------------------


def _validation_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scorecard]:
    scored, card = scored_features(spark, data_dir)
    return scored.where(F.col("split") == "validation"), card


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sigmoid(a * margin + b) on the active version's validation margins with smoothed targets."""
    rows, _ = _validation_scored(spark, data_dir)
    a, b, n = fit_platt(rows, "margin", spec.LABEL)
    return spark.createDataFrame([(a, b, n)], "a double, b double, n bigint")


def risk_thresholds(spark: SparkSession, data_dir: str, quantiles: tuple[float, float] = (0.6, 0.9)) -> DataFrame:
    rows, _ = _validation_scored(spark, data_dir)
    q = metrics.exact_quantiles(rows.select("risk_probability"), [], "risk_probability", quantiles)
    return q.agg(
        F.max(F.when(F.col("q") == quantiles[0], F.col("quantile"))).alias("low_max"),
        F.max(F.when(F.col("q") == quantiles[1], F.col("quantile"))).alias("medium_max"),
    )


def risk_thresholds_approx(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, float] = (0.6, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantiles with rank error at most n / accuracy, for very large validation sets."""
    rows, _ = _validation_scored(spark, data_dir)
    q = F.percentile_approx(F.col("risk_probability"), F.array(*[F.lit(x) for x in quantiles]), accuracy)
    return rows.agg(q.alias("_q")).select(F.col("_q")[0].alias("low_max"), F.col("_q")[1].alias("medium_max"))
