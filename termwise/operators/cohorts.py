"""Cohort analytics over the feature table and the scored cohort.

All of these are grouped aggregations with map-side combine; none collects a group.
The intervention arithmetic uses *assumed* participation and effect rates: it is a
what-if calculation on observed attrition, not a causal estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import round_half_away


def dataset_overview(features: DataFrame) -> DataFrame:
    label = F.col(spec.LABEL)
    return features.agg(
        F.count_distinct("student_id").alias("students"),
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labeled"),
        F.avg(label.cast("double")).alias("persistence_rate"),
    )


def distinct_students_approx(features: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct students per program (relative standard deviation ``rsd``) and exact rows."""
    return features.groupBy("program").agg(
        F.approx_count_distinct("student_id", rsd).alias("students"),
        F.count(F.lit(1)).alias("rows"),
    )


def persistence_trend(labeled: DataFrame, min_rows: int = 20) -> DataFrame:
    label = F.col(spec.LABEL)
    return (
        labeled.groupBy("term_number")
        .agg(F.count(F.lit(1)).alias("labeled"), F.count_if(label == 1).alias("persisted"))
        .where(F.col("labeled") >= min_rows)
        .withColumn("persistence_rate", F.col("persisted") / F.col("labeled"))
        .orderBy("term_number")
    )


def bottleneck(labeled: DataFrame, by: str) -> DataFrame:
    """Mean withdrawals and repeats per value of ``by``, long form (by, metric, mean_value)."""
    wide = labeled.groupBy(by).agg(
        F.avg("courses_withdrawn").alias("courses_withdrawn"), F.avg("courses_repeated").alias("courses_repeated")
    )
    return wide.unpivot([by], ["courses_withdrawn", "courses_repeated"], "metric", "mean_value").orderBy(by, "metric")


def persistence_by_subgroup(labeled: DataFrame, attributes: Sequence[str] = spec.PROTECTED_ATTRIBUTES) -> DataFrame:
    """Labeled rows and persistence rate per (attribute, value); null is its own group."""
    long = labeled.select(
        F.col(spec.LABEL).cast("double").alias("_y"),
        *[F.col(a).cast("string").alias(a) for a in attributes],
    ).unpivot(["_y"], list(attributes), "attribute", "value_label")
    return long.groupBy("attribute", "value_label").agg(
        F.count(F.lit(1)).alias("labeled"), F.avg("_y").alias("persistence_rate")
    )


def entry_cohort_retention(features: DataFrame, last_term_order: int) -> DataFrame:
    """Share of each entry cohort enrolled k terms after entry, for k = 0 .. last - entry.

    The entry term comes from a window over the student's rows, which shares the feature
    table's partitioning by student; the (cohort, k) grid is generated per cohort with
    ``sequence`` rather than by pairing tables.
    """
    entry = F.min("term_order").over(Window.partitionBy("student_id"))
    rows = features.select("student_id", "term_order", entry.alias("entry_term_order"))
    enrolled = rows.groupBy("entry_term_order", (F.col("term_order") - F.col("entry_term_order")).alias("k")).agg(
        F.count_distinct("student_id").alias("enrolled")
    )
    cohorts = rows.where(F.col("term_order") == F.col("entry_term_order")).groupBy("entry_term_order").agg(
        F.count_distinct("student_id").alias("cohort_size")
    )
    grid = cohorts.select(
        "entry_term_order",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(last_term_order) - F.col("entry_term_order"))).alias("k"),
    )
    return (
        grid.join(enrolled, ["entry_term_order", "k"], "left")
        .select(
            "entry_term_order",
            "k",
            "cohort_size",
            F.coalesce("enrolled", F.lit(0).cast("long")).alias("enrolled"),
        )
        .withColumn("share", F.col("enrolled") / F.col("cohort_size"))
        .orderBy("entry_term_order", "k")
    )


def student_outcomes(features: DataFrame) -> DataFrame:
    """One outcome per student from the last row of their panel."""
    last = F.max_by(F.struct("is_graduating_term", "censored_flag"), "term_order")
    agg = features.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("terms_attended"),
        F.min("term_order").alias("first_term_order"),
        F.max("term_order").alias("last_term_order"),
        last.alias("_last"),
    )
    outcome = (
        F.when(F.col("_last.is_graduating_term") == 1, "graduated")
        .when(F.col("_last.censored_flag") == 1, "still_enrolled")
        .otherwise("stopped_out")
    )
    return agg.select(
        "student_id",
        "terms_attended",
        "first_term_order",
        "last_term_order",
        (F.col("last_term_order") - F.col("first_term_order") + 1 - F.col("terms_attended")).cast("int").alias("gaps"),
        outcome.alias("outcome"),
    )


def tier_frame(spark) -> DataFrame:
    return spark.createDataFrame([(t, i) for i, t in enumerate(spec.RISK_TIERS)], "risk_category string, _pos int")


def risk_distribution(scored: DataFrame) -> DataFrame:
    """n and observed attrition (1 - mean label) per tier; all three tiers listed."""
    stats = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(spec.LABEL).cast("double")).alias("_rate")
    )
    return (
        tier_frame(scored.sparkSession)
        .join(stats, "risk_category", "left")
        .select(
            "risk_category",
            F.coalesce("n", F.lit(0).cast("long")).alias("n"),
            (F.lit(1.0) - F.col("_rate")).alias("observed_attrition"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def scenario_review(scenarios: DataFrame) -> DataFrame:
    """Each scenario with its reason for rejection (null when valid) and its distinct target tiers."""
    pr, rr = F.col("participation_rate"), F.col("relative_risk_reduction")
    tiers = F.col("target_tiers")
    reason = (
        F.when(pr.isNull() | F.isnan(pr), "participation_rate missing")
        .when((pr < 0) | (pr > 1), "participation_rate outside [0, 1]")
        .when(rr.isNull() | F.isnan(rr), "relative_risk_reduction missing")
        .when((rr < 0) | (rr > 1), "relative_risk_reduction outside [0, 1]")
        .when(tiers.isNull() | (F.size(tiers) == 0), "no target tiers")
        .when(F.size(F.array_except(tiers, F.array(*[F.lit(t) for t in spec.RISK_TIERS]))) > 0, "unknown tier")
    )
    return scenarios.select("*", reason.alias("rejection_reason"), F.array_distinct(tiers).alias("_tiers"))


def intervention_grid(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Expected non-persisting students per targeted tier before and after each valid scenario.

    baseline = n * attrition, scenario = baseline * (1 - participation * reduction),
    retained = baseline - scenario; an 'all' row per valid scenario sums its tier rows.
    Values are rounded to 2 places, half away from zero, after summing. Assumed rates:
    this is arithmetic on observed attrition, not a causal estimate.
    """
    stats = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(spec.LABEL) == 0).alias("_non_persisting")
    )
    valid = scenario_review(scenarios).where(F.col("rejection_reason").isNull())
    targets = valid.select(
        "scenario_id",
        "participation_rate",
        "relative_risk_reduction",
        F.explode("_tiers").alias("risk_category"),
    )
    rows = targets.join(stats, "risk_category", "inner").where(F.col("n") > 0)
    # Decimal arithmetic keeps products, sums and the half-away rounding exact (2003 * 0.075 is 150.225). Rates keep
    # all 17 digits that a double has.
    dec = "decimal(38,17)"
    baseline = F.col("_non_persisting").cast("decimal(17,0)")
    product = F.col("participation_rate").cast("decimal(18,17)") * F.col("relative_risk_reduction").cast("decimal(18,17)")
    effect = (F.lit(1) - product).cast("decimal(19,18)")
    per_tier = rows.select(
        "scenario_id",
        "risk_category",
        "n",
        baseline.cast(dec).alias("baseline_attrition"),
        (baseline * effect).cast(dec).alias("scenario_attrition"),
    ).withColumn("students_retained", (F.col("baseline_attrition") - F.col("scenario_attrition")).cast(dec))
    sums = per_tier.groupBy(F.col("scenario_id").alias("_id")).agg(
        F.sum("n").alias("n"),
        F.sum("baseline_attrition").cast(dec).alias("baseline_attrition"),
        F.sum("scenario_attrition").cast(dec).alias("scenario_attrition"),
        F.sum("students_retained").cast(dec).alias("students_retained"),
    )
    # A scenario whose tiers hold nobody still gets its total, of zero.
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(per_tier.schema[c].dataType).alias(c)
    totals = valid.join(sums, F.col("scenario_id") == F.col("_id"), "left").select(
        "scenario_id",
        F.lit("all").alias("risk_category"),
        *map(zero, ("n", "baseline_attrition", "scenario_attrition", "students_retained")),
    )
    order = F.create_map(*[x for i, t in enumerate((*spec.RISK_TIERS, "all")) for x in (F.lit(t), F.lit(i))])
    return (
        per_tier.unionByName(totals)
        .select(
            "scenario_id",
            "risk_category",
            "n",
            round_half_away(F.col("baseline_attrition"), 2).cast("double").alias("baseline_attrition"),
            round_half_away(F.col("scenario_attrition"), 2).cast("double").alias("scenario_attrition"),
            round_half_away(F.col("students_retained"), 2).cast("double").alias("students_retained"),
        )
        .orderBy("scenario_id", order[F.col("risk_category")])
    )


def rejected_scenarios(scenarios: DataFrame) -> DataFrame:
    return scenario_review(scenarios).where(F.col("rejection_reason").isNotNull()).select(
        "scenario_id", "scenario_name", "rejection_reason"
    )
