"""Jobs that hold the scoring service's traffic against the panel: what became of scored records, and what was sent.

A request names its record as ``student_id:term_id``. Names are compared exactly, so other records, such as those of a
monitoring probe, match no row of the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.operators import metrics, quality
from termwise.plans.panel import feature_rows, labeled_rows
from termwise.plans.requests import current_score_per_record
from termwise.session import checkpoint_root
from termwise.sources.tables import read_table


def record_name() -> Column:
    return F.concat("student_id", F.lit(":"), "term_id")


def outcomes_of_scores(labeled: DataFrame, scores: DataFrame) -> DataFrame:
    """Per term, how the scores of records agree with their labels; a term without scores has null metrics.

    ``labeled`` has one row per student and term with a label, ``scores`` one row per ``record_id``.
    """
    checkpoint_root(labeled.sparkSession)
    sent = scores.select("record_id", F.col("persistence_probability").alias("p"))
    rows = labeled.select("term_order", F.col(spec.LABEL).cast("int").alias("label"), record_name().alias("name"))
    matched = rows.join(sent, F.col("name") == F.col("record_id"), "left").select("term_order", "label", "p").checkpoint()
    counts = matched.groupBy("term_order").agg(
        F.count("*").alias("labeled_rows"), F.count("p").alias("scored_rows"), F.avg("p").alias("mean_predicted")
    )
    quality_of = metrics.binary_metrics(matched.where("p IS NOT NULL"), "label", "p", ["term_order"])
    return counts.join(quality_of, "term_order", "left").select(
        "term_order",
        "labeled_rows",
        "scored_rows",
        "mean_predicted",
        F.col("positive_rate").alias("observed_rate"),
        "brier_score",
        "roc_auc",
    )


def live_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the current scores of records sent for scoring foretold what happened, per term."""
    return outcomes_of_scores(labeled_rows(spark, data_dir), current_score_per_record(spark, data_dir))


def feature_differences(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Per client and input, how far the values sent are from those of the feature table.

    Each request counts once, however often it was delivered. Numbers differ by their distance, texts by 0 or 1. All
    inputs are aggregated in one pass over the matched requests, and partial results are combined before the shuffle.
    """
    # A record of the panel has a colon in its name; leaving others out early keeps the probe's many rows off the join.
    sent = quality.distinct_requests(requests.where(F.contains("record_id", F.lit(":"))))
    built = features.select(record_name().alias("name"), *[F.col(f).alias(f"built_{f}") for f in spec.REQUEST_FIELDS])
    matched = sent.join(built, F.col("record_id") == F.col("name"))
    texts = {"enrollment_intensity", *spec.CATEGORICAL_FEATURES}
    each = []
    for f in spec.REQUEST_FIELDS:
        if f in texts:
            difference = (F.col(f) != F.col(f"built_{f}")).cast("double")
        else:
            number = F.col(f).cast("double")
            difference = F.when(~F.isnan(number), F.abs(number - F.col(f"built_{f}")))
        each.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.count("*").alias("matched"),
                F.count_if(difference.isNull()).alias("missing"),
                F.avg(difference).alias("mean_difference"),
                F.max(difference).alias("max_difference"),
            )
        )
    return matched.groupBy("client_id").agg(F.array(*each).alias("each")).select("client_id", F.inline("each"))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the features that clients send and the feature table's, to find clients that compute them differently."""
    return feature_differences(read_table(spark, data_dir, "scoring_requests"), feature_rows(spark, data_dir))
