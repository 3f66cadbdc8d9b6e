"""Audits of the model by protected attribute: what its inputs reveal, and which gaps in quality are more than chance."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.operators import metrics, resampling, training
from termwise.plans.panel import labeled_rows
from termwise.plans.scoring import scored_features
from termwise.session import checkpoint_root

#: Fits that run at once: each is a chain of short jobs that leaves most of the cluster idle.
FITS_AT_ONCE = 4


def proxy_leakage(
    spark: SparkSession,
    data_dir: str,
    train_max: int = spec.TRAIN_MAX_TERM_ORDER,
    validation_max: int = spec.VALIDATION_MAX_TERM_ORDER,
) -> DataFrame:
    """How well the model's inputs tell each value of a protected attribute from the others, on later terms.

    The logistic regression of ``train_logistic`` is fitted to each value found in training rows. A ``roc_auc`` of about
    0.5 means that the inputs reveal nothing. It is null if the test rows lack the value or all others.
    """
    checkpoint_root(spark)
    attributes = spec.PROTECTED_ATTRIBUTES
    rows = labeled_rows(spark, data_dir)
    design = training.fit_design(rows.where(F.col("term_order") <= train_max))
    texts = [F.col(a).cast("string").alias(a) for a in attributes]
    vectors = rows.select("term_order", design.vector().alias("features"), *texts).checkpoint()
    train, test = vectors.where(F.col("term_order") <= train_max), vectors.where(F.col("term_order") > validation_max)

    def per_value(part: DataFrame, count: str) -> DataFrame:
        long = part.select(*attributes).unpivot([], list(attributes), "attribute", "value_label")
        return long.where("value_label IS NOT NULL").groupBy("attribute", "value_label").agg(F.count("*").alias(count))

    values = per_value(train, "train_rows")
    found: dict[str, list] = {}
    for r in values.orderBy("attribute", "value_label").collect():  # a row per value of an attribute
        found.setdefault(r["attribute"], []).append((r["value_label"], r["train_rows"]))
    # With two values, the model of one is that of the other turned round.
    targets = [(a, v, n, sum(m for _, m in vs)) for a, vs in found.items() if len(vs) > 1 for v, n in (vs[:1] if len(vs) == 2 else vs)]

    def fit(target: tuple[str, str, int, int]) -> DataFrame:
        attribute, value, n, total = target
        has = F.col(attribute) == value
        weight = F.when(has, total / (2 * n)).otherwise(total / (2 * (total - n)))
        known = F.col(attribute).isNotNull()
        model = training.fit_logistic(train.where(known).select("features", has.cast("double").alias("label"), weight.alias("weight")))
        scored = model.transform(test.where(known).select("features", has.cast("int").alias("has")))
        return scored.select(F.lit(attribute).alias("attribute"), F.lit(value).alias("value_label"), "has", vector_to_array("probability")[1].alias("p"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scores = list(pool.map(inheritable_thread_target(spark)(fit), targets))
    out = values.join(per_value(test, "test_rows"), ["attribute", "value_label"], "left")
    if not scores:
        auc = spark.createDataFrame([], "attribute string, value_label string, roc_auc double")
    else:
        every = scores[0]
        for more in scores[1:]:
            every = every.unionByName(more)
        auc = metrics.binary_metrics(every, "has", "p", ["attribute", "value_label"]).select("attribute", "value_label", "roc_auc")
        other = {(a, vs[0][0]): vs[1][0] for a, vs in found.items() if len(vs) == 2}
        pairs = spark.createDataFrame([(a, v, o) for (a, v), o in other.items()], "attribute string, value_label string, other string")
        auc = auc.unionByName(auc.join(pairs, ["attribute", "value_label"]).select("attribute", F.col("other").alias("value_label"), "roc_auc"))
    return out.join(auc, ["attribute", "value_label"], "left").select(
        "attribute", "value_label", "train_rows", F.coalesce("test_rows", F.lit(0).cast("long")).alias("test_rows"), "roc_auc"
    )


def subgroup_gap_intervals(spark: SparkSession, data_dir: str, draws: int = 2000, seed: int = spec.SEED) -> DataFrame:
    """Each protected group's gap in ROC-AUC to the rest of the test rows, with a 95 % interval over redrawn students."""
    scored, _ = scored_features(spark, data_dir)
    test = scored.where(F.col("split") == "test")
    return resampling.gap_intervals(test, spec.PROTECTED_ATTRIBUTES, spec.LABEL, "persistence_probability", "student_id", draws, seed)
