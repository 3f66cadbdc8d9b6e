"""Switch scoring to another score card and back.

Which version counts is one numbered record in a registry folder. A switch adds a record in one step, so a job that starts
at any moment finds exactly one active version. Until the first switch it is the version marked active in
``model_versions``. Jobs find the folder in the session setting ``termwise.versions.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.operators.scorecard import Scorecard
from termwise.plans.panel import feature_rows
from termwise.plans.scoring import REGISTRY_SETTING, active_card
from termwise.session import checkpoint_root, work_path
from termwise.sources.numbered import add_record
from termwise.sources.tables import read_table


def switch_version(spark: SparkSession, data_dir: str, registry_dir: str, target: str) -> None:
    """Make ``target`` the active version; an unknown one, or one without weights, is refused and nothing changes."""
    for table in ("model_versions", "model_weights"):
        if read_table(spark, data_dir, table).where(F.col("model_version") == target).isEmpty():
            raise ValueError(f"version {target!r} has no row in {table}")
    marked = active_card(spark, data_dir, registry_dir).version

    def change(newest: dict | None) -> dict:
        return {"model_version": target, "previous": newest or {"model_version": marked, "previous": None}}

    add_record(spark, registry_dir, change)


def undo_switch(spark: SparkSession, registry_dir: str) -> str:
    """Go back to the version that was active before the last switch, and return it."""

    def change(newest: dict | None) -> dict:
        if not newest or not newest["previous"]:
            raise ValueError(f"no switch to undo in {registry_dir}")
        return newest["previous"]

    return add_record(spark, registry_dir, change)[1]["model_version"]


def newest_other_version(versions: DataFrame, active: Scorecard) -> str | None:
    """The version trained last among those not in use; the greatest name if several were trained at once."""
    others = versions.where(F.col("model_version") != active.version)
    newest = others.orderBy(F.desc("trained_at"), F.desc("model_version")).select("model_version").first()
    return newest[0] if newest else None


def _scored_with_active(spark: SparkSession, data_dir: str, rows: DataFrame, step: str) -> DataFrame:
    card = active_card(spark, data_dir)
    tiers = [F.count_if(F.col("risk_category") == tier).alias(tier) for tier in ("low", "medium", "high")]
    summary = card.score(rows).agg(F.count("*").alias("n"), F.avg("risk_probability").alias("mean_risk"), *tiers)
    return summary.select(F.lit(step).alias("step"), F.lit(card.version).alias("model_version"), "*")


def version_switch(spark: SparkSession, data_dir: str, target: str | None = None, registry_dir: str | None = None) -> DataFrame:
    """Score everyone in the latest term before a switch to ``target``, after it, and after going back.

    Each time the scoring job is told no version and follows the active one. By default the target is the version trained
    last among the others; if there is none, only the first step is returned.
    """
    registry = registry_dir or work_path(spark, "versions")
    checkpoint_root(spark)
    rows = feature_rows(spark, data_dir)
    latest = rows.agg(F.max("term_order")).first()[0]
    rows = rows.where(F.col("term_order") == F.lit(latest)).checkpoint()
    before_setting = spark.conf.get(REGISTRY_SETTING, None)
    spark.conf.set(REGISTRY_SETTING, registry)
    try:
        steps = _scored_with_active(spark, data_dir, rows, "before")
        target = target or newest_other_version(read_table(spark, data_dir, "model_versions"), active_card(spark, data_dir))
        if target is not None:
            switch_version(spark, data_dir, registry, target)
            steps = steps.unionByName(_scored_with_active(spark, data_dir, rows, "switched"))
            undo_switch(spark, registry)
            steps = steps.unionByName(_scored_with_active(spark, data_dir, rows, "rolled_back"))
    finally:
        if before_setting is None:
            spark.conf.unset(REGISTRY_SETTING)
        else:
            spark.conf.set(REGISTRY_SETTING, before_setting)
    return steps.select("step", "model_version", "n", "mean_risk", "low", "medium", "high")
