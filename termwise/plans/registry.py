"""Which model bundle is in use: activate one, score with it, go back to the one before.

A registry folder holds one numbered record per change. Scoring jobs read the newest, so a switch takes effect as a whole
for every job that starts after it, and never halfway through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from termwise.sources.numbered import add_record, latest_record


def roll_back(spark: SparkSession, registry_dir: str) -> str | None:
    """Return to the bundle that was in use before the present one; its version, or None if there was none."""

    def change(newest: dict | None) -> dict:
        if not newest or not newest.get("path"):
            raise ValueError(f"no model is active in {registry_dir}")
        return newest["previous"] or {"path": None, "model_version": None, "previous": None}

    return add_record(spark, registry_dir, change)[1]["model_version"]
