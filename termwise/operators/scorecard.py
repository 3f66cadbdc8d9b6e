"""Linear score cards: a model version's weights compiled into one Catalyst expression.

A version is an intercept, a Platt map (a, b), two risk cut points and a table of
weights: ``weight * (x - center) / scale`` for a numeric input, or a weight per
known category value. The weights are model state of fixed size (one row per
input or category), so those of the versions needed are read once on the driver and
turned into column expressions; scoring is then a projection that stays inside
whole-stage codegen with no join and no Python.

    margin = intercept + sum of contributions
    p      = 1 / (1 + exp(-(a * margin + b)))      calibrated persistence probability
    risk   = 1 - p
    tier   = low if risk < low_max, medium if risk < medium_max, else high

A feature without a weight row, a category without a weight, or a weight whose
centre or scale is missing contributes 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import sigmoid


@dataclass(frozen=True)
class Scorecard:
    """One model version's linear score card."""

    version: str
    intercept: float
    platt_a: float
    platt_b: float
    low_max: float
    medium_max: float
    train_max_term_order: int
    validation_max_term_order: int
    numeric: dict[str, tuple[float | None, float | None, float]] = field(default_factory=dict)
    categories: dict[str, dict[str, float]] = field(default_factory=dict)
    active: bool = False
    inputs: tuple[str, ...] = spec.MODEL_INPUTS

    # -- contributions -----------------------------------------------------

    def contribution(self, feature: str) -> Column:
        """Log-odds contribution of one input as a non-null double column."""
        return self.contribution_of(feature, F.col(feature))

    def contribution_of(self, feature: str, value: Column) -> Column:
        """Log-odds contribution of ``value`` taken as input ``feature``."""
        if feature in self.numeric:
            center, scale, weight = self.numeric[feature]
            if center is None or scale is None or scale == 0:
                return F.lit(0.0)
            x = value.cast("double")
            return F.coalesce(F.lit(weight) * (x - F.lit(center)) / F.lit(scale), F.lit(0.0))
        if feature in self.categories and self.categories[feature]:
            weights = self.categories[feature]
            lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
            return F.coalesce(lookup[value], F.lit(0.0))
        return F.lit(0.0)

    def contributions(self) -> list[tuple[str, Column]]:
        return [(f, self.contribution(f)) for f in self.inputs]

    def margin(self) -> Column:
        total = F.lit(self.intercept)
        for _, c in self.contributions():
            total = total + c
        return total

    def margin_direct(self) -> Column:
        """The same margin written as intercept - sum(w*center/scale) + sum((w/scale)*x) + category weights.

        An algebraically different form used to check that contributions add up.
        """
        offset = self.intercept
        total: Column | None = None
        for f in self.inputs:
            if f in self.numeric:
                center, scale, weight = self.numeric[f]
                if center is None or scale is None or scale == 0:
                    continue
                offset -= weight * center / scale
                term = F.coalesce(F.col(f).cast("double") * F.lit(weight / scale), F.lit(0.0))
            elif f in self.categories and self.categories[f]:
                term = self.contribution(f)
            else:
                continue
            total = term if total is None else total + term
        return F.lit(offset) + (total if total is not None else F.lit(0.0))

    # -- probabilities and tiers ---------------------------------------------

    def calibrated(self, margin: Column) -> Column:
        return sigmoid(F.lit(self.platt_a) * margin + F.lit(self.platt_b))

    # -- the same model on matrices, for explanations that score many made-up rows ------------

    def encoded(self, feature: str, values: Sequence) -> np.ndarray:
        """Values of one input as floats: numbers as they are (null as NaN), categories as their weight."""
        if feature in self.numeric:
            return np.array([np.nan if v is None else v for v in values], dtype=np.float64)
        weights = self.categories.get(feature, {})
        return np.array([weights.get(v, 0.0) for v in values], dtype=np.float64)

    def _part(self, feature: str, x: np.ndarray) -> np.ndarray:
        if feature not in self.numeric:
            return x
        center, scale, weight = self.numeric[feature]
        if center is None or not scale:
            return np.zeros(len(x))
        return np.nan_to_num(weight * (x - center) / scale, nan=0.0, posinf=np.inf, neginf=-np.inf)

    def parts(self, feature: str, values: Sequence) -> np.ndarray:
        """Log-odds contributions of values of one input."""
        return self._part(feature, self.encoded(feature, values))

    def probability_of_sum(self, contributions: np.ndarray) -> np.ndarray:
        """Calibrated probability of rows from the sums of their contributions."""
        return 1 / (1 + np.exp(-(self.platt_a * (self.intercept + contributions) + self.platt_b)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of encoded rows, whose columns are the inputs in their order."""
        return self.probability_of_sum(sum(self._part(f, rows[:, k]) for k, f in enumerate(self.inputs)))

    def tier(self, risk: Column) -> Column:
        return (
            F.when(risk < F.lit(self.low_max), "low")
            .when(risk < F.lit(self.medium_max), "medium")
            .otherwise("high")
        )

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add margin, persistence_probability, risk_probability and risk_category columns."""
        m = self.margin()
        p = self.calibrated(F.col(f"{prefix}margin"))
        return (
            df.withColumn(f"{prefix}margin", m)
            .withColumn(f"{prefix}persistence_probability", p)
            .withColumn(f"{prefix}risk_probability", F.lit(1.0) - F.col(f"{prefix}persistence_probability"))
            .withColumn(f"{prefix}risk_category", self.tier(F.col(f"{prefix}risk_probability")))
        )

    def contribution_array(self) -> Column:
        """array<struct<feature, contribution, position>> of all inputs in record order."""
        return F.array(
            *[
                F.struct(F.lit(f).alias("feature"), c.alias("contribution"), F.lit(i).alias("position"))
                for i, (f, c) in enumerate(self.contributions())
            ]
        )

    def top_factors(self, k: int = 5) -> Column:
        """Up to k inputs with non-zero contribution, largest magnitude first, ties by record order."""
        return top_factors(self.contribution_array(), k)

    def split(self, order: str = "term_order") -> Column:
        o = F.col(order)
        return (
            F.when(o <= self.train_max_term_order, "train")
            .when(o <= self.validation_max_term_order, "validation")
            .otherwise("test")
        )


def top_factors(contributions: Column, k: int = 5) -> Column:
    """Row-local top-k of a contribution array: no shuffle, no sort of the table."""
    nonzero = F.filter(contributions, lambda e: e["contribution"] != 0)

    def order(left: Column, right: Column) -> Column:
        la, ra = F.abs(left["contribution"]), F.abs(right["contribution"])
        return (
            F.when(la > ra, F.lit(-1))
            .when(la < ra, F.lit(1))
            .when(left["position"] < right["position"], F.lit(-1))
            .when(left["position"] > right["position"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ranked = F.slice(F.array_sort(nonzero, order), 1, k)
    return F.transform(
        ranked,
        lambda e: F.struct(
            e["feature"].alias("feature"),
            F.round(e["contribution"], 4).alias("contribution"),
            F.when(e["contribution"] > 0, F.lit("increases_persistence_likelihood"))
            .otherwise(F.lit("increases_risk"))
            .alias("direction"),
        ),
    )


def load_scorecards(model_versions: DataFrame, model_weights: DataFrame) -> dict[str, Scorecard]:
    """Score cards of the versions given. Only their weights are read: a row per input or category."""
    versions = model_versions.collect()
    weights = model_weights.join(model_versions.select("model_version"), "model_version", "left_semi").collect()
    cards: dict[str, Scorecard] = {}
    for v in versions:
        numeric: dict[str, tuple[float | None, float | None, float]] = {}
        categories: dict[str, dict[str, float]] = {}
        for w in weights:
            if w["model_version"] != v["model_version"]:
                continue
            if w["category"] is None:
                numeric[w["feature"]] = (w["center"], w["scale"], float(w["weight"]))
            else:
                categories.setdefault(w["feature"], {})[w["category"]] = float(w["weight"])
        cards[v["model_version"]] = Scorecard(
            version=v["model_version"],
            intercept=float(v["intercept"]),
            platt_a=float(v["platt_a"]),
            platt_b=float(v["platt_b"]),
            low_max=float(v["low_max"]),
            medium_max=float(v["medium_max"]),
            train_max_term_order=int(v["train_max_term_order"]),
            validation_max_term_order=int(v["validation_max_term_order"]),
            numeric=numeric,
            categories=categories,
            active=bool(v["active"]),
        )
    return cards


def active_scorecard(model_versions: DataFrame, model_weights: DataFrame) -> Scorecard:
    active = list(load_scorecards(model_versions.where("active"), model_weights).values())
    if len(active) != 1:
        raise ValueError(f"expected exactly one active model version, found {len(active)}")
    return active[0]


def with_intensity_flag(requests: DataFrame) -> DataFrame:
    """A scoring request sends intensity as text; the model reads 1 for full_time, else 0."""
    return requests.withColumn(
        "enrollment_intensity_numeric", F.when(F.col("enrollment_intensity") == "full_time", 1).otherwise(0)
    )
