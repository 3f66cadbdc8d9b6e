"""Keep a published feature table up to date: recompute the students whose rows changed, rewrite the terms that changed.

The table is a folder per term. A numbered record lists the folders that make up the table now. A refresh writes new folders
for the changed terms and then adds one record, so readers see the old table or the new one, and other terms stay as
they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise import spec
from termwise.operators.features import build_feature_table
from termwise.session import work_path
from termwise.sources.numbered import add_record, latest_record

KEY = ("student_id", "term_id")
#: Doubles that differ by no more than this are equal.
TOLERANCE = 1e-9


def _write_terms(rows: DataFrame, table_dir: str) -> dict[str, str]:
    """Write rows to a new folder per term; the folder of each term."""
    out = f"{table_dir}/data-{uuid.uuid4().hex[:12]}"
    rows.repartition("term_order").withColumn("term", F.col("term_order")).write.partitionBy("term").parquet(out)
    orders = rows.sparkSession.read.parquet(out).select("term").distinct().collect()  # a row per term
    return {str(r["term"]): f"{out}/term={r['term']}" for r in orders}


def publish_features(table_dir: str, features: DataFrame) -> None:
    """Write a whole feature table and make it the published one."""
    folders = _write_terms(features, table_dir)
    schema = ", ".join(f"{name} {kind}" for name, kind in features.dtypes)
    add_record(features.sparkSession, f"{table_dir}/_versions", lambda newest: {"schema": schema, "terms": folders})


def published_features(spark: SparkSession, table_dir: str, terms: set[str] | None = None) -> DataFrame:
    """The published feature table, or its rows of some terms."""
    _, newest = latest_record(spark, f"{table_dir}/_versions")
    if newest is None:
        raise ValueError(f"no feature table is published in {table_dir}")
    folders = [path for term, path in newest["terms"].items() if terms is None or term in terms]
    return spark.read.schema(newest["schema"]).parquet(*folders) if folders else spark.createDataFrame([], newest["schema"])


def _fingerprint(columns: list[str]) -> Column:
    """Hash of a row's values; a null counts by its place, which a hash alone would skip."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def changed_students(published: DataFrame, accepted: DataFrame) -> DataFrame:
    """Students whose loaded rows are not those that the published features were made from."""
    loaded = [c for c in spec.FEATURE_TABLE_COLUMNS if c in accepted.columns and c != spec.LABEL]
    rows = [df.select("student_id", _fingerprint(loaded).alias("row")) for df in (published, accepted)]
    # Equal rows cancel out, since each side has a row once.
    return rows[0].unionByName(rows[1]).groupBy("student_id").agg(F.bit_xor("row").alias("rest")).where("rest != 0").select("student_id")


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys at which two feature tables differ: ``change``, ``changed_columns`` and the ``term_orders`` concerned."""

    def differs(name: str) -> Column:
        old, new = F.col(f"b.{name}"), F.col(f"a.{name}")
        if dict(after.dtypes)[name] == "double":
            return ~old.eqNullSafe(new) & F.coalesce(F.abs(old - new) > TOLERANCE, F.lit(True))
        return ~old.eqNullSafe(new)

    names = [c for c in spec.FEATURE_TABLE_COLUMNS if c not in KEY]
    both = before.withColumn("there", F.lit(True)).alias("b").join(
        after.withColumn("there", F.lit(True)).alias("a"), [F.col(f"b.{k}") == F.col(f"a.{k}") for k in KEY], "full"
    )
    change = F.when(F.col("b.there").isNull(), "added").when(F.col("a.there").isNull(), "removed").otherwise("changed")
    columns = F.array_compact(F.array(*[F.when(differs(c), c) for c in names]))
    rows = both.select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in KEY],
        change.alias("change"),
        F.when(change == "changed", columns).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.array_compact(F.array("b.term_order", "a.term_order")).alias("term_orders"),
    )
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def refresh_features(table_dir: str, accepted: DataFrame) -> DataFrame:
    """Bring the published table to what ``accepted``, the loaded rows of a new export, would give if built anew.

    Returns one row per student and term that differs from before: ``change`` (``added``, ``removed`` or ``changed``) and
    the ``changed_columns``. Applying the same export again writes nothing and returns no rows.
    """
    spark = accepted.sparkSession
    work = work_path(spark, "refresh")
    published = published_features(spark, table_dir)
    accepted.write.parquet(f"{work}/accepted")
    accepted = spark.read.parquet(f"{work}/accepted")
    changed_students(published, accepted).write.parquet(f"{work}/students")
    students = spark.read.parquet(f"{work}/students")
    build_feature_table(accepted.join(students, "student_id", "left_semi")).write.parquet(f"{work}/rebuilt")
    rebuilt = spark.read.parquet(f"{work}/rebuilt")
    differences(published.join(students, "student_id", "left_semi"), rebuilt).write.parquet(f"{work}/differences")
    found = spark.read.parquet(f"{work}/differences")

    terms = {str(r[0]) for r in found.select(F.explode("term_orders")).distinct().collect()}  # a row per term
    if terms:
        kept = published_features(spark, table_dir, terms).join(students, "student_id", "left_anti")
        folders = _write_terms(kept.unionByName(rebuilt.where(F.col("term_order").cast("string").isin(*terms))), table_dir)

        def change(newest: dict) -> dict:
            return newest | {"terms": {t: path for t, path in newest["terms"].items() if t not in terms} | folders}

        add_record(spark, f"{table_dir}/_versions", change)
    return found.select(*KEY, "change", "changed_columns")
