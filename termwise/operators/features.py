"""Next-term labels and point-in-time features over the entity x period panel.

There are two clocks: ``term_number`` counts the student's own attended terms and
``term_order`` is the calendar. Running features follow the student's rows in
calendar order and run across gaps; adjacency (the label and the prior-term
flag) looks exactly one calendar term away. No feature reads a later term.

Every window here is partitioned by ``student_id`` and ordered by
``term_order``, so running sums, lags, the trailing three-row mean and the
offset RANGE frames plan as one exchange, one sort and one window pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise import spec
from termwise.functions.columns import ratio_or_zero


def _by_student(order: str = "term_order") -> Window:
    return Window.partitionBy("student_id").orderBy(order)


def persistence_labels(enrollments: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per distinct (student_id, term_id) of raw enrollments with a known term.

    Graduating and censored are the largest flags among the key's rows; the label is
    null when either is 1, else 1 when the student has any row at term_order + 1, else 0.
    A return after a gap still gives 0 on the row before the gap. Any stored label is ignored.
    """
    keyed = (
        enrollments.join(terms.select("term_id", "term_order"), "term_id", "inner")
        .groupBy("student_id", "term_id", "term_order")
        .agg(F.max("is_graduating_term").alias("_grad"), F.max("censored_flag").alias("_cens"))
    )
    next_term = _by_student().rangeBetween(1, 1)
    has_next = F.count(F.lit(1)).over(next_term) > 0
    label = F.when((F.col("_grad") == 1) | (F.col("_cens") == 1), F.lit(None)).otherwise(has_next.cast("int"))
    return keyed.select("student_id", "term_id", "term_order", label.cast("int").alias("persisted_next_term"))


def join_loaded(enrollments: DataFrame, students: DataFrame, terms: DataFrame) -> DataFrame:
    """Loaded enrollments with their term_order and their student's attributes (inner joins: orphans drop out)."""
    attrs = students.select(
        "student_id", "program", "entry_type", "age_band", "gender", "first_gen_flag", "distance_from_campus_band"
    )
    return enrollments.join(attrs, "student_id", "inner").join(terms.select("term_id", "term_order"), "term_id", "inner")


def build_feature_table(accepted: DataFrame) -> DataFrame:
    """The 32-column feature table from accepted enrollment rows that carry term_order and student attributes.

    Input rows must be unique per (student_id, term_id); the loader guarantees it.
    """
    w = _by_student()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing3 = w.rowsBetween(-3, -1)
    prev_term = w.rangeBetween(-1, -1)
    next_term = w.rangeBetween(1, 1)
    c = F.col
    cum_att = F.sum(c("credits_attempted").cast("long")).over(running)
    cum_comp = F.sum(c("credits_completed").cast("long")).over(running)
    gpa = c("term_gpa")
    label = F.when(
        (c("is_graduating_term") == 1) | (c("censored_flag") == 1), F.lit(None).cast("int")
    ).otherwise((F.count(F.lit(1)).over(next_term) > 0).cast("int"))
    cols = {
        "enrollment_intensity_numeric": F.when(c("enrollment_intensity") == "full_time", 1).otherwise(0).cast("int"),
        "credit_completion_rate": ratio_or_zero(c("credits_completed"), c("credits_attempted")),
        "cumulative_credits_attempted": cum_att,
        "cumulative_credits_completed": cum_comp,
        "cumulative_credit_completion_rate": ratio_or_zero(cum_comp, cum_att),
        "cumulative_gpa": F.avg(gpa).over(running),
        "gpa_change": F.coalesce(gpa - F.lag(gpa).over(w), F.lit(0.0)),
        "academic_momentum": F.coalesce(gpa - F.avg(gpa).over(trailing3), F.lit(0.0)),
        "cumulative_withdrawals": F.sum(c("courses_withdrawn").cast("long")).over(running),
        "cumulative_repeats": F.sum(c("courses_repeated").cast("long")).over(running),
        "prior_term_enrolled_flag": (F.count(F.lit(1)).over(prev_term) > 0).cast("int"),
        "persisted_next_term": label,
    }
    out = []
    for name in spec.FEATURE_TABLE_COLUMNS:
        out.append(cols[name].alias(name) if name in cols else c(name))
    return accepted.select(*out)


def labeled(features: DataFrame) -> DataFrame:
    """Rows with a next-term label."""
    return features.where(F.col(spec.LABEL).isNotNull())


def split_name(train_max: int, validation_max: int, order: str = "term_order") -> F.Column:
    """train up to train_max, validation up to validation_max, test above."""
    o = F.col(order)
    return F.when(o <= train_max, "train").when(o <= validation_max, "validation").otherwise("test")


def training_rows(features: DataFrame, train_max: int = spec.TRAIN_MAX_TERM_ORDER) -> DataFrame:
    return labeled(features).where(F.col("term_order") <= train_max)


def test_rows(features: DataFrame, validation_max: int = spec.VALIDATION_MAX_TERM_ORDER) -> DataFrame:
    return labeled(features).where(F.col("term_order") > validation_max)


def time_split_counts(
    features: DataFrame,
    train_max: int = spec.TRAIN_MAX_TERM_ORDER,
    validation_max: int = spec.VALIDATION_MAX_TERM_ORDER,
) -> DataFrame:
    """Rows, labeled rows, persisted rows and positive rate per split; all three splits listed."""
    spark = features.sparkSession
    label = F.col(spec.LABEL)
    counts = features.groupBy(split_name(train_max, validation_max).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labeled"),
        F.count_if(label == 1).alias("persisted"),
    )
    names = spark.createDataFrame([("train", 0), ("validation", 1), ("test", 2)], "split string, _pos int")
    return (
        names.join(counts, "split", "left")
        .select(
            "split",
            F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
            F.coalesce("labeled", F.lit(0).cast("long")).alias("labeled"),
            F.coalesce("persisted", F.lit(0).cast("long")).alias("persisted"),
            F.try_divide(F.col("persisted").cast("double"), F.col("labeled").cast("double")).alias("positive_rate"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
