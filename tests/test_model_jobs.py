"""Jobs that save, reload, compare and retrain models, with a search of one trial per family."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from termwise.plans import  service_quality


def test_a_client_that_sends_the_table_differs_nowhere(spark, small_dir):
    features = service_quality.feature_rows(spark, small_dir).cache()
    sent = features.withColumn("record_id", F.concat("student_id", F.lit(":"), "term_id")).withColumn("client_id", F.lit("c"))
    sent = sent.withColumn("request_id", F.monotonically_increasing_id())
    rows = service_quality.feature_differences(sent.union(sent), features).collect()
    assert len(rows) == 21 and {r["matched"] for r in rows} == {features.count()}
    assert all(r["missing"] == 0 and r["mean_difference"] == 0 and r["max_difference"] == 0 for r in rows)


def test_terms_without_scores_have_null_metrics(spark):
    labeled = spark.createDataFrame([("a", "t", 1, 1), ("b", "t", 1, 0), ("a", "u", 2, 1)], "student_id string, term_id string, term_order int, persisted_next_term int")
    scores = spark.createDataFrame([("a:t", 0.8), ("b:t", 0.4), ("probe", 0.1)], "record_id string, persistence_probability double")
    first, second = service_quality.outcomes_of_scores(labeled, scores).orderBy("term_order").collect()
    assert (first["labeled_rows"], first["scored_rows"], first["observed_rate"], first["roc_auc"]) == (2, 2, 0.5, 1.0)
    assert math.isclose(first["mean_predicted"], 0.6) and math.isclose(first["brier_score"], 0.1)
    assert tuple(second) == (2, 1, 0, None, None, None, None)
