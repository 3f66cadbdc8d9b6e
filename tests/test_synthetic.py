"""The simulated panel has the expected averages, passes every check and does not depend on the partitioning."""

from termwise.plans import panel, synthetic
from termwise.session import work_path
from termwise.sources.ingest import read_reviewed_panel
from termwise.sources.tables import read_table
from termwise.operators import quality


def test_averages(spark, small_dir):
    n = 60_000
    rows = synthetic.synthetic_panel(spark, small_dir, n).toPandas()
    assert abs(len(rows) / n - 4.47) < 0.12
    assert abs(rows.is_graduating_term.sum() / n - 0.263) < 0.012 and abs(rows.censored_flag.sum() / n - 0.0525) < 0.006
    assert abs(rows.persisted_next_term.mean() - 0.708) < 0.015
    by_gpa = rows.groupby(rows.term_gpa.clip(upper=3.999).astype(int)).persisted_next_term.mean()
    assert all(abs(a - b) < 0.025 for a, b in zip(by_gpa, (0.239, 0.466, 0.674, 0.831)))
    assert rows.credits_attempted.between(3, 19).all() and rows.term_number.max() <= 16


def test_loader_and_checks_accept_everything(spark, small_dir):
    out = work_path(spark, "panel")
    first = synthetic.synthetic_panel(spark, small_dir, 3000, out_dir=out)
    e, s, t = (read_table(spark, out, name, "csv") for name in ("enrollments", "students", "terms"))
    assert quality.validation_report(e, s, t).where("NOT passed").count() == 0
    assert read_reviewed_panel(spark, out, "csv").rejected_rows().count() == 0
    labels = panel.features.persistence_labels(e, t).withColumnRenamed("persisted_next_term", "derived")
    both = first.join(labels, ["student_id", "term_id"])
    assert both.where("persisted_next_term <=> derived").count() == first.count() == both.count() > 3000
    few = synthetic.synthetic_panel(spark, small_dir, 1000)
    assert sorted(map(str, few.collect())) == sorted(map(str, first.where("student_id <= 'S0000001000'").collect()))
