"""Switching the active version: every scoring job follows, bad targets are refused, and a switch can be undone."""

import pytest

from termwise.plans import scoring, version_switch
from termwise.session import work_path


def test_scoring_follows_the_switch_and_back(spark, small_dir):
    before, switched, back = (r.asDict() for r in version_switch.version_switch(spark, small_dir).collect())
    assert (before.pop("step"), switched.pop("step"), back.pop("step")) == ("before", "switched", "rolled_back")
    assert before == back and switched["model_version"] != before["model_version"] and switched["n"] == before["n"]
    assert all(r["low"] + r["medium"] + r["high"] == r["n"] > 0 for r in (before, switched))
    assert spark.conf.get(scoring.REGISTRY_SETTING, None) is None


def test_bad_targets_change_nothing(spark, small_dir):
    registry = work_path(spark, "versions")
    active = scoring.active_card(spark, small_dir).version
    with pytest.raises(ValueError, match="no-such-version"):
        version_switch.switch_version(spark, small_dir, registry, "no-such-version")
    with pytest.raises(ValueError, match="no switch"):
        version_switch.undo_switch(spark, registry)
    assert scoring.active_card(spark, small_dir, registry).version == active
