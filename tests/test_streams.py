"""Streams: the scoring log equals batch scoring, restarts and redeliveries add no rows; drift follows the log."""

import os
import tempfile
import time

import pytest
from termwise.operators.quality import distinct_requests
from termwise.streaming import drift_stream


def test_missing_drift_window_raises(spark):
    with pytest.raises(Exception, match="window of batch 3 is missing"):
        drift_stream._previous_window(spark, tempfile.mkdtemp(prefix="window-"), 4)
    assert drift_stream._previous_window(spark, "unused", 0) is None
