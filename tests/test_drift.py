"""Drift statistics against bins and shares worked out by hand, quantiles against NumPy."""

import datetime as dt
import math
import os

import numpy as np
import pytest


def frame(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "value double")


# 1 to 101: the deciles are 1, 11, 21, ..., 101. So the bins hold 10 values each, the last one 11.
EVEN = range(1, 102)
# 20 values: 11 in the first bin, 4 in the second (11 is its lower edge), none in seven, 5 in the last.
UNEVEN = [-5] + [3] * 10 + [11, 12, 20, 20] + [91, 95, 101, 500, 999]
EVEN_TO_UNEVEN = ((11 / 20 - 10 / 101) * math.log((11 / 20) / (10 / 101)) + (4 / 20 - 10 / 101) * math.log((4 / 20) / (10 / 101))
                  + 7 * (1e-6 - 10 / 101) * math.log(1e-6 / (10 / 101)) + (5 / 20 - 11 / 101) * math.log((5 / 20) / (11 / 101)))
# Mostly zeros: the deciles are 0 (eight times), 1, 1 and 3, so the edges are 0, 1 and 3 and there are two bins: below 1, and from 1 on.
TIED = [0] * 31 + [1] * 9 + [3]
TIED_TO_HALVES = (1 / 2 - 31 / 41) * math.log((1 / 2) / (31 / 41)) + (1 / 2 - 10 / 41) * math.log((1 / 2) / (10 / 41))


def test_report_rankings_are_complete_and_in_order(spark):
    from shelfcast import jobs

    rows = jobs.report_rankings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    sizes = {}
    for name in ("family_error", "family_uplift", "feature_drift"):
        ranked = sorted((row for row in rows if row.ranking == name), key=lambda row: row.position)
        assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
        order = [(not row.alert, row.value is None, -(row.value or 0), row.item) for row in ranked]
        assert order == sorted(order)
        sizes[name] = len(ranked)
    assert sizes["feature_drift"] == 16 and sizes["family_error"] >= 20
