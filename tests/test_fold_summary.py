"""Summaries over folds where a model or a sale is missing, worked by hand."""

import datetime as dt
import math

from shelfcast.operators.evaluation import validation_summary, weighted_rmsle

FIRST, SECOND = dt.date(2017, 6, 28), dt.date(2017, 7, 14)


def test_a_model_without_pairs_keeps_its_row(spark):
    scores = spark.createDataFrame(
        [("a", FIRST, 0.2, 0.1, "ok"), ("a", SECOND, 0.4, 0.3, "ok"), ("b", FIRST, None, None, "no_pairs")],
        "model string, cutoff date, wape double, bias double, status string").selectExpr(
        "*", "wape as mae", "wape as rmsle", "wape as promo_wape")
    found = {r.model: r for r in validation_summary(scores, [FIRST, SECOND]).collect()}
    assert (found["a"].n_folds, round(found["a"].mean_wape, 9), round(found["a"].mean_bias, 9)) == (2, 0.3, 0.2)
    assert found["b"].n_folds == 0 and found["b"].mean_wape is None


def test_predictions_without_known_sales_count_in_the_family_total(spark):
    day = dt.date(2017, 7, 1)
    scored = spark.createDataFrame(
        [("a", FIRST, day, "DAIRY", 5.0, 4.0), ("a", FIRST, day, "DAIRY", None, 3.0), ("a", FIRST, day, "DAIRY", 9.0, None)],
        "model string, cutoff date, date date, family string, actual double, prediction double")
    weights = spark.createDataFrame([("DAIRY", 2.0)], "family string, family_weight double")
    found = weighted_rmsle(scored, weights).first().weighted_rmsle
    assert math.isclose(found, math.log(8.0) - math.log(6.0))
