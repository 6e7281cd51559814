"""Reconciliation against a dense solution, item shares against SQL, and past views of late sales."""

import datetime as dt
import random

import numpy as np
import pytest

from oracle import compare
from shelfcast import jobs
from shelfcast.operators import point_in_time, reconciliation

DAY = dt.date(2020, 1, 1)


def test_reconciled_equals_dense_least_squares(spark):
    rng = random.Random(3)
    stores = [(1, "Norte", "Azul"), (2, "Norte", "Rojo"), (3, "Sur", "Lima")]  # store 4 is unknown
    series = [(s, f) for s in (1, 2, 3, 4) for f in "ABC" if (s, f) != (2, "B")]
    above = reconciliation.upper_nodes(spark.createDataFrame(series, "store_nbr long, family string"),
                                       spark.createDataFrame(stores, "store_nbr long, state string, city string"))
    members = {}
    for row in above.collect():
        members.setdefault((row.node, row.level, row.key), []).append(series.index((row.store_nbr, row.family)))
    assert len(members) == 1 + 3 + 4 + 4 + 3 and members["state", "state", None] == [series.index((4, f)) for f in "ABC"]
    days = [DAY, DAY + dt.timedelta(days=1)]
    low = {(k, day): rng.uniform(0, 9) for k in range(len(series)) for day in days}
    high = {(node, day): rng.uniform(0, 60) for node in members for day in days}
    found = reconciliation.reconcile(
        spark.createDataFrame([(*series[k], day, v) for (k, day), v in low.items()], "store_nbr long, family string, date date, base double"),
        spark.createDataFrame([(node[0], day, v) for (node, day), v in high.items()], "node string, date date, base double"), above)
    rows = {(row.level, row.key, row.date): row for row in found.collect()}
    assert len(rows) == 2 * (len(series) + len(members))
    for day in days:
        sums = [np.isin(np.arange(len(series)), at).astype(float) for at in members.values()] + list(np.eye(len(series)))
        wanted = [high[node, day] for node in members] + [low[k, day] for k in range(len(series))]
        scale = 1 / np.sqrt([row.sum() for row in sums])
        best = np.linalg.lstsq(np.array(sums) * scale[:, None], np.array(wanted) * scale, rcond=None)[0]
        for k, (store, family) in enumerate(series):
            assert rows["store_family", f"{store}|{family}", day].reconciled == pytest.approx(best[k])
        for (node, level, key), at in members.items():
            row = rows[level, key, day]
            assert row.reconciled == pytest.approx(best[at].sum()) and row.n_series == len(at) and row.base == high[(node, level, key), day]


def test_levels_of_the_whole_job_add_up(spark, tables_dir):
    rows = jobs.reconciled_forecast(spark, tables_dir).collect()
    totals = {}
    for row in rows:
        totals.setdefault(row.date, {}).setdefault(row.level, []).append(row.reconciled)
    assert len(totals) == 16
    for levels in totals.values():
        assert len(levels) == 6 and len(levels["total"]) == 1
        assert [sum(values) for values in levels.values()] == pytest.approx([levels["total"][0]] * 6)


def test_item_forecast_matches_reference_sql(spark, tables_dir, duck_con):
    assert compare(jobs.item_plan_forecast(spark, tables_dir), duck_con, reconciliation.ITEM_PLAN_FORECAST_SQL) == []


def test_views_differ_only_by_late_and_corrected_rows(spark):
    def sale(number, store, age, qty, arrived):
        return (number, DAY - dt.timedelta(days=age), store, 7, float(qty), dt.datetime.combine(DAY, dt.time()) + dt.timedelta(hours=arrived))

    # Made-up sales of 10 a day; the first forecast day is DAY + 1.
    on_time = [sale(100 * s + age, s, age, 10, -24 * age) for s in (1, 2) for age in range(0, 28)]
    later = [sale(900 + s, s, -k, 10, 24 * k) for s in (1, 2) for k in (1,)]
    late = [sale(990, 2, 0, 60, 24 * 9), sale(991, 3, 2, 10, 24 * 5)]  # a correction, and a store nobody knew of
    copy = [sale(100, 1, 0, 10, 24 * 9)]
    facts = spark.createDataFrame(on_time + later + late + copy,
                                  "id long, date date, store_nbr long, item_nbr long, qty double, loaded_at timestamp")
    items = spark.createDataFrame([(7, "BREAD")], "item_nbr long, family string")
    rows = point_in_time.point_in_time_backtest(facts, items, [("w", DAY, DAY + dt.timedelta(days=1))], 1).collect()
    found = {(row.model, row.view): row for row in rows}
    assert len(found) == 6 and all(row.n == 2 for row in rows)
    assert all(found[model, "known"].wape == pytest.approx(0) for model, _ in found)
    for model, gain in (("seasonal_naive_7", 0), ("four_week_mean", 0), ("dow_mean", 0)):  # DAY is no source day of DAY + 1
        assert found[model, "final"].wape == pytest.approx(gain)
    week = point_in_time.point_in_time_backtest(facts, items, [("w", DAY, DAY + dt.timedelta(days=1))], 7).collect()
    error = {(row.model, row.view): row.bias for row in week}
    # The correction of 60 on DAY is the forecast of the seventh day, or a part of its mean.
    assert error["seasonal_naive_7", "final"] - error["seasonal_naive_7", "known"] == pytest.approx(60 / 20)
    assert error["dow_mean", "final"] - error["dow_mean", "known"] == pytest.approx(15 / 20)
