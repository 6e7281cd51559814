"""Jobs that write tables do so beside the checkpoints, where a cluster has no warehouse that all machines see."""

import os

import pytest

from shelfcast import jobs, session

LANDED = {
    "raw_table_audit": "raw_table_audit",
    "feature_table": "feature_lists",
    "item_grain_backtest": "item_forecasts",
    "item_plan_forecast": "item_plan_forecast",
    "scope_selection": "scope_manifest",
    "scoped_panel": "run_scope",
    "typed_sales_load": "typed_sales_quarantine",
}


@pytest.mark.parametrize("job", LANDED)
def test_results_land_beside_the_checkpoints(spark, tables_dir, monkeypatch, job):
    def refuse(*_):
        raise ValueError("only Spark's driver sees the warehouse")

    monkeypatch.setattr(session, "_warehouse", refuse)
    getattr(jobs, job)(spark, tables_dir)
    assert os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "shelfcast_results", LANDED[job]))
