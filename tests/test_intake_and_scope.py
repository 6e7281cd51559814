"""Tolerant text intake, and the panel of a chosen scope."""

import datetime as dt

import pytest

from shelfcast import jobs
from shelfcast.sources.tables import SCHEMAS, MissingTablesError


def _write(folder, name, *files):
    path = folder / f"{name}.csv"
    path.mkdir()
    for k, text in enumerate(files):
        (path / f"part-{k}").write_text(text, encoding="utf-8")
    return str(path)


def test_missing_text_files_are_all_named(spark, tmp_path):
    _write(tmp_path, "oil_prices", "date,dcoilwtico\n2017-01-01,50.5\n")
    with pytest.raises(MissingTablesError, match="sales_history, sales_plan, item_catalog") as error:
        jobs.csv_intake_audit(spark, str(tmp_path))
    assert "oil_prices" not in error.value.missing


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Three stores and three families; store 2 sells bread from its second year on."""
    folder, day = str(tmp_path_factory.mktemp("tables")), dt.date(2017, 8, 15)
    ago = lambda n: day - dt.timedelta(days=n)
    sold = [(0, 1, 10), (900, 1, 10), (700, 1, 10), (100, 2, 10), (3, 2, 20), (5, 3, 30), (8, 1, 20)]
    frames = {
        "sales_history": [(k, ago(n), s, i, "2", False, None) for k, (n, s, i) in enumerate(sold)],
        "sales_plan": [(k, day + dt.timedelta(days=1 + k % 2), s, 10, True) for k, s in enumerate((1, 1, 2, 3))],
        "item_catalog": [(10, "BREAD", 1, 1), (20, "MILK", 1, 1), (30, "PETS", 2, 0)],
        "store_master": [(1, "Azul", "Norte", "A", 1), (2, "Azul", "Norte", "B", 1), (3, "Rojo", "Sur", "B", 2)],
        "store_transactions": [(day, 1, 55)] * 2, "oil_prices": [(day, 50.0)], "holiday_events": [],
    }
    for name, rows in frames.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder, ago


def test_series_start_at_their_first_row_in_scope(spark, small_tables):
    folder, ago = small_tables
    panel = jobs.scoped_panel(spark, folder, stores=[1, 2], families=["BREAD"]).collect()
    starts = {}
    for row in panel:
        starts[row.store_nbr, row.family] = min(row.date, starts.get((row.store_nbr, row.family), row.date))
    assert starts == {(1, "BREAD"): ago(700), (2, "BREAD"): ago(100)}  # the row of 900 days ago lies before the history
    last = next(row for row in panel if row.store_nbr == 1 and row.date == ago(0))
    assert (last.transactions, last.sales, last.dcoilwtico, last.city) == (55, 2.0, 50.0, "Azul")
    assert sum(row.is_test for row in panel) == 4 and all(row.sales is None for row in panel if row.is_test)


def test_automatic_scope_takes_all_of_a_small_chain(spark, small_tables):
    panel = jobs.scoped_panel(spark, small_tables[0])
    assert {tuple(row) for row in panel.select("store_nbr", "family").distinct().collect()} == {
        (1, "BREAD"), (2, "BREAD"), (2, "MILK"), (3, "PETS"), (1, "MILK")}


def test_empty_scope_fails(spark, small_tables):
    with pytest.raises(ValueError, match="no series left"):
        jobs.scoped_panel(spark, small_tables[0], stores=[1], families=["PETS"])
