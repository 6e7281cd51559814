"""Days on which a store was closed, told apart from days whose data never arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import GRID_CTE


def trading_gaps(sales_history: DataFrame, transactions: DataFrame, grid: DataFrame, end_date: dt.date | None) -> DataFrame:
    """Unbroken runs of days without sales rows, without tickets, or without both, per store.

    Days run from a store's first one in either table to ``end_date``. ``kind`` is ``closed`` without sales and tickets,
    ``sales missing`` with tickets only and ``tickets missing`` with sales only. Any sales row counts, but tickets must be
    above 0. ``filled_rows`` counts the rows of the sales ``grid`` in the gap whose sales were set to 0 for want of a
    valid row: in a closed gap these zeros are right, in one with missing sales they mislead a model. Rows without
    store or date are ignored.
    """
    seen = (sales_history.select("store_nbr", "date", F.lit(True).alias("sold"), F.lit(False).alias("tickets"))
            .union(transactions.select("store_nbr", "date", F.lit(False), F.coalesce(F.col("transactions") > 0, F.lit(False))))
            .where("store_nbr is not null and date is not null")
            .groupBy("store_nbr", "date").agg(F.bool_or("sold").alias("sold"), F.bool_or("tickets").alias("tickets")))
    end = F.lit(end_date).cast("date")
    # Each seen day brings the unseen ones up to the next.
    upcoming = F.coalesce(F.date_sub(F.lead("date").over(Window.partitionBy("store_nbr").orderBy("date")), 1), end)
    days = (seen.withColumn("until", F.least(upcoming, end)).where(F.col("date") <= end)
            .select("store_nbr", "sold", "tickets", F.col("date").alias("seen"),
                    F.explode(F.sequence("date", "until")).alias("date")))
    open_day = F.col("date") == F.col("seen")
    sold, tickets = open_day & F.col("sold"), open_day & F.col("tickets")
    gaps = days.select("store_nbr", "date", F.when(~sold & ~tickets, "closed").when(~sold, "sales missing")
                       .when(~tickets, "tickets missing").alias("kind")).where("kind is not null")
    filled = (grid.where("was_missing_historical_row").groupBy("store_nbr", "date")
              .agg(F.count("*").alias("filled")))
    place = F.row_number().over(Window.partitionBy("store_nbr", "kind").orderBy("date"))
    return (gaps.join(filled, ["store_nbr", "date"], "left")
            .withColumn("run", F.unix_date("date") - place)  # the same for all days of an unbroken run
            .groupBy("store_nbr", "kind", "run")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("n_days"),
                 F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_rows")).drop("run"))


TRADING_GAPS_SQL = "WITH " + GRID_CTE + """,
tickets AS (SELECT store_nbr, date, bool_or(coalesce(transactions > 0, false)) AS open FROM store_transactions GROUP BY ALL),
sold AS (SELECT DISTINCT store_nbr, date FROM sales_history),
first_days AS (
  SELECT store_nbr, min(date) AS first_date
  FROM (SELECT store_nbr, date FROM tickets UNION ALL SELECT store_nbr, date FROM sold) GROUP BY store_nbr
),
store_days AS (
  SELECT store_nbr, CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM first_days, bounds
),
judged AS (
  SELECT d.store_nbr, d.date,
    CASE WHEN s.date IS NULL AND NOT coalesce(t.open, false) THEN 'closed' WHEN s.date IS NULL THEN 'sales missing'
         WHEN NOT coalesce(t.open, false) THEN 'tickets missing' END AS kind
  FROM store_days d LEFT JOIN sold s USING (store_nbr, date) LEFT JOIN tickets t USING (store_nbr, date)
),
numbered AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY store_nbr, kind ORDER BY date) AS INTEGER) AS run
  FROM judged WHERE kind IS NOT NULL
),
runs AS (
  SELECT store_nbr, kind, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days
  FROM numbered GROUP BY store_nbr, kind, run
)
SELECT r.store_nbr, r.kind, r.first_day, r.last_day, r.n_days,
  (SELECT count(*) FROM grid g WHERE g.store_nbr = r.store_nbr AND g.date BETWEEN r.first_day AND r.last_day
     AND g.was_missing_historical_row) AS filled_rows
FROM runs r
"""
