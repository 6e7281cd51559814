"""The sales fact table: de-duplication, typing and key roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import is_unparseable, parse_quantity
from shelfcast.functions.sizing import spread_facts


def valid_sales(sales_history: DataFrame) -> DataFrame:
    """Sales rows with re-delivered copies removed and quantities typed.

    Rows sharing an ``id`` are exact copies, so one per id is kept. The shuffle is hashed
    on ``id``, which is spread evenly even when one store or item dominates the table;
    a partial de-duplication runs before the exchange. ``qty`` is the parsed quantity,
    NULL when the text is not a number.
    """
    return (
        sales_history.dropDuplicates(["id"])
        .withColumn("qty", parse_quantity("unit_sales"))
    )


def sales_facts(sales_history: DataFrame) -> DataFrame:
    """Sales rows with the parsed quantity ``qty``, copies not yet removed.

    For roll-ups that group by date, store and item anyway: they remove the copies in
    the same exchange (see ``panel.daily_family_sales``).
    """
    return sales_history.withColumn("qty", parse_quantity("unit_sales"))


def typed_sales(sales_history: DataFrame) -> DataFrame:
    """The typed fact table: one row per id with the parsed quantity and a validity flag.

    ``unit_sales_valid`` is true when the text parsed, false when text is present but is
    not a number (empty or blank included), and NULL when the text is NULL. Double
    entries (same date, store and item under other ids) are all kept.
    """
    return (
        sales_history.dropDuplicates(["id"])
        .select(
            "id", "date", "store_nbr", "item_nbr",
            parse_quantity("unit_sales").alias("unit_sales"),
            "onpromotion",
            F.when(F.col("unit_sales").isNotNull(), ~is_unparseable("unit_sales")).alias("unit_sales_valid"),
        )
    )


def sales_key_rollup(sales_history: DataFrame) -> DataFrame:
    """Merge double entries so each (date, store_nbr, item_nbr) appears once.

    Copies of an id repeat its date, store and item, so one hash exchange on
    (date, store_nbr, item_nbr) serves both the de-duplication and the grouping; that key
    is spread evenly even when one store dominates, because a store's rows split over
    its items and days. Quantities are summed (NULL only when every entry is NULL),
    ``onpromotion`` is true if any entry is true, false if any is false and none true,
    and NULL otherwise.
    """
    keys = ["date", "store_nbr", "item_nbr"]
    # copies are exact, so max() of a copy group is its value; fixed-width buffers keep
    # both aggregates hash-based and in the stage after the single exchange
    per_id = (
        spread_facts(sales_history, keys)
        .groupBy(*keys, "id")
        .agg(F.max(parse_quantity("unit_sales")).alias("qty"), F.max("onpromotion").alias("onpromotion"),
             F.max("loaded_at").alias("loaded_at"))
    )
    return per_id.groupBy(*keys).agg(
        F.sum("qty").alias("unit_sales"),
        F.count(F.lit(1)).alias("n_source_ids"),
        F.bool_or("onpromotion").alias("onpromotion"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


SALES_KEY_ROLLUP_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (id) *,
    CASE WHEN regexp_full_match(trim(unit_sales), '-?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(unit_sales) AS DOUBLE) END AS qty
  FROM sales_history
)
SELECT date, store_nbr, item_nbr, sum(qty) AS unit_sales,
       count(DISTINCT id) AS n_source_ids, bool_or(onpromotion) AS onpromotion,
       max(loaded_at) AS last_loaded_at
FROM valid GROUP BY date, store_nbr, item_nbr
"""

TYPED_SALES_SQL = """
SELECT id, date, store_nbr, item_nbr,
  CASE WHEN regexp_full_match(trim(unit_sales), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(unit_sales) AS DOUBLE) END AS unit_sales,
  onpromotion,
  CASE WHEN unit_sales IS NOT NULL THEN regexp_full_match(trim(unit_sales), '-?[0-9]+(\\.[0-9]+)?') END AS unit_sales_valid
FROM (SELECT DISTINCT ON (id) * FROM sales_history)
"""
