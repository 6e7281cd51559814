"""From raw facts to the dense store-family-day panel.

The plan is written so that the large fact table is reduced before anything is joined
to it: de-duplicate on ``id`` (uniform hash), join the item catalog (broadcast when it is
proven small), and aggregate to one row per (date, store, family) with a partial
aggregate before the shuffle. Only the reduced daily table is then re-partitioned by
series, where one window both finds each series' next observed day and fills the gap
days; every later per-series window reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.sizing import broadcast_if_small, spread_facts

SERIES_KEYS = ("store_nbr", "family")


def max_date(frame: DataFrame, column: str = "date") -> dt.date | None:
    """Latest value of a date column (one scalar to the driver)."""
    return frame.agg(F.max(column)).first()[0]


def with_family(valid: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of facts to the catalog's family; facts of unknown items are dropped."""
    catalog = broadcast_if_small(items.select("item_nbr", "family"))
    return valid.join(catalog, "item_nbr", "inner")


def daily_family_sales(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Roll item sales up to (date, store_nbr, family).

    ``facts`` are sales rows with ``id`` and the parsed quantity ``qty``; re-delivered
    copies may still be present. Copies of an id repeat its date, store and item, so one
    hash exchange on (date, store_nbr, item_nbr) serves both removing the copies and
    reducing to one row per item and day; that key spreads a dominant store over its
    items and days. The item-days are joined to the catalog (size-checked broadcast)
    and summed per family with a partial aggregate before the second exchange. Because
    item-days are unique, plain counts give the distinct item counts.

    Positive quantities add to ``sales``, negative ones to ``returns_units``; an
    unparseable quantity adds 0 to both. ``any_promotion`` is true when some item is
    promoted.
    """
    keys = ["date", "store_nbr", "item_nbr"]
    qty = F.col("qty")
    per_id = spread_facts(facts, keys).groupBy(*keys, "id").agg(
        F.max("qty").alias("qty"), F.max("onpromotion").alias("onpromotion"))
    per_item = per_id.groupBy(*keys).agg(
        F.sum(F.greatest(qty, F.lit(0.0))).alias("sales"),
        F.sum(F.abs(F.least(qty, F.lit(0.0)))).alias("returns_units"),
        F.bool_or(F.coalesce(F.col("onpromotion"), F.lit(False))).alias("promoted"))
    promoted = F.col("promoted")
    return (
        with_family(per_item, items)
        .groupBy("date", "store_nbr", "family")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("returns_units").alias("returns_units"),
            F.count(F.lit(1)).alias("n_items_observed"),
            F.count_if(promoted).alias("n_items_on_promotion"),
            F.bool_or(promoted).alias("any_promotion"),
        )
    )


def future_promotion_rollup(plan: DataFrame, items: DataFrame) -> DataFrame:
    """Planned items and promoted planned items per (date, store_nbr, family)."""
    rows = with_family(plan, items)
    return (
        rows.groupBy("date", "store_nbr", "family")
        .agg(
            F.count_distinct("item_nbr").alias("n_items_observed"),
            F.count_distinct(F.when(F.col("onpromotion"), F.col("item_nbr"))).alias("n_items_on_promotion"),
        )
        .withColumn("sales", F.lit(None).cast("double"))
        .withColumn("returns_units", F.lit(None).cast("double"))
    )


def family_catalog_stats(items: DataFrame) -> DataFrame:
    """Distinct items, distinct classes and mean perishable flag per family."""
    return items.groupBy("family").agg(
        F.count_distinct("item_nbr").alias("catalog_items_family"),
        F.count_distinct("class").alias("n_classes_family"),
        F.avg("perishable").alias("perishable_share"),
    )


def fill_daily_gaps(facts: DataFrame, end_date: dt.date, fill: dict[str, Column],
                    keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Densify sparse per-series daily facts into one row per day up to ``end_date``.

    Each observed row is expanded to itself plus the empty days before the series' next
    observed row (or up to ``end_date`` for the last one). ``fill`` gives the value of
    each fact column on an empty day; it may refer to ``date``. The only shuffle is the
    window's exchange on the series keys, and each series holds at most one row per
    calendar day, so no task sees more than the days of its series.
    Adds ``was_missing_historical_row``-style flag ``_filled``.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    end = F.lit(end_date)
    nxt = F.coalesce(F.lead("date").over(w), F.date_add(end, 1))
    stepped = (
        facts.filter(F.col("date") <= end)
        .withColumn("_span", F.datediff(nxt, F.col("date")))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .withColumn("date", F.date_add(F.col("date"), F.col("_offset")))
    )
    filled = F.col("_offset") > 0
    columns = [F.col(k) for k in keys] + [F.col("date")]
    for name, value in fill.items():
        columns.append(F.when(filled, value).otherwise(F.col(name)).alias(name))
    columns.append(filled.alias("_filled"))
    return stepped.select(*columns)


def sales_grid(valid: DataFrame, items: DataFrame, end_date: dt.date) -> DataFrame:
    """The history grid every series statistic and feature reads.

    One row per series and day from the series' first valid row to ``end_date``;
    ``sales``/``returns_units`` are 0 and ``any_promotion`` false on days without rows.
    Columns: store_nbr, family, date, sales, returns_units, n_items_observed,
    n_items_on_promotion, any_promotion, was_missing_historical_row.
    """
    daily = daily_family_sales(valid, items)
    grid = fill_daily_gaps(daily, end_date, {
        "sales": F.lit(0.0),
        "returns_units": F.lit(0.0),
        "n_items_observed": F.lit(0).cast("long"),
        "n_items_on_promotion": F.lit(0).cast("long"),
        "any_promotion": F.lit(False),
    })
    return grid.withColumnRenamed("_filled", "was_missing_historical_row")


def date_spine(valid: DataFrame, plan: DataFrame, items: DataFrame,
               test_start: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """History and future rows of every series seen in history, up to the last planned day.

    ``is_test`` marks days on or after the first planned day. History days without rows
    get zero sales and ``was_missing_historical_row``; future days keep NULL sales.
    Promoted items come from the sales facts on history days and from the plan on future
    days. Series that appear only in the plan get no rows.
    """
    if test_start is None or end_date is None:
        bounds = plan.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()  # one scalar pass
        test_start, end_date = test_start or bounds["lo"], end_date or bounds["hi"]
    start = F.lit(test_start)
    history = (
        daily_family_sales(valid, items)
        .filter(F.col("date") < start)
        .select("store_nbr", "family", "date", "sales", "returns_units",
                "n_items_observed", "n_items_on_promotion", "any_promotion")
    )
    future = (
        future_promotion_rollup(plan, items)
        .filter(F.col("date") >= start)
        .select("store_nbr", "family", "date", "sales", "returns_units",
                "n_items_observed", "n_items_on_promotion",
                (F.col("n_items_on_promotion") > 0).alias("any_promotion"))
    )
    facts = history.unionByName(future)
    # Keep only series with history; computed in the series window, so no extra shuffle.
    has_history = F.max((F.col("date") < start).cast("int")).over(Window.partitionBy(*SERIES_KEYS))
    facts = facts.withColumn("_has_history", has_history).filter(F.col("_has_history") == 1).drop("_has_history")
    future_day = F.col("date") >= start
    spine = fill_daily_gaps(facts, end_date, {
        "sales": F.when(~future_day, F.lit(0.0)),
        "returns_units": F.when(~future_day, F.lit(0.0)),
        "n_items_observed": F.lit(0).cast("long"),
        "n_items_on_promotion": F.lit(0).cast("long"),
        "any_promotion": F.lit(False),
    })
    return spine.select(
        "store_nbr", "family", "date",
        future_day.alias("is_test"),
        "sales", "returns_units",
        (F.col("_filled") & ~future_day).alias("was_missing_historical_row"),
        "n_items_observed", "n_items_on_promotion", "any_promotion",
    )


def panel_qa(spine: DataFrame) -> DataFrame:
    """Six (check, value) rows describing the grid, computed in one aggregate."""
    summary = spine.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_distinct("store_nbr", "family").cast("double").alias("series"),
        F.unix_date(F.min("date")).cast("double").alias("min_date"),
        F.unix_date(F.max("date")).cast("double").alias("max_date"),
        F.count_if(F.col("was_missing_historical_row")).cast("double").alias("imputed_rows"),
        F.count_if(F.col("is_test")).cast("double").alias("future_rows"),
    )
    checks = ["rows", "series", "min_date", "max_date", "imputed_rows", "future_rows"]
    return summary.unpivot([], checks, "check", "value")


def distinct_keys(valid: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct series, stores and families, in one grouping-sets pass."""
    rows = with_family(valid, items)
    grouped = rows.groupingSets(
        [["store_nbr", "family"], ["store_nbr"], ["family"]], "store_nbr", "family"
    ).agg(F.grouping_id().alias("_g"))
    kind = (F.when(F.col("_g") == 0, "series").when(F.col("_g") == 1, "store").otherwise("family"))
    return grouped.select(kind.alias("kind"), "store_nbr", "family")


# ---------------------------------------------------------------- holidays and oil

EFFECTIVE_DESPITE_TRANSFER = ("Transfer", "Bridge", "Additional")


def holiday_flags(holidays: DataFrame, stores: DataFrame) -> DataFrame:
    """Expand events to the stores they reach and summarise them per (date, store_nbr).

    National events reach every store, Regional ones the stores of that state, Local
    ones the stores of that city. The reach is an equi-join on a locale key (each store
    carries its three keys), never a cross product. ``stores`` needs store_nbr, city and
    state; NULL city or state means only National events reach the store.
    """
    store_keys = stores.select(
        "store_nbr",
        F.explode(F.array(
            F.lit("National|"),
            F.when(F.col("state").isNotNull(), F.concat(F.lit("Regional|"), F.col("state"))),
            F.when(F.col("city").isNotNull(), F.concat(F.lit("Local|"), F.col("city"))),
        )).alias("reach_key"),
    ).filter(F.col("reach_key").isNotNull())
    locale = F.col("locale")
    event_keys = holidays.withColumn(
        "reach_key",
        F.when(locale == "National", F.lit("National|"))
        .when(locale == "Regional", F.concat(F.lit("Regional|"), F.col("locale_name")))
        .when(locale == "Local", F.concat(F.lit("Local|"), F.col("locale_name"))),
    ).filter(F.col("reach_key").isNotNull())
    reached = broadcast_if_small(event_keys).join(store_keys, "reach_key")
    effective = (~F.coalesce(F.col("transferred"), F.lit(False))) | F.col("type").isin(*EFFECTIVE_DESPITE_TRANSFER)
    holiday = effective & (F.col("type") != "Work Day")
    return reached.groupBy("date", "store_nbr").agg(
        F.bool_or(holiday).alias("is_holiday"),
        F.bool_or(F.col("type") == "Work Day").alias("is_work_day_adjustment"),
        F.bool_or(holiday & (locale == "National")).alias("is_national_event"),
        F.bool_or(holiday & (locale == "Regional")).alias("is_regional_event"),
        F.bool_or(holiday & (locale == "Local")).alias("is_local_event"),
        F.array_join(F.array_sort(F.collect_set("type")), "|").alias("holiday_types"),
        F.array_join(F.array_sort(F.collect_set("description")), "|").alias("holiday_descriptions"),
    )


def oil_interpolated(oil: DataFrame) -> DataFrame:
    """Fill NULL prices linearly over row positions; leading and trailing NULLs take the nearest value.

    The oil table has one row per trading day, a size fixed by the calendar, so the
    ordering window runs in a single task by design.
    """
    w = Window.orderBy("date")
    pos = F.row_number().over(w) - 1
    known = F.when(F.col("dcoilwtico").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("dcoilwtico").alias("v")))
    positioned = oil.select("date", "dcoilwtico").withColumn("_pos", pos)
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    framed = positioned.withColumn("_before", before).withColumn("_after", after)
    b, a = F.col("_before"), F.col("_after")
    between = b["v"] + (a["v"] - b["v"]) * (F.col("_pos") - b["p"]) / (a["p"] - b["p"])
    value = F.coalesce(
        F.col("dcoilwtico"),
        F.when(b.isNotNull() & a.isNotNull(), between),
        b["v"], a["v"],
    )
    return framed.select("date", value.alias("dcoilwtico"))


def oil_lag_features(oil: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Interpolated oil on every calendar day, with the previous day's value and the 7-day change.

    Days run from ``start`` to ``end`` (default: the oil table's own first and last date);
    days missing from the table carry NULL.
    """
    filled = oil_interpolated(oil)
    bounds = oil.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo = F.lit(start) if start else F.col("lo")
    hi = F.lit(end) if end else F.col("hi")
    days = bounds.select(F.explode(F.sequence(lo, hi)).alias("date"))
    daily = days.join(broadcast_if_small(filled), "date", "left")
    w = Window.orderBy("date")
    return daily.select(
        "date", "dcoilwtico",
        F.lag("dcoilwtico", 1).over(w).alias("oil_lag_1"),
        (F.col("dcoilwtico") - F.lag("dcoilwtico", 7).over(w)).alias("oil_change_7"),
    )


# ---------------------------------------------------------------- the curated panel

PANEL_COLUMNS = (
    "date", "store_nbr", "family", "sales", "returns_units", "n_items_observed",
    "n_items_on_promotion", "is_test", "was_missing_historical_row",
    "catalog_items_family", "n_classes_family", "perishable_share",
    "city", "state", "store_type", "cluster", "promotion_share_catalog", "any_promotion",
    "dcoilwtico", "is_holiday", "is_work_day_adjustment", "is_national_event",
    "is_regional_event", "is_local_event", "holiday_types", "holiday_descriptions",
    "transactions",
)


def unique_stores(stores: DataFrame) -> DataFrame:
    """Store attributes, one row per store key, so that repeats don't multiply panel rows."""
    return stores.dropDuplicates(["store_nbr"])


def curated_panel(valid: DataFrame, plan: DataFrame, items: DataFrame, stores: DataFrame,
                  oil: DataFrame, holidays: DataFrame, transactions: DataFrame,
                  test_start: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """The panel of :func:`assemble_panel`; raises if no series is left."""
    panel = assemble_panel(valid, plan, items, stores, oil, holidays, transactions, test_start, end_date)
    require_series(panel)
    return panel


def require_series(panel: DataFrame) -> None:
    if panel.isEmpty():
        raise ValueError("no series left after scoping: the panel is empty")


def assemble_panel(valid: DataFrame, plan: DataFrame, items: DataFrame, stores: DataFrame,
                   oil: DataFrame, holidays: DataFrame, transactions: DataFrame,
                   test_start: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """The dense panel of history and plan, enriched with catalog, store, oil, holiday and traffic columns.

    Facts are reduced to series-days before any dimension is joined. Holidays reach
    stores unknown to the store table through National events only.
    """
    spine = date_spine(valid, plan, items, test_start, end_date)
    catalog = broadcast_if_small(family_catalog_stats(items))
    store_attrs = broadcast_if_small(
        unique_stores(stores).select("store_nbr", "city", "state", F.col("type").alias("store_type"), "cluster")
    )
    panel_stores = spine.select("store_nbr").distinct().join(store_attrs, "store_nbr", "left")
    flags = holiday_flags(holidays, panel_stores)
    traffic = transactions.dropDuplicates(["date", "store_nbr"]).select(
        "date", "store_nbr", F.col("transactions").cast("double").alias("transactions"))
    oil_filled = broadcast_if_small(oil_interpolated(oil))
    panel = (
        spine.join(catalog, "family", "left")
        .join(store_attrs, "store_nbr", "left")
        .join(oil_filled, "date", "left")
        .join(flags, ["date", "store_nbr"], "left")
        .join(traffic, ["date", "store_nbr"], "left")
        .withColumn("promotion_share_catalog",
                    F.coalesce(F.try_divide(F.col("n_items_on_promotion").cast("double"),
                                            F.col("catalog_items_family").cast("double")), F.lit(0.0)))
        .withColumn("any_promotion", F.col("n_items_on_promotion") > 0)
        .fillna(False, subset=["is_holiday", "is_work_day_adjustment", "is_national_event",
                               "is_regional_event", "is_local_event"])
        .fillna("None", subset=["holiday_types", "holiday_descriptions"])
    )
    return panel.select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Shared common table expressions: valid sales, their family, the daily roll-up and the
# history grid ending at the latest sales date.
VALID_SALES_CTE = """
valid AS (
  SELECT DISTINCT ON (id) id, date, store_nbr, item_nbr, unit_sales, onpromotion, loaded_at,
    CASE WHEN regexp_full_match(trim(unit_sales), '-?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(unit_sales) AS DOUBLE) END AS qty
  FROM sales_history
),
fam AS (SELECT v.*, i.family FROM valid v JOIN item_catalog i USING (item_nbr)),
daily AS (
  SELECT date, store_nbr, family,
    sum(greatest(coalesce(qty, 0), 0)) AS sales,
    sum(abs(least(coalesce(qty, 0), 0))) AS returns_units,
    count(DISTINCT item_nbr) AS n_items_observed,
    count(DISTINCT CASE WHEN onpromotion THEN item_nbr END) AS n_items_on_promotion,
    bool_or(coalesce(onpromotion, false)) AS any_promotion
  FROM fam GROUP BY date, store_nbr, family
)"""

GRID_CTE = VALID_SALES_CTE + """,
bounds AS (SELECT max(date) AS end_date FROM sales_history),
series AS (SELECT store_nbr, family, min(date) AS first_date FROM daily GROUP BY store_nbr, family),
spine AS (
  SELECT store_nbr, family,
    CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM series, bounds
),
grid AS (
  SELECT s.store_nbr, s.family, s.date,
    coalesce(d.sales, 0.0) AS sales, coalesce(d.returns_units, 0.0) AS returns_units,
    coalesce(d.n_items_observed, 0) AS n_items_observed,
    coalesce(d.n_items_on_promotion, 0) AS n_items_on_promotion,
    coalesce(d.any_promotion, false) AS any_promotion,
    d.date IS NULL AS was_missing_historical_row
  FROM spine s LEFT JOIN daily d USING (store_nbr, family, date)
)"""

DAILY_FAMILY_SALES_SQL = "WITH " + VALID_SALES_CTE + """
SELECT date, store_nbr, family, sales, returns_units, n_items_observed, n_items_on_promotion FROM daily
"""

FUTURE_PROMOTION_ROLLUP_SQL = """
SELECT p.date, p.store_nbr, i.family,
  count(DISTINCT p.item_nbr) AS n_items_observed,
  count(DISTINCT CASE WHEN p.onpromotion THEN p.item_nbr END) AS n_items_on_promotion,
  CAST(NULL AS DOUBLE) AS sales, CAST(NULL AS DOUBLE) AS returns_units
FROM sales_plan p JOIN item_catalog i USING (item_nbr)
GROUP BY p.date, p.store_nbr, i.family
"""

FAMILY_CATALOG_STATS_SQL = """
SELECT family, count(DISTINCT item_nbr) AS catalog_items_family,
  count(DISTINCT class) AS n_classes_family, avg(perishable) AS perishable_share
FROM item_catalog GROUP BY family
"""

SPINE_CTE = VALID_SALES_CTE + """,
plan_bounds AS (SELECT min(date) AS test_start, max(date) AS end_date FROM sales_plan),
plan_daily AS (
  SELECT p.date, p.store_nbr, i.family,
    count(DISTINCT CASE WHEN p.onpromotion THEN p.item_nbr END) AS n_items_on_promotion
  FROM sales_plan p JOIN item_catalog i USING (item_nbr) GROUP BY ALL
),
series AS (
  SELECT store_nbr, family, min(date) AS first_date FROM daily, plan_bounds
  WHERE date < test_start GROUP BY store_nbr, family
),
spine AS (
  SELECT store_nbr, family,
    CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM series, plan_bounds
),
date_spine AS (
  SELECT s.store_nbr, s.family, s.date, s.date >= b.test_start AS is_test,
    CASE WHEN s.date < b.test_start THEN coalesce(d.sales, 0.0) END AS sales,
    CASE WHEN s.date < b.test_start THEN coalesce(d.returns_units, 0.0) END AS returns_units,
    s.date < b.test_start AND d.date IS NULL AS was_missing_historical_row,
    CASE WHEN s.date < b.test_start THEN coalesce(d.n_items_on_promotion, 0)
         ELSE coalesce(f.n_items_on_promotion, 0) END AS n_items_on_promotion
  FROM spine s CROSS JOIN plan_bounds b
  LEFT JOIN daily d ON d.store_nbr = s.store_nbr AND d.family = s.family AND d.date = s.date AND d.date < b.test_start
  LEFT JOIN plan_daily f ON f.store_nbr = s.store_nbr AND f.family = s.family AND f.date = s.date AND f.date >= b.test_start
)"""

DATE_SPINE_SQL = "WITH " + SPINE_CTE + """
SELECT store_nbr, family, date, is_test, sales, returns_units, was_missing_historical_row, n_items_on_promotion
FROM date_spine
"""

PANEL_QA_SQL = "WITH " + SPINE_CTE + """
SELECT 'rows' AS "check", CAST(count(*) AS DOUBLE) AS value FROM date_spine
UNION ALL SELECT 'series', CAST(count(DISTINCT (store_nbr, family)) AS DOUBLE) FROM date_spine
UNION ALL SELECT 'min_date', CAST(date_diff('day', DATE '1970-01-01', min(date)) AS DOUBLE) FROM date_spine
UNION ALL SELECT 'max_date', CAST(date_diff('day', DATE '1970-01-01', max(date)) AS DOUBLE) FROM date_spine
UNION ALL SELECT 'imputed_rows', CAST(count(*) FILTER (WHERE was_missing_historical_row) AS DOUBLE) FROM date_spine
UNION ALL SELECT 'future_rows', CAST(count(*) FILTER (WHERE is_test) AS DOUBLE) FROM date_spine
"""

DISTINCT_KEYS_SQL = "WITH " + VALID_SALES_CTE + """
SELECT DISTINCT 'series' AS kind, store_nbr, family FROM fam
UNION ALL SELECT DISTINCT 'store', store_nbr, CAST(NULL AS VARCHAR) FROM fam
UNION ALL SELECT DISTINCT 'family', CAST(NULL AS BIGINT), family FROM fam
"""

HOLIDAY_REACH_CTE = """
events AS (
  SELECT *, (NOT coalesce(transferred, false) OR type IN ('Transfer', 'Bridge', 'Additional')) AS effective
  FROM holiday_events
),
reached AS (
  SELECT e.*, s.store_nbr FROM events e JOIN store_master s
    ON (e.locale = 'National')
    OR (e.locale = 'Regional' AND s.state = e.locale_name)
    OR (e.locale = 'Local' AND s.city = e.locale_name)
),
flags AS (
  SELECT date, store_nbr,
    bool_or(effective AND type <> 'Work Day') AS is_holiday,
    bool_or(type = 'Work Day') AS is_work_day_adjustment,
    bool_or(effective AND type <> 'Work Day' AND locale = 'National') AS is_national_event,
    bool_or(effective AND type <> 'Work Day' AND locale = 'Regional') AS is_regional_event,
    bool_or(effective AND type <> 'Work Day' AND locale = 'Local') AS is_local_event,
    array_to_string(list_sort(list_distinct(list(type))), '|') AS holiday_types,
    array_to_string(list_sort(list_distinct(list(description))), '|') AS holiday_descriptions
  FROM reached GROUP BY date, store_nbr
)"""

HOLIDAY_FLAGS_SQL = "WITH " + HOLIDAY_REACH_CTE + "\nSELECT * FROM flags\n"

OIL_INTERPOLATED_CTE = """
oil_pos AS (SELECT date, dcoilwtico, row_number() OVER (ORDER BY date) - 1 AS pos FROM oil_prices),
oil_near AS (
  SELECT o.date, o.dcoilwtico, o.pos,
    (SELECT max(pos) FROM oil_pos b WHERE b.pos <= o.pos AND b.dcoilwtico IS NOT NULL) AS pa,
    (SELECT min(pos) FROM oil_pos b WHERE b.pos >= o.pos AND b.dcoilwtico IS NOT NULL) AS pb
  FROM oil_pos o
),
oil_filled AS (
  SELECT n.date, coalesce(n.dcoilwtico,
      CASE WHEN a.dcoilwtico IS NOT NULL AND b.dcoilwtico IS NOT NULL
           THEN a.dcoilwtico + (b.dcoilwtico - a.dcoilwtico) * (n.pos - n.pa) / (n.pb - n.pa) END,
      a.dcoilwtico, b.dcoilwtico) AS dcoilwtico
  FROM oil_near n LEFT JOIN oil_pos a ON a.pos = n.pa LEFT JOIN oil_pos b ON b.pos = n.pb
)"""

OIL_INTERPOLATED_SQL = "WITH " + OIL_INTERPOLATED_CTE + "\nSELECT date, dcoilwtico FROM oil_filled\n"

OIL_LAG_FEATURES_SQL = "WITH " + OIL_INTERPOLATED_CTE + """,
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM oil_prices
),
joined AS (SELECT d.date, f.dcoilwtico FROM days d LEFT JOIN oil_filled f USING (date))
SELECT date, dcoilwtico,
  lag(dcoilwtico, 1) OVER (ORDER BY date) AS oil_lag_1,
  dcoilwtico - lag(dcoilwtico, 7) OVER (ORDER BY date) AS oil_change_7
FROM joined
"""
