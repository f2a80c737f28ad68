"""Reports computed from the raw logs of a data folder.

Each function takes a session and a data folder and returns a lazy
DataFrame; the day or range is a keyword with a default. Where a report's
result can be stated in SQL, a DuckDB statement over the folder's tables (as
views under their names) sits beside it as a ``*_SQL`` constant; it is written
independently of the Spark plan and is used to test it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import coverage as cov
from adpulse.operators import quality
from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import (
    event_counts,
    full_rank_within_day,
    positive_ctr,
    top_ctr,
    top_product,
    view_counts,
)
from adpulse.plans.defaults import LOG_END, LOG_START, RUN_DATE
from adpulse.sources import tables

# --- SQL building blocks (DuckDB) -------------------------------------------------

# Day of a date text: ISO date or ISO midnight date-time with a valid calendar date.
_DAY = ("CASE WHEN regexp_full_match(v.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') "
        "THEN try_cast(substr(v.date, 1, 10) AS DATE) END")
_ACTIVE = "active AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)"
_ACTIVE_ROW = "EXISTS (SELECT 1 FROM active a WHERE a.advertiser_id = v.advertiser_id)"
_RANGE = "date BETWEEN DATE '2024-04-28' AND DATE '2024-05-28'"
_ADS = (f"ads AS (SELECT v.advertiser_id, v.product_id, v.type, {_DAY} AS date "
        f"FROM ads_views v WHERE {_ACTIVE_ROW})")
_VIEWS = (f"views AS (SELECT v.advertiser_id, v.product_id, {_DAY} AS date "
          f"FROM product_views v WHERE {_ACTIVE_ROW})")


def _days_sql(start: str, end: str) -> str:
    return (f"days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', "
            "INTERVAL 1 DAY)) AS DATE) AS date)")


def _ctr_counts_sql(start: str, end: str) -> str:
    return (
        "counts AS (SELECT date, advertiser_id, product_id, "
        "count(*) FILTER (WHERE type = 'click') AS click, count(*) FILTER (WHERE type = 'impression') AS impression "
        f"FROM ads WHERE date BETWEEN DATE '{start}' AND DATE '{end}' AND product_id IS NOT NULL "
        "AND type IN ('click', 'impression') GROUP BY date, advertiser_id, product_id), "
        "scored AS (SELECT *, CASE WHEN impression = 0 THEN 0.0::DOUBLE ELSE click::DOUBLE / impression END AS ctr "
        "FROM counts)"
    )


def top_ctr_sql(start: str, end: str) -> str:
    """SQL CTEs ending in ``top``: TOP_CTR for every day from ``start`` to ``end``."""
    return (
        f"{_ACTIVE}, {_ADS}, {_ctr_counts_sql(start, end)}, {_days_sql(start, end)}, "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) "
        "AS rn FROM scored WHERE ctr > 0), "
        "top AS (SELECT date, advertiser_id, product_id, CAST(click AS INTEGER) AS click, "
        "CAST(impression AS INTEGER) AS impression, ctr FROM ranked WHERE rn <= 20 "
        "UNION ALL SELECT d.date, a.advertiser_id, '-', 0, 0, 0.0::DOUBLE FROM days d, active a "
        "WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.date = d.date AND r.advertiser_id = a.advertiser_id))"
    )


def top_product_sql(start: str, end: str) -> str:
    """SQL CTEs ending in ``top``: TOP_PRODUCT for every day from ``start`` to ``end``."""
    within = f"date BETWEEN DATE '{start}' AND DATE '{end}'"
    return (
        f"{_ACTIVE}, {_VIEWS}, "
        f"seen AS (SELECT DISTINCT date, advertiser_id FROM views WHERE {within}), "
        "counted AS (SELECT date, advertiser_id, product_id, count(*) AS views FROM views "
        f"WHERE {within} AND product_id IS NOT NULL GROUP BY date, advertiser_id, product_id), "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) "
        "AS rn FROM counted), "
        "top AS (SELECT date, advertiser_id, product_id, CAST(views AS INTEGER) AS views FROM ranked WHERE rn <= 20 "
        "UNION ALL SELECT s.date, s.advertiser_id, '-', 0 FROM seen s "
        "WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.date = s.date AND c.advertiser_id = s.advertiser_id))"
    )


_FIRST, _LAST = LOG_START.isoformat(), LOG_END.isoformat()
_DAYS = _days_sql(_FIRST, _LAST)
_CTR_COUNTS = _ctr_counts_sql(_FIRST, _LAST)
_TOP_CTR_BODY = f"WITH {top_ctr_sql(_FIRST, _LAST)}"
_TOP_PRODUCT_BODY = f"WITH {top_product_sql(_FIRST, _LAST)}"


def _ads(spark: SparkSession, data_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    return filter_log(tables.ads_views(spark, data_dir), tables.advertiser_ids(spark, data_dir), start, end)


def _views(spark: SparkSession, data_dir: str, start=LOG_START, end=LOG_END) -> DataFrame:
    return filter_log(tables.product_views(spark, data_dir), tables.advertiser_ids(spark, data_dir), start, end)


# --- Filtering ------------------------------------------------------------------------

FILTER_ADS_VIEWS_SQL = (
    f"WITH {_ACTIVE}, {_ADS} SELECT advertiser_id, product_id, type, date FROM ads "
    "WHERE date = DATE '2024-05-02'")


def filter_ads_views(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Ad rows of active advertisers on the run date, as the daily job's first step sees them."""
    return _ads(spark, data_dir, day, day).select("advertiser_id", "product_id", "type", "date")


FILTER_PRODUCT_VIEWS_SQL = (
    f"WITH {_ACTIVE}, {_VIEWS} SELECT advertiser_id, product_id, date FROM views "
    "WHERE date = DATE '2024-05-02'")


def filter_product_views(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """View rows of active advertisers on the run date."""
    return _views(spark, data_dir, day, day).select("advertiser_id", "product_id", "date")


# --- Counts and rankings over every log day ---------------------------------------------

CTR_BY_PRODUCT_SQL = (
    f"WITH {_ACTIVE}, {_ADS}, {_CTR_COUNTS} SELECT date, advertiser_id, product_id, "
    "CAST(click AS BIGINT) AS click, CAST(impression AS BIGINT) AS impression, ctr FROM scored")


def ctr_by_product(spark: SparkSession, data_dir: str, start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Clicks, impressions and CTR per advertiser, product and day, before any cut."""
    return event_counts(_ads(spark, data_dir, start, end))


VIEWS_BY_PRODUCT_SQL = (
    f"WITH {_ACTIVE}, {_VIEWS} SELECT date, advertiser_id, product_id, CAST(count(*) AS BIGINT) AS views "
    f"FROM views WHERE {_RANGE} AND product_id IS NOT NULL GROUP BY date, advertiser_id, product_id")


def views_by_product(spark: SparkSession, data_dir: str,
                     start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """View counts per advertiser, product and day, before the cut."""
    return view_counts(_views(spark, data_dir, start, end))


POSITIVE_CTR_PRODUCTS_SQL = (
    f"WITH {_ACTIVE}, {_ADS}, {_CTR_COUNTS} SELECT date, advertiser_id, product_id, "
    "CAST(click AS BIGINT) AS click, CAST(impression AS BIGINT) AS impression, ctr, "
    "CAST(row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id) AS INTEGER) AS rank "
    "FROM scored WHERE ctr > 0")


def positive_ctr_products(spark: SparkSession, data_dir: str,
                          start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Every product with positive CTR per advertiser and day, with its full rank (no cut)."""
    ranked = full_rank_within_day(positive_ctr(event_counts(_ads(spark, data_dir, start, end))), "ctr")
    return ranked.select("date", "advertiser_id", "product_id", "click", "impression", "ctr", "rank")


TOP_CTR_RANGE_SQL = f"{_TOP_CTR_BODY} SELECT * FROM top"


def top_ctr_range(spark: SparkSession, data_dir: str, start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """TOP_CTR for every log day: up to 20 products per active advertiser, or a placeholder."""
    ids = tables.advertiser_ids(spark, data_dir)
    return top_ctr(_ads(spark, data_dir, start, end), ids, start, end)


TOP_PRODUCT_RANGE_SQL = f"{_TOP_PRODUCT_BODY} SELECT * FROM top"


def top_product_range(spark: SparkSession, data_dir: str,
                      start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """TOP_PRODUCT for every log day: up to 20 most viewed products per advertiser seen that day."""
    return top_product(_views(spark, data_dir, start, end))


# --- Placeholders and coverage -------------------------------------------------------------

CTR_PLACEHOLDERS_SQL = (
    f"WITH {_ACTIVE}, {_ADS}, {_CTR_COUNTS}, {_DAYS} "
    "SELECT d.date, a.advertiser_id, CASE WHEN EXISTS (SELECT 1 FROM scored s WHERE s.date = d.date "
    "AND s.advertiser_id = a.advertiser_id) THEN 'no_positive_ctr' ELSE 'no_rows' END AS reason "
    "FROM days d, active a WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.date = d.date "
    "AND s.advertiser_id = a.advertiser_id AND s.ctr > 0)")


def ctr_placeholders(spark: SparkSession, data_dir: str,
                     start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Active advertiser-days whose TOP_CTR is the placeholder, with the reason."""
    ids = tables.advertiser_ids(spark, data_dir)
    return cov.ctr_placeholder_reasons(_ads(spark, data_dir, start, end), ids, start, end)


PRODUCT_PLACEHOLDERS_SQL = (
    f"WITH {_ACTIVE}, {_VIEWS} SELECT date, advertiser_id, CAST(count(*) AS BIGINT) AS rows FROM views "
    f"WHERE {_RANGE} GROUP BY date, advertiser_id HAVING count(product_id) = 0")


def product_placeholders(spark: SparkSession, data_dir: str,
                         start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Advertiser-days with view rows, none of them with a product."""
    return cov.product_placeholder_days(_views(spark, data_dir, start, end))


ADVERTISER_DAILY_CTR_SQL = (
    f"WITH {_ACTIVE}, {_ADS}, c AS (SELECT date, advertiser_id, "
    "CAST(count(*) FILTER (WHERE type = 'click') AS BIGINT) AS click, "
    "CAST(count(*) FILTER (WHERE type = 'impression') AS BIGINT) AS impression FROM ads "
    f"WHERE {_RANGE} AND type IN ('click', 'impression') GROUP BY date, advertiser_id) "
    "SELECT date, advertiser_id, click, impression, "
    "CASE WHEN impression = 0 THEN 0.0::DOUBLE ELSE click::DOUBLE / impression END AS ctr FROM c")


def advertiser_daily_ctr(spark: SparkSession, data_dir: str,
                         start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """CTR per active advertiser and day over all its typed ad rows, whatever the product."""
    return cov.advertiser_ctr(_ads(spark, data_dir, start, end))


COVERAGE_BY_DAY_SQL = (
    f"WITH ctr_top AS ({_TOP_CTR_BODY} SELECT * FROM top), "
    f"product_top AS ({_TOP_PRODUCT_BODY} SELECT * FROM top), {_DAYS}, "
    "c AS (SELECT date, advertiser_id, bool_or(product_id <> '-') AS ranked, count(*) AS n "
    "FROM ctr_top GROUP BY ALL), "
    "p AS (SELECT date, advertiser_id, bool_or(product_id <> '-') AS ranked, count(*) AS n "
    "FROM product_top GROUP BY ALL) "
    "SELECT d.date, "
    "CAST((SELECT count(*) FROM c WHERE c.date = d.date) AS BIGINT) AS active, "
    "CAST((SELECT count(*) FROM c WHERE c.date = d.date AND c.ranked) AS BIGINT) AS ctr_ranked, "
    "CAST((SELECT count(*) FROM c WHERE c.date = d.date AND NOT c.ranked) AS BIGINT) AS ctr_placeholders, "
    "CAST((SELECT count(*) FROM p WHERE p.date = d.date AND p.ranked) AS BIGINT) AS product_ranked, "
    "CAST((SELECT count(*) FROM p WHERE p.date = d.date AND NOT p.ranked) AS BIGINT) AS product_placeholders, "
    "CAST((SELECT coalesce(sum(n), 0) FROM c WHERE c.date = d.date) AS BIGINT) AS ctr_rows, "
    "CAST((SELECT coalesce(sum(n), 0) FROM p WHERE p.date = d.date) AS BIGINT) AS product_rows "
    "FROM days d")


def coverage_by_day(spark: SparkSession, data_dir: str,
                    start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Per log day: active advertisers, and each model's ranked and placeholder advertisers and rows."""
    return cov.coverage(top_ctr_range(spark, data_dir, start, end), top_product_range(spark, data_dir, start, end), start, end)


# --- Advertiser traffic ------------------------------------------------------------------------

ACTIVE_ADVERTISERS_SQL = (
    f"WITH {_ACTIVE} SELECT a.advertiser_id, "
    "CAST((SELECT count(*) FROM ads_views v WHERE v.advertiser_id = a.advertiser_id) AS BIGINT) AS ad_rows, "
    "CAST((SELECT count(*) FROM product_views v WHERE v.advertiser_id = a.advertiser_id) AS BIGINT) AS view_rows "
    "FROM active a")


def active_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active advertisers with their row counts in both logs over all rows."""
    return quality.active_traffic(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir),
                                  tables.advertiser_ids(spark, data_dir))


INACTIVE_ADVERTISER_TRAFFIC_SQL = (
    f"WITH {_ACTIVE}, ids AS (SELECT advertiser_id FROM ads_views UNION SELECT advertiser_id FROM product_views) "
    "SELECT i.advertiser_id, "
    "CAST((SELECT count(*) FROM ads_views v WHERE v.advertiser_id = i.advertiser_id) AS BIGINT) AS ad_rows, "
    "CAST((SELECT count(*) FROM product_views v WHERE v.advertiser_id = i.advertiser_id) AS BIGINT) AS view_rows "
    "FROM ids i WHERE i.advertiser_id IS NOT NULL AND i.advertiser_id NOT IN (SELECT advertiser_id FROM active)")


def inactive_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log advertisers not on the active list, with the traffic the filter drops for them."""
    return quality.inactive_traffic(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir),
                                    tables.advertiser_ids(spark, data_dir))


def approx_daily_active_products(spark: SparkSession, data_dir: str,
                                 start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """Estimated distinct products with ad or view activity per active advertiser and log day."""
    return cov.daily_active_products(_ads(spark, data_dir, start, end), _views(spark, data_dir, start, end))


# --- Log validation ---------------------------------------------------------------------------

def _parsed(column: str) -> str:
    """SQL: strict ISO date or date-time parse of a text column, else NULL."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN try_cast({column} AS TIMESTAMP) END")


PARSE_LOG_DATES_SQL = (
    "WITH texts AS (SELECT date AS t, 1 AS a, 0 AS v FROM ads_views UNION ALL "
    "SELECT date, 0, 1 FROM product_views), "
    "g AS (SELECT t, sum(a) AS ad_rows, sum(v) AS view_rows FROM texts GROUP BY t), "
    f"p AS (SELECT t, {_parsed('t')} AS parsed, ad_rows, view_rows FROM g) "
    "SELECT t AS date_text, parsed, CASE WHEN parsed = date_trunc('day', parsed) THEN CAST(parsed AS DATE) END AS day, "
    "CAST(ad_rows AS BIGINT) AS ad_rows, CAST(view_rows AS BIGINT) AS view_rows FROM p")


def parse_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text of both logs: its strict parse, its day and its row counts."""
    return quality.date_audit(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir))


_ISSUE_CONDITIONS = [
    ("rows", "TRUE"),
    ("null_advertiser", "advertiser_id IS NULL"),
    ("inactive_advertiser", "advertiser_id IS NOT NULL AND advertiser_id NOT IN (SELECT advertiser_id FROM active)"),
    ("null_product", "product_id IS NULL"),
    ("unparsed_date", "parsed IS NULL"),
    ("not_midnight", "parsed IS NOT NULL AND parsed <> date_trunc('day', parsed)"),
]
_OTHER_TYPE = ("other_type", "type IS NULL OR type NOT IN ('click', 'impression')")


def _issue_rows(log: str, issues: list[tuple[str, str]]) -> list[str]:
    return [f"SELECT '{log}' AS log, '{issue}' AS issue, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows "
            f"FROM (SELECT *, {_parsed('date')} AS parsed FROM {log})" for issue, cond in issues]


LOG_QUALITY_REPORT_SQL = f"WITH {_ACTIVE} " + " UNION ALL ".join(
    _issue_rows("ads_views", _ISSUE_CONDITIONS + [_OTHER_TYPE]) + _issue_rows("product_views", _ISSUE_CONDITIONS))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem-row counts per log and kind of problem, 0 where no row has it."""
    return quality.quality_report(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir),
                                  tables.advertiser_ids(spark, data_dir))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a null key, an unusable date or an unknown event type, with reasons."""
    return quality.quarantine(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir))
