"""Reports over the stored ranking histories of a data folder.

These answer the serving questions (recommendations, statistics, history)
and audit the stored tables. Advertiser, day and model are keywords with
defaults. ``*_SQL`` constants are DuckDB statements over
the folder's tables, written independently of the Spark plans, used to test
them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import audits, changes, serving, stats
from adpulse.plans.defaults import RUN_DATE, SPOTLIGHT_ADVERTISER
from adpulse.schemas import MODELS, TOP_CTR, TOP_PRODUCT
from adpulse.sources import tables


def _ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stored_results(spark, data_dir, TOP_CTR)


def _product(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stored_results(spark, data_dir, TOP_PRODUCT)


# --- Totals and universe ---------------------------------------------------------------------

TOTAL_ADVERTISERS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_advertisers FROM "
    "(SELECT advertiser_id FROM topctr_results UNION SELECT advertiser_id FROM topproduct_results)")


def total_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct advertisers over both stored tables, all dates."""
    return stats.total_advertisers(_ctr(spark, data_dir), _product(spark, data_dir))


def approx_total_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct advertisers over both stored tables."""
    return stats.approx_total_advertisers(_ctr(spark, data_dir), _product(spark, data_dir))


ADVERTISER_UNIVERSE_SQL = (
    "WITH ids AS (SELECT advertiser_id FROM topctr_results UNION SELECT advertiser_id FROM topproduct_results) "
    "SELECT i.advertiser_id, "
    "EXISTS (SELECT 1 FROM topctr_results c WHERE c.advertiser_id = i.advertiser_id) AS in_top_ctr, "
    "EXISTS (SELECT 1 FROM topproduct_results p WHERE p.advertiser_id = i.advertiser_id) AS in_top_product, "
    "(SELECT min(date) FROM (SELECT date FROM topctr_results c WHERE c.advertiser_id = i.advertiser_id "
    "UNION ALL SELECT date FROM topproduct_results p WHERE p.advertiser_id = i.advertiser_id)) AS first_date, "
    "(SELECT max(date) FROM (SELECT date FROM topctr_results c WHERE c.advertiser_id = i.advertiser_id "
    "UNION ALL SELECT date FROM topproduct_results p WHERE p.advertiser_id = i.advertiser_id)) AS last_date "
    "FROM ids i")


def advertiser_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored advertiser, which tables hold it, and its first and last stored day."""
    return stats.advertiser_universe(_ctr(spark, data_dir), _product(spark, data_dir))


# --- Product sets and changes -----------------------------------------------------------------

DAILY_PRODUCT_SETS_SQL = (
    "SELECT 'TOP_CTR' AS model, advertiser_id, date, list(product_id ORDER BY product_id) AS products "
    "FROM topctr_results GROUP BY advertiser_id, date UNION ALL "
    "SELECT 'TOP_PRODUCT', advertiser_id, date, list(product_id ORDER BY product_id) "
    "FROM topproduct_results GROUP BY advertiser_id, date")


def daily_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted product set per model, advertiser and stored day."""
    ctr_sets = changes.daily_product_sets(_ctr(spark, data_dir)).select(F.lit(TOP_CTR).alias("model"), "*")
    product_sets = changes.daily_product_sets(_product(spark, data_dir)).select(F.lit(TOP_PRODUCT).alias("model"), "*")
    return ctr_sets.unionByName(product_sets)


# The SQL statements pair each day with the next by a self-join instead of a window.
_SETS = ("sets AS (SELECT advertiser_id, date, list(product_id ORDER BY product_id) AS products "
         "FROM topctr_results GROUP BY advertiser_id, date), "
         "pairs AS (SELECT s.advertiser_id, s.date, s.products, n.products AS next_products, "
         "n.products IS NULL OR s.products <> n.products AS changed FROM sets s LEFT JOIN sets n "
         "ON n.advertiser_id = s.advertiser_id AND n.date = s.date + INTERVAL 1 DAY)")

DAY_OVER_DAY_CHANGES_SQL = f"WITH {_SETS} SELECT * FROM pairs"


def day_over_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and stored TOP_CTR day: its product set, the next day's, and whether they differ."""
    return changes.day_over_day(_ctr(spark, data_dir))


CHANGE_COUNTS_SQL = (f"WITH {_SETS} SELECT advertiser_id, CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changes "
                     "FROM pairs GROUP BY advertiser_id")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day TOP_CTR set changes per stored advertiser."""
    return changes.change_counts(_ctr(spark, data_dir))


TOP_CHANGERS_SQL = (
    f"WITH {_SETS}, c AS (SELECT advertiser_id, count(*) FILTER (WHERE changed) AS changes FROM pairs "
    "GROUP BY advertiser_id) SELECT CAST(row_number() OVER (ORDER BY changes DESC, advertiser_id) AS INTEGER) AS rank, "
    "advertiser_id, CAST(changes AS BIGINT) AS changes FROM c ORDER BY changes DESC, advertiser_id LIMIT 5")


def top_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five advertisers whose TOP_CTR set changes on most days, ranked."""
    return changes.top_changers(_ctr(spark, data_dir))


RECOMMENDATION_CHURN_BY_DAY_SQL = (
    f"WITH {_SETS} SELECT date, CAST(count(*) AS BIGINT) AS advertisers, "
    "CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changed FROM pairs GROUP BY date")


def recommendation_churn_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: advertisers with TOP_CTR rows and how many change by the next day."""
    return changes.churn_by_day(_ctr(spark, data_dir))


# --- Agreement between the models -------------------------------------------------------------

MODEL_OVERLAP_SQL = (
    "SELECT c.date, c.advertiser_id, c.product_id, c.click, c.impression, c.ctr, p.views "
    "FROM topctr_results c JOIN topproduct_results p USING (date, advertiser_id, product_id)")


def model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys recommended by both models, with both models' values."""
    return stats.model_overlap(_ctr(spark, data_dir), _product(spark, data_dir))


MODEL_MATCHES_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS model_matches FROM topctr_results c "
    "WHERE EXISTS (SELECT 1 FROM topproduct_results p WHERE p.date = c.date "
    "AND p.advertiser_id = c.advertiser_id AND p.product_id = c.product_id)")


def model_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored keys both models share."""
    return stats.model_matches(_ctr(spark, data_dir), _product(spark, data_dir))


def _matches_by_sql(column: str) -> str:
    return (f"WITH v AS (SELECT {column} FROM topctr_results UNION SELECT {column} FROM topproduct_results), "
            "m AS (SELECT c.* FROM topctr_results c JOIN topproduct_results p USING (date, advertiser_id, product_id)) "
            f"SELECT v.{column}, CAST((SELECT count(*) FROM m WHERE m.{column} = v.{column}) AS BIGINT) AS matches "
            "FROM v")


MODEL_MATCHES_BY_DAY_SQL = _matches_by_sql("date")
MODEL_MATCHES_BY_ADVERTISER_SQL = _matches_by_sql("advertiser_id")


def model_matches_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared keys per stored day, 0 where none."""
    return stats.model_matches_by(_ctr(spark, data_dir), _product(spark, data_dir), "date")


def model_matches_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared keys per stored advertiser over all days, 0 where none."""
    return stats.model_matches_by(_ctr(spark, data_dir), _product(spark, data_dir), "advertiser_id")


STATS_ROUTE_SQL = (
    f"WITH {_SETS}, c AS (SELECT advertiser_id, CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changes "
    "FROM pairs GROUP BY advertiser_id), t AS (SELECT * FROM c ORDER BY changes DESC, advertiser_id LIMIT 5) "
    f"SELECT ({TOTAL_ADVERTISERS_SQL}) AS total_advertisers, "
    "(SELECT coalesce(list({'advertiser_id': advertiser_id, 'changes': changes} "
    "ORDER BY changes DESC, advertiser_id), []) FROM t) AS top_changers, "
    f"({MODEL_MATCHES_SQL}) AS model_matches")


def stats_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statistics record: advertiser total, top five changers, model matches."""
    return stats.stats(_ctr(spark, data_dir), _product(spark, data_dir))


# --- Serving lookups ---------------------------------------------------------------------------

RECOMMENDATIONS_ROUTE_SQL = (
    "SELECT 'F6TQJ3TWVCAJ1' AS advertiser_id, 'TOP_CTR' AS model, DATE '2024-05-02' AS date, "
    "coalesce((SELECT list(product_id ORDER BY ctr DESC, product_id) FROM topctr_results "
    "WHERE advertiser_id = 'F6TQJ3TWVCAJ1' AND date = DATE '2024-05-02'), []::VARCHAR[]) AS recommendations "
    "UNION ALL SELECT 'F6TQJ3TWVCAJ1', 'TOP_PRODUCT', DATE '2024-05-02', "
    "coalesce((SELECT list(product_id ORDER BY views DESC, product_id) FROM topproduct_results "
    "WHERE advertiser_id = 'F6TQJ3TWVCAJ1' AND date = DATE '2024-05-02'), []::VARCHAR[])")


def recommendations_route(spark: SparkSession, data_dir: str, advertiser: str = SPOTLIGHT_ADVERTISER,
                          day: dt.date = RUN_DATE, models: tuple[str, ...] = MODELS) -> DataFrame:
    """An advertiser's recommendation lists on a day, one row per model."""
    lists = [serving.recommendations(tables.stored_results(spark, data_dir, model), model, advertiser, day) for model in models]
    return reduce(DataFrame.unionByName, lists)


ALL_RECOMMENDATIONS_SQL = (
    "WITH ids AS (SELECT advertiser_id FROM topctr_results UNION SELECT advertiser_id FROM topproduct_results) "
    "SELECT i.advertiser_id, 'TOP_CTR' AS model, DATE '2024-05-02' AS date, "
    "coalesce((SELECT list(product_id ORDER BY ctr DESC, product_id) FROM topctr_results c "
    "WHERE c.advertiser_id = i.advertiser_id AND c.date = DATE '2024-05-02'), []::VARCHAR[]) AS recommendations "
    "FROM ids i UNION ALL SELECT i.advertiser_id, 'TOP_PRODUCT', DATE '2024-05-02', "
    "coalesce((SELECT list(product_id ORDER BY views DESC, product_id) FROM topproduct_results p "
    "WHERE p.advertiser_id = i.advertiser_id AND p.date = DATE '2024-05-02'), []::VARCHAR[]) FROM ids i")


def all_recommendations(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Run-date recommendation lists of every stored advertiser for both models."""
    return serving.all_recommendations(_ctr(spark, data_dir), _product(spark, data_dir), day)


def _history_sql(advertiser_filter: str) -> str:
    return (
        "(SELECT coalesce(list({'date': date, 'product_id': product_id, 'click': click, 'impression': impression, "
        "'ctr': ctr} ORDER BY date DESC, ctr DESC, product_id), []) FROM topctr_results c "
        f"WHERE c.advertiser_id = {advertiser_filter} AND c.date >= DATE '2024-04-25') AS ctr_list, "
        "(SELECT coalesce(list({'date': date, 'product_id': product_id, 'views': views} "
        "ORDER BY date DESC, views DESC, product_id), []) FROM topproduct_results p "
        f"WHERE p.advertiser_id = {advertiser_filter} AND p.date >= DATE '2024-04-25') AS product_list")


HISTORY_ROUTE_SQL = (
    f"SELECT 'F6TQJ3TWVCAJ1' AS advertiser_id, {{'TOP_CTR': ctr_list, 'TOP_PRODUCT': product_list}} AS history "
    f"FROM (SELECT {_history_sql(repr(SPOTLIGHT_ADVERTISER))})")


def history_route(spark: SparkSession, data_dir: str,
                  advertiser: str = SPOTLIGHT_ADVERTISER, day: dt.date = RUN_DATE) -> DataFrame:
    """The spotlight advertiser's recent history of both models as one nested record."""
    return serving.history(_ctr(spark, data_dir), _product(spark, data_dir), advertiser, day)


HISTORY_EXPLODED_SQL = (
    "SELECT 'TOP_CTR' AS model, CAST(row_number() OVER (ORDER BY date DESC, ctr DESC, product_id) AS INTEGER) "
    "AS position, date, product_id, click, impression, ctr, CAST(NULL AS INTEGER) AS views FROM topctr_results "
    "WHERE advertiser_id = 'F6TQJ3TWVCAJ1' AND date >= DATE '2024-04-25' UNION ALL "
    "SELECT 'TOP_PRODUCT', CAST(row_number() OVER (ORDER BY date DESC, views DESC, product_id) AS INTEGER), "
    "date, product_id, NULL, NULL, NULL, views FROM topproduct_results "
    "WHERE advertiser_id = 'F6TQJ3TWVCAJ1' AND date >= DATE '2024-04-25'")


def history_exploded(spark: SparkSession, data_dir: str,
                     advertiser: str = SPOTLIGHT_ADVERTISER, day: dt.date = RUN_DATE) -> DataFrame:
    """The spotlight advertiser's recent history, one row per list element with its position."""
    return serving.history_rows(_ctr(spark, data_dir), _product(spark, data_dir), advertiser, day)


ALL_HISTORIES_SQL = (
    "WITH ids AS (SELECT advertiser_id FROM topctr_results UNION SELECT advertiser_id FROM topproduct_results) "
    "SELECT advertiser_id, {'TOP_CTR': ctr_list, 'TOP_PRODUCT': product_list} AS history FROM "
    f"(SELECT i.advertiser_id, {_history_sql('i.advertiser_id')} FROM ids i)")


def all_histories(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Recent history records as of the run date for every stored advertiser."""
    return serving.all_histories(_ctr(spark, data_dir), _product(spark, data_dir), day)


# --- Audits ---------------------------------------------------------------------------------------

def _stale_sql(model: str, table: str) -> str:
    return (f"SELECT '{model}' AS model, a.advertiser_id, (SELECT max(date) FROM {table} t WHERE "
            "t.advertiser_id = a.advertiser_id AND t.date < DATE '2024-05-02') AS last_date FROM active a "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.advertiser_id = a.advertiser_id "
            "AND t.date = DATE '2024-05-02')")


STALE_RECOMMENDATIONS_SQL = (
    "WITH active AS (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL) "
    f"{_stale_sql('TOP_CTR', 'topctr_results')} UNION ALL {_stale_sql('TOP_PRODUCT', 'topproduct_results')}")


def stale_recommendations(spark: SparkSession, data_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Active advertisers without stored rows on the run date, per model, with their last earlier day."""
    ids = tables.advertiser_ids(spark, data_dir)
    return audits.stale_advertisers(ids, _ctr(spark, data_dir), TOP_CTR, day).unionByName(
        audits.stale_advertisers(ids, _product(spark, data_dir), TOP_PRODUCT, day))


def _gaps_sql(model: str, table: str) -> str:
    return (f"SELECT '{model}' AS model, s.advertiser_id, CAST(d AS DATE) AS date FROM "
            f"(SELECT advertiser_id, min(date) AS lo, max(date) AS hi FROM {table} GROUP BY advertiser_id) s, "
            "unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d) "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.advertiser_id = s.advertiser_id "
            "AND t.date = CAST(d AS DATE))")


HISTORY_GAPS_SQL = f"{_gaps_sql('TOP_CTR', 'topctr_results')} UNION ALL {_gaps_sql('TOP_PRODUCT', 'topproduct_results')}"


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days inside each advertiser's stored span, per model."""
    return audits.history_gaps(_ctr(spark, data_dir), TOP_CTR).unionByName(
        audits.history_gaps(_product(spark, data_dir), TOP_PRODUCT))


def _anomaly_sql(model: str, table: str) -> str:
    return (f"SELECT '{model}' AS model, date, advertiser_id, CAST(count(*) AS BIGINT) AS rows, count(*) > 20 AS "
            "over_limit, bool_or(product_id = '-') AND count(*) > 1 AS mixed_placeholder "
            f"FROM {table} GROUP BY date, advertiser_id "
            "HAVING count(*) > 20 OR (bool_or(product_id = '-') AND count(*) > 1)")


RESULT_TABLE_ANOMALIES_SQL = (
    f"{_anomaly_sql('TOP_CTR', 'topctr_results')} UNION ALL {_anomaly_sql('TOP_PRODUCT', 'topproduct_results')}")


def result_table_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored advertiser-days a fresh load could not produce; reported, never repaired."""
    return audits.shape_anomalies(_ctr(spark, data_dir), TOP_CTR).unionByName(
        audits.shape_anomalies(_product(spark, data_dir), TOP_PRODUCT))


# --- Stability and agreement -------------------------------------------------------------------------

def _streaks_sql(model: str, table: str) -> str:
    return (f"SELECT '{model}' AS model, advertiser_id, product_id, CAST(sum(n) AS BIGINT) AS days, "
            "CAST(max(n) AS BIGINT) AS longest_streak, min(lo) AS first_date, max(hi) AS last_date FROM "
            "(SELECT advertiser_id, product_id, count(*) AS n, min(date) AS lo, max(date) AS hi FROM "
            "(SELECT advertiser_id, product_id, date, date - CAST(row_number() OVER (PARTITION BY advertiser_id, "
            f"product_id ORDER BY date) AS INTEGER) AS island FROM {table} WHERE product_id <> '-') "
            "GROUP BY advertiser_id, product_id, island) GROUP BY advertiser_id, product_id")


RECOMMENDATION_STREAKS_SQL = (f"{_streaks_sql('TOP_CTR', 'topctr_results')} UNION ALL "
                              f"{_streaks_sql('TOP_PRODUCT', 'topproduct_results')}")


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, advertiser and product: days recommended and the longest run of consecutive days."""
    return changes.recommendation_streaks(_ctr(spark, data_dir), TOP_CTR).unionByName(
        changes.recommendation_streaks(_product(spark, data_dir), TOP_PRODUCT))


MODEL_AGREEMENT_SQL = (
    "WITH days AS (SELECT date, advertiser_id FROM topctr_results UNION "
    "SELECT date, advertiser_id FROM topproduct_results), "
    "c AS (SELECT * FROM topctr_results WHERE product_id <> '-'), "
    "p AS (SELECT * FROM topproduct_results WHERE product_id <> '-'), "
    "n AS (SELECT d.date, d.advertiser_id, "
    "(SELECT count(*) FROM c WHERE c.date = d.date AND c.advertiser_id = d.advertiser_id) AS ctr_products, "
    "(SELECT count(*) FROM p WHERE p.date = d.date AND p.advertiser_id = d.advertiser_id) AS product_products, "
    "(SELECT count(*) FROM c JOIN p USING (date, advertiser_id, product_id) "
    "WHERE c.date = d.date AND c.advertiser_id = d.advertiser_id) AS shared FROM days d) "
    "SELECT date, advertiser_id, CAST(ctr_products AS BIGINT) AS ctr_products, "
    "CAST(product_products AS BIGINT) AS product_products, CAST(shared AS BIGINT) AS shared, "
    "CASE WHEN ctr_products + product_products - shared > 0 "
    "THEN shared::DOUBLE / (ctr_products + product_products - shared) END AS jaccard FROM n")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser-day: each model's real products, the shared ones, and their Jaccard overlap."""
    return stats.model_agreement(_ctr(spark, data_dir), _product(spark, data_dir))
