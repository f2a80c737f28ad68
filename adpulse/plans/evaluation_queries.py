"""Reports that judge the rankings and answer requests over logs and stored tables together.

As in the other report modules, each ``*_SQL`` constant is a DuckDB statement
over the folder's tables, written independently of the Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import ctr_model, evaluation, quality, serving
from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.plans.defaults import LOG_END, LOG_START, STORED_LOG_END, STORED_LOG_START
from adpulse.plans.log_queries import top_ctr_sql, top_product_sql
from adpulse.schemas import LOOKBACK_DAYS, TOP_CTR, TOP_PRODUCT
from adpulse.session import join_path, new_work_dir
from adpulse.sources import tables
from adpulse.sources.bucketed import BucketedHistories


def _rankings(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    ids = tables.advertiser_ids(spark, data_dir)
    return {TOP_CTR: top_ctr(filter_log(tables.ads_views(spark, data_dir), ids, start, end), ids, start, end),
            TOP_PRODUCT: top_product(filter_log(tables.product_views(spark, data_dir), ids, start, end))}


_DAY = dt.timedelta(days=1)
_FIRST, _LAST = LOG_START.isoformat(), (LOG_END - _DAY).isoformat()
_NEXT_DAY_LOG = ("SELECT date - 1 AS date, advertiser_id, product_id, {c} AS c, {v} AS v FROM (WITH {ctes} "
                 "SELECT * FROM {log} WHERE date BETWEEN DATE '{first}' + 1 AND DATE '{last}' + 1 AND product_id <> '-'{more})")
BACKTEST_MODELS_SQL = (
    f"WITH t AS (SELECT 'TOP_CTR' AS model, date, advertiser_id, product_id FROM (WITH {top_ctr_sql(_FIRST, _LAST)} "
    f"SELECT * FROM top) UNION ALL SELECT 'TOP_PRODUCT', date, advertiser_id, product_id FROM "
    f"(WITH {top_product_sql(_FIRST, _LAST)} SELECT * FROM top)), k AS (SELECT date, advertiser_id, product_id, "
    "sum(c) AS c, sum(v) AS v FROM ("
    + _NEXT_DAY_LOG.format(c=1, v=0, ctes=top_ctr_sql(_FIRST, _LAST), log="ads", first=_FIRST, last=_LAST,
                           more=" AND type = 'click'")
    + " UNION ALL "
    + _NEXT_DAY_LOG.format(c=0, v=1, ctes=top_product_sql(_FIRST, _LAST), log="views", first=_FIRST, last=_LAST, more="")
    + ") GROUP BY ALL), r AS (SELECT t.model, t.date, count(*) AS recommended, count(k.c) AS hits, sum(k.c) AS c, "
    "sum(k.v) AS v FROM t LEFT JOIN k USING (date, advertiser_id, product_id) WHERE t.product_id <> '-' GROUP BY ALL), "
    "a AS (SELECT date, sum(c) AS c, sum(v) AS v FROM k GROUP BY date), "
    f"d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{_FIRST}', TIMESTAMP '{_LAST}', INTERVAL 1 DAY)) AS DATE) AS date) "
    "SELECT d.date, m.model, coalesce(r.recommended, 0), coalesce(r.hits, 0), CAST(coalesce(a.c, 0) AS BIGINT), "
    "CAST(coalesce(r.c, 0) AS BIGINT), CAST(coalesce(a.v, 0) AS BIGINT), CAST(coalesce(r.v, 0) AS BIGINT) "
    "FROM d CROSS JOIN (VALUES ('TOP_CTR'), ('TOP_PRODUCT')) m(model) LEFT JOIN r ON r.date = d.date AND r.model = m.model "
    "LEFT JOIN a ON a.date = d.date")


def backtest_models(spark: SparkSession, data_dir: str, start: dt.date = LOG_START,
                    end: dt.date = LOG_END - _DAY) -> DataFrame:
    """Per day and model: how much of the next day's clicks and views fell on its recommended products."""
    ids = tables.advertiser_ids(spark, data_dir)
    ads, views = (filter_log(log, ids, start + _DAY, end + _DAY)
                  for log in (tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir)))
    return evaluation.next_day_hits(_rankings(spark, data_dir, start, end), ads, views, start, end)


def _differences_sql(model: str, table: str, ranking: str, columns: list[str]) -> str:
    names = ["click", "impression", "ctr", "views"]
    changed = " OR ".join(f"(s.{c} IS NULL) <> (n.{c} IS NULL) OR abs(s.{c} - n.{c}) > 1e-9" for c in columns)
    values = ", ".join(f"{side}.{c}" if c in columns else "NULL" for side in ("s", "n") for c in names)
    first, last = STORED_LOG_START.isoformat(), STORED_LOG_END.isoformat()
    return (f"SELECT '{model}', coalesce(s.date, n.date), coalesce(s.advertiser_id, n.advertiser_id), "
            "coalesce(s.product_id, n.product_id), CASE WHEN s.date IS NULL THEN 'missing' WHEN n.date IS NULL "
            f"THEN 'leftover' ELSE 'changed' END, {values} FROM (SELECT * FROM {table} WHERE date BETWEEN "
            f"DATE '{first}' AND DATE '{last}') s FULL JOIN (WITH {ranking} SELECT * FROM top) n ON s.date = n.date "
            "AND s.advertiser_id = n.advertiser_id AND s.product_id = n.product_id "
            f"WHERE s.date IS NULL OR n.date IS NULL OR {changed}")


_STORED_RANGE = (STORED_LOG_START.isoformat(), STORED_LOG_END.isoformat())
RECONCILE_STORED_RANKINGS_SQL = (
    _differences_sql(TOP_CTR, "topctr_results", top_ctr_sql(*_STORED_RANGE), ["click", "impression", "ctr"]) + " UNION ALL "
    + _differences_sql(TOP_PRODUCT, "topproduct_results", top_product_sql(*_STORED_RANGE), ["views"]))


def reconcile_stored_rankings(spark: SparkSession, data_dir: str, start: dt.date = STORED_LOG_START,
                              end: dt.date = STORED_LOG_END) -> DataFrame:
    """Where the stored rankings differ from rankings recomputed from the logs; nothing is repaired."""
    within = F.col("date").between(F.lit(start), F.lit(end))
    ctr_part, product_part = (
        evaluation.ranking_differences(tables.stored_results(spark, data_dir, model).where(within), fresh, model)
        for model, fresh in _rankings(spark, data_dir, start, end).items())
    return ctr_part.unionByName(product_part)


LOOKALIKE_PRODUCTS_SQL = (
    "WITH e AS (SELECT advertiser_id, product_id, type, 0 AS v FROM ads_views UNION ALL "
    "SELECT advertiser_id, product_id, NULL, 1 FROM product_views), "
    "c AS (SELECT advertiser_id, trim(nfc_normalize(product_id), ' ') AS common_id, product_id, "
    "count(*) FILTER (WHERE type = 'click') AS click, count(*) FILTER (WHERE type = 'impression') AS impression, "
    "CAST(sum(v) AS BIGINT) AS views FROM e WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) "
    "SELECT * FROM c WHERE EXISTS (SELECT 1 FROM c o WHERE o.advertiser_id = c.advertiser_id "
    "AND o.common_id = c.common_id AND o.product_id <> c.product_id)")


def lookalike_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose id is written in several ways in the logs, which splits their counts."""
    return quality.lookalike_products(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir))


_MIDNIGHT = ("regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') "
             "AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL AND advertiser_id IS NOT NULL")


def _request_list_sql(name: str, table: str, item: str, score: str, condition: str, order: str) -> str:
    return (f"{name} AS (SELECT r.advertiser_id, r.date, list({item} ORDER BY {order}s.{score} DESC NULLS LAST, s.product_id) "
            f"AS items FROM r JOIN {table} s ON s.advertiser_id = r.advertiser_id AND {condition} GROUP BY ALL)")


ANSWER_REPORT_REQUESTS_SQL = (
    "WITH e AS (SELECT advertiser_id, CAST(substr(date, 1, 10) AS DATE) AS date, type, 0 AS v FROM ads_views WHERE "
    f"{_MIDNIGHT} UNION ALL SELECT advertiser_id, CAST(substr(date, 1, 10) AS DATE), NULL, 1 FROM product_views WHERE {_MIDNIGHT}), "
    "r AS (SELECT DISTINCT advertiser_id, date FROM e), "
    "n AS (SELECT r.advertiser_id, r.date, count(*) FILTER (WHERE type = 'click') AS click, "
    "count(*) FILTER (WHERE type = 'impression') AS impression, CAST(sum(v) AS BIGINT) AS views FROM r JOIN e ON "
    "e.advertiser_id = r.advertiser_id AND e.date BETWEEN r.date - 7 AND r.date GROUP BY ALL), "
    + ", ".join([
        _request_list_sql("c", "topctr_results", "s.product_id", "ctr", "s.date = r.date", ""),
        _request_list_sql("p", "topproduct_results", "s.product_id", "views", "s.date = r.date", ""),
        _request_list_sql("hc", "topctr_results", "{'date': s.date, 'product_id': s.product_id, 'click': s.click, "
                          "'impression': s.impression, 'ctr': s.ctr}", "ctr", "s.date >= r.date - 7", "s.date DESC, "),
        _request_list_sql("hp", "topproduct_results", "{'date': s.date, 'product_id': s.product_id, 'views': s.views}",
                          "views", "s.date >= r.date - 7", "s.date DESC, ")])
    + " SELECT n.*, coalesce(c.items, []), coalesce(p.items, []), "
    "{'TOP_CTR': coalesce(hc.items, []), 'TOP_PRODUCT': coalesce(hp.items, [])} FROM n "
    + " ".join(f"LEFT JOIN {t} ON {t}.advertiser_id = n.advertiser_id AND {t}.date = n.date" for t in ("c", "p", "hc", "hp")))


def answer_report_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Traffic, recommendations and recent history for each request's own advertiser, day and range.

    ``requests`` has ``advertiser_id``, ``date`` and ``since``. Without it,
    every advertiser and day of the logs is asked for, a week back.
    """
    traffic = quality.daily_traffic(tables.ads_views(spark, data_dir), tables.product_views(spark, data_dir))
    if requests is None:
        requests = traffic.select("advertiser_id", "date", F.date_sub("date", LOOKBACK_DAYS).alias("since"))
    return serving.answer_requests(requests, traffic, tables.stored_results(spark, data_dir, TOP_CTR),
                                   tables.stored_results(spark, data_dir, TOP_PRODUCT))


def learn_product_ctr(spark: SparkSession, data_dir: str, start: dt.date = LOG_START, end: dt.date = LOG_END - 7 * _DAY,
                      test_end: dt.date = LOG_END) -> DataFrame:
    """Each product's clicks and impressions after ``end`` through ``test_end``, with the rate learned up to ``end``.

    The model is kept in a new folder under the session's shared folder: ``counts``
    and ``weights`` score later days, and ``report`` holds the test error.
    """
    root = new_work_dir(spark, "product-ctr")
    ids = tables.advertiser_ids(spark, data_dir)
    ads = filter_log(tables.ads_views(spark, data_dir), ids, start, end)
    weights = ctr_model.choose_weights(ads, start, end)
    spark.createDataFrame([weights], "product double, advertiser double").write.parquet(join_path(root, "weights"))
    ctr_model.product_counts(ads).write.parquet(join_path(root, "counts"))
    learned = spark.read.parquet(join_path(root, "counts"))
    later = ctr_model.product_counts(filter_log(tables.ads_views(spark, data_dir), ids, end + _DAY, test_end))
    rows = (ctr_model.with_wider_counts(later.filter("impression > 0"), learned)
            .select(*ctr_model.PRODUCT, "click", "impression", ctr_model.predicted(*weights).alias("predicted_ctr")))
    ctr_model.error_report(rows, learned).write.parquet(join_path(root, "report"))
    return rows


CONFIRMED_RECOMMENDATIONS_SQL = (
    "WITH r AS (SELECT c.*, p.product_id IS NOT NULL AS named FROM topctr_results c LEFT JOIN topproduct_results p "
    "USING (date, advertiser_id, product_id) WHERE c.product_id <> '-') "
    "SELECT date_trunc('month', date)::DATE, count(*), count(*) FILTER (named), "
    "sum(click) FILTER (named) / nullif(sum(impression) FILTER (named), 0), "
    "sum(click) FILTER (NOT named) / nullif(sum(impression) FILTER (NOT named), 0) FROM r GROUP BY 1")


def confirmed_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether products that both models recommend are clicked more often than those of TOP_CTR alone, per month."""
    root = new_work_dir(spark, "histories")
    histories = BucketedHistories(spark, root.rsplit("/", 1)[1].replace("-", "_"), root)
    for model in (TOP_CTR, TOP_PRODUCT):
        histories.load(model, tables.stored_results(spark, data_dir, model))
    return evaluation.confirmed_by_views(histories.read(TOP_CTR), histories.read(TOP_PRODUCT))
