"""Every report with a SQL statement gives the same rows as DuckDB, with the published schema."""

from __future__ import annotations

import os

import pytest

from adpulse.plans import evaluation_queries as eq
from adpulse.plans import history_queries as hq
from adpulse.plans import log_queries as lq
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, schema_of, spark_rows

KEYED = "date date, advertiser_id string, product_id string"
HISTORY = ("struct<TOP_CTR:array<struct<date:date,product_id:string,click:int,impression:int,ctr:double>>,"
           "TOP_PRODUCT:array<struct<date:date,product_id:string,views:int>>>")

CASES = {
    "filter_ads_views": (lq.filter_ads_views, lq.FILTER_ADS_VIEWS_SQL,
                         "advertiser_id string, product_id string, type string, date date"),
    "filter_product_views": (lq.filter_product_views, lq.FILTER_PRODUCT_VIEWS_SQL,
                             "advertiser_id string, product_id string, date date"),
    "ctr_by_product": (lq.ctr_by_product, lq.CTR_BY_PRODUCT_SQL,
                       f"{KEYED}, click bigint, impression bigint, ctr double"),
    "views_by_product": (lq.views_by_product, lq.VIEWS_BY_PRODUCT_SQL, f"{KEYED}, views bigint"),
    "positive_ctr_products": (lq.positive_ctr_products, lq.POSITIVE_CTR_PRODUCTS_SQL,
                              f"{KEYED}, click bigint, impression bigint, ctr double, rank int"),
    "top_ctr_range": (lq.top_ctr_range, lq.TOP_CTR_RANGE_SQL, f"{KEYED}, click int, impression int, ctr double"),
    "top_product_range": (lq.top_product_range, lq.TOP_PRODUCT_RANGE_SQL, f"{KEYED}, views int"),
    "ctr_placeholders": (lq.ctr_placeholders, lq.CTR_PLACEHOLDERS_SQL,
                         "date date, advertiser_id string, reason string"),
    "product_placeholders": (lq.product_placeholders, lq.PRODUCT_PLACEHOLDERS_SQL,
                             "date date, advertiser_id string, rows bigint"),
    "advertiser_daily_ctr": (lq.advertiser_daily_ctr, lq.ADVERTISER_DAILY_CTR_SQL,
                             "date date, advertiser_id string, click bigint, impression bigint, ctr double"),
    "coverage_by_day": (lq.coverage_by_day, lq.COVERAGE_BY_DAY_SQL,
                        "date date, active bigint, ctr_ranked bigint, ctr_placeholders bigint, product_ranked bigint, "
                        "product_placeholders bigint, ctr_rows bigint, product_rows bigint"),
    "active_advertisers": (lq.active_advertisers, lq.ACTIVE_ADVERTISERS_SQL,
                           "advertiser_id string, ad_rows bigint, view_rows bigint"),
    "inactive_advertiser_traffic": (lq.inactive_advertiser_traffic, lq.INACTIVE_ADVERTISER_TRAFFIC_SQL,
                                    "advertiser_id string, ad_rows bigint, view_rows bigint"),
    "parse_log_dates": (lq.parse_log_dates, lq.PARSE_LOG_DATES_SQL,
                        "date_text string, parsed timestamp_ntz, day date, ad_rows bigint, view_rows bigint"),
    "log_quality_report": (lq.log_quality_report, lq.LOG_QUALITY_REPORT_SQL, "log string, issue string, rows bigint"),
    "total_advertisers": (hq.total_advertisers, hq.TOTAL_ADVERTISERS_SQL, "total_advertisers bigint"),
    "advertiser_universe": (hq.advertiser_universe, hq.ADVERTISER_UNIVERSE_SQL,
                            "advertiser_id string, in_top_ctr boolean, in_top_product boolean, first_date date, "
                            "last_date date"),
    "daily_product_sets": (hq.daily_product_sets, hq.DAILY_PRODUCT_SETS_SQL,
                           "model string, advertiser_id string, date date, products array<string>"),
    "day_over_day_changes": (hq.day_over_day_changes, hq.DAY_OVER_DAY_CHANGES_SQL,
                             "advertiser_id string, date date, products array<string>, "
                             "next_products array<string>, changed boolean"),
    "change_counts": (hq.change_counts, hq.CHANGE_COUNTS_SQL, "advertiser_id string, changes bigint"),
    "top_changers": (hq.top_changers, hq.TOP_CHANGERS_SQL, "rank int, advertiser_id string, changes bigint"),
    "recommendation_churn_by_day": (hq.recommendation_churn_by_day, hq.RECOMMENDATION_CHURN_BY_DAY_SQL,
                                    "date date, advertisers bigint, changed bigint"),
    "model_overlap": (hq.model_overlap, hq.MODEL_OVERLAP_SQL,
                      f"{KEYED}, click int, impression int, ctr double, views int"),
    "model_matches": (hq.model_matches, hq.MODEL_MATCHES_SQL, "model_matches bigint"),
    "model_matches_by_day": (hq.model_matches_by_day, hq.MODEL_MATCHES_BY_DAY_SQL, "date date, matches bigint"),
    "model_matches_by_advertiser": (hq.model_matches_by_advertiser, hq.MODEL_MATCHES_BY_ADVERTISER_SQL,
                                    "advertiser_id string, matches bigint"),
    "recommendations_route": (hq.recommendations_route, hq.RECOMMENDATIONS_ROUTE_SQL,
                              "advertiser_id string, model string, date date, recommendations array<string>"),
    "all_recommendations": (hq.all_recommendations, hq.ALL_RECOMMENDATIONS_SQL,
                            "advertiser_id string, model string, date date, recommendations array<string>"),
    "history_route": (hq.history_route, hq.HISTORY_ROUTE_SQL, f"advertiser_id string, history {HISTORY}"),
    "history_exploded": (hq.history_exploded, hq.HISTORY_EXPLODED_SQL,
                         "model string, position int, date date, product_id string, click int, impression int, "
                         "ctr double, views int"),
    "all_histories": (hq.all_histories, hq.ALL_HISTORIES_SQL, f"advertiser_id string, history {HISTORY}"),
    "stats_route": (hq.stats_route, hq.STATS_ROUTE_SQL,
                    "total_advertisers bigint, top_changers array<struct<advertiser_id:string,changes:bigint>>, "
                    "model_matches bigint"),
    "recommendation_streaks": (hq.recommendation_streaks, hq.RECOMMENDATION_STREAKS_SQL,
                               "model string, advertiser_id string, product_id string, days bigint, "
                               "longest_streak bigint, first_date date, last_date date"),
    "model_agreement": (hq.model_agreement, hq.MODEL_AGREEMENT_SQL,
                        "date date, advertiser_id string, ctr_products bigint, product_products bigint, "
                        "shared bigint, jaccard double"),
    "stale_recommendations": (hq.stale_recommendations, hq.STALE_RECOMMENDATIONS_SQL,
                              "model string, advertiser_id string, last_date date"),
    "history_gaps": (hq.history_gaps, hq.HISTORY_GAPS_SQL, "model string, advertiser_id string, date date"),
    "result_table_anomalies": (hq.result_table_anomalies, hq.RESULT_TABLE_ANOMALIES_SQL,
                               "model string, date date, advertiser_id string, rows bigint, over_limit boolean, "
                               "mixed_placeholder boolean"),
    "backtest_models": (eq.backtest_models, eq.BACKTEST_MODELS_SQL,
                        "date date, model string, recommended bigint, hits bigint, clicks bigint, "
                        "recommended_clicks bigint, views bigint, recommended_views bigint"),
    "reconcile_stored_rankings": (eq.reconcile_stored_rankings, eq.RECONCILE_STORED_RANKINGS_SQL,
                                  f"model string, {KEYED}, status string, stored_click int, stored_impression int, "
                                  "stored_ctr double, stored_views int, fresh_click int, fresh_impression int, "
                                  "fresh_ctr double, fresh_views int"),
    "lookalike_products": (eq.lookalike_products, eq.LOOKALIKE_PRODUCTS_SQL,
                           "advertiser_id string, common_id string, product_id string, click bigint, "
                           "impression bigint, views bigint"),
    "answer_report_requests": (eq.answer_report_requests, eq.ANSWER_REPORT_REQUESTS_SQL,
                               "advertiser_id string, date date, click bigint, impression bigint, views bigint, "
                               f"top_ctr array<string>, top_product array<string>, history {HISTORY}"),
}


def parse_schema(text: str) -> list[tuple[str, str]]:
    out, depth, token = [], 0, ""
    for ch in text + ",":
        if ch == "," and depth == 0:
            name, _, kind = token.strip().partition(" ")
            out.append((name, kind.replace(" ", "")))
            token = ""
            continue
        depth += ch == "<"
        depth -= ch == ">"
        token += ch
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    query, sql, schema = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    df = query(spark, data_dir)
    assert schema_of(df) == parse_schema(schema)
    assert_same_rows(spark_rows(df), duck_rows(sql, data_dir))
