"""Jobs that write leave behind what the DuckDB statements say, and are safe to run again."""

from __future__ import annotations

import os

import pytest

from adpulse.plans import job_queries as jq
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, schema_of, spark_rows

KEYED = [("date", "date"), ("advertiser_id", "string"), ("product_id", "string")]
CTR = KEYED + [("click", "int"), ("impression", "int"), ("ctr", "double")]
PRODUCT = KEYED + [("views", "int")]
TAGGED = [("model", "string")] + CTR + [("views", "int")]

CASES = {
    "daily_run": (jq.daily_run, jq.DAILY_RUN_SQL, TAGGED),
    "resume_after_stop": (jq.resume_after_stop, jq.RESUME_AFTER_STOP_SQL, TAGGED),
    "backfill_range": (jq.backfill_range, jq.BACKFILL_RANGE_SQL, TAGGED),
    "filter_logs_job": (jq.filter_logs_job, jq.FILTER_LOGS_JOB_SQL,
                        [("log", "string"), ("advertiser_id", "string"), ("product_id", "string"),
                         ("type", "string"), ("date", "date")]),
    "top_ctr_job": (jq.top_ctr_job, jq.TOP_CTR_JOB_SQL, CTR),
    "top_product_job": (jq.top_product_job, jq.TOP_PRODUCT_JOB_SQL, PRODUCT),
    "load_top_ctr_job": (jq.load_top_ctr_job, jq.LOAD_TOP_CTR_JOB_SQL, CTR),
    "load_top_product_job": (jq.load_top_product_job, jq.LOAD_TOP_PRODUCT_JOB_SQL, PRODUCT),
    "upsert_top_ctr": (jq.upsert_top_ctr, jq.UPSERT_TOP_CTR_SQL, CTR),
    "upsert_top_product": (jq.upsert_top_product, jq.UPSERT_TOP_PRODUCT_SQL, PRODUCT),
    "snapshot_roundtrip": (jq.snapshot_roundtrip, jq.SNAPSHOT_ROUNDTRIP_SQL,
                           [("model", "string")] + CTR + [("views", "int")]),
    "filtered_log_roundtrip": (jq.filtered_log_roundtrip, jq.FILTERED_LOG_ROUNDTRIP_SQL,
                               [("advertiser_id", "string"), ("product_id", "string"), ("date", "date")]),
    "quarantine_bad_rows": (jq.quarantine_bad_rows, jq.QUARANTINE_BAD_ROWS_SQL,
                            [("log", "string"), ("advertiser_id", "string"), ("product_id", "string"),
                             ("type", "string"), ("date", "string"), ("reasons", "array<string>")]),
    "build_event_history": (jq.build_event_history, jq.BUILD_EVENT_HISTORY_SQL,
                            KEYED + [("click", "bigint"), ("impression", "bigint"), ("views", "bigint")]),
    "repair_stored_rankings": (jq.repair_stored_rankings, jq.REPAIR_STORED_RANKINGS_SQL, TAGGED),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql, schema = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    df = job(spark, data_dir)
    assert schema_of(df) == schema
    assert_same_rows(spark_rows(df), duck_rows(sql, data_dir))
