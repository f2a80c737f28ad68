"""Serving lookups over the stored tables: recommendations and recent history.

Each answer is a nested record built with built-in aggregates. Lists are
ordered inside the array by sorting structs whose leading fields are the
sort keys (``collect_list`` alone keeps no order), then projecting the
payload out with ``transform``.

A lookup for one advertiser filters on ``advertiser_id`` and ``date``; on a
date-partitioned table sorted by advertiser both filters reach the scan.
The bulk exports group by advertiser; each group is one advertiser's rows
over a few days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.functions.metrics import days_since_epoch
from adpulse.schemas import LOOKBACK_DAYS, MODELS, SCORE_COLUMN, TOP_CTR, TOP_PRODUCT, check_model

CTR_ITEM = ["date", "product_id", "click", "impression", "ctr"]
PRODUCT_ITEM = ["date", "product_id", "views"]
CTR_LIST = "array<struct<date: date, product_id: string, click: int, impression: int, ctr: double>>"
PRODUCT_LIST = "array<struct<date: date, product_id: string, views: int>>"


def _by_score(score: Column) -> Column:
    """Sortable struct: score descending with nulls last, then product id ascending, carrying the id."""
    return F.struct(score.isNull().alias("k0"), (-score).alias("k1"), F.col("product_id").alias("k2"),
                    F.col("product_id").alias("v"))


def _by_date_and_score(model: str, item: list[str]) -> Column:
    """Sortable struct: date descending, score descending (nulls last), product id ascending, carrying the row."""
    score = F.col(SCORE_COLUMN[model])
    return F.struct(
        (-days_since_epoch(F.col("date"))).alias("k1"),
        score.isNull().alias("k2a"),
        (-score).alias("k2"),
        F.col("product_id").alias("k3"),
        F.struct(*item).alias("v"),
    )


def _sorted_payload(items: Column) -> Column:
    return F.transform(F.sort_array(items), lambda x: x["v"])


def recommendations(results: DataFrame, model: str, advertiser: str, day: dt.date | str) -> DataFrame:
    """One row (advertiser_id, model, date, recommendations) for one advertiser and day.

    Every stored product of that day, placeholder included, by score
    descending then product id. No rows give an empty list, still one row.
    The model name must be exact; any other raises ``ValueError``.
    """
    check_model(model)
    day = as_date(day)
    rows = results.where((F.col("advertiser_id") == F.lit(advertiser)) & (F.col("date") == F.lit(day)))
    lists = rows.agg(F.collect_list(_by_score(F.col(SCORE_COLUMN[model]))).alias("items"))
    return lists.select(
        F.lit(advertiser).alias("advertiser_id"),
        F.lit(model).alias("model"),
        F.lit(day).alias("date"),
        _sorted_payload(F.col("items")).alias("recommendations"),
    )


def stored_advertisers(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Distinct advertiser ids over both stored tables, all dates."""
    return top_ctr.select("advertiser_id").unionByName(top_product.select("advertiser_id")).distinct()


def all_recommendations(top_ctr: DataFrame, top_product: DataFrame, day: dt.date | str) -> DataFrame:
    """Recommendation lists of ``day`` for every stored advertiser and both models."""
    day = as_date(day)
    tagged = _tagged(top_ctr, top_product)
    on_day = tagged.where(F.col("date") == F.lit(day))
    lists = on_day.groupBy("advertiser_id", "model").agg(F.collect_list(_by_score(F.col("score"))).alias("items"))
    pairs = stored_advertisers(top_ctr, top_product).select(
        "advertiser_id", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    joined = pairs.join(lists, ["advertiser_id", "model"], "left")
    return joined.select(
        "advertiser_id", "model", F.lit(day).alias("date"),
        F.coalesce(_sorted_payload(F.col("items")), F.array().cast("array<string>")).alias("recommendations"),
    )


def _tagged(top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """Both stored tables in one frame with a model tag and a common ``score``."""
    ctr_rows = top_ctr.select(
        F.lit(TOP_CTR).alias("model"), "date", "advertiser_id", "product_id", "click", "impression", "ctr",
        F.lit(None).cast("int").alias("views"), F.col("ctr").alias("score"))
    product_rows = top_product.select(
        F.lit(TOP_PRODUCT).alias("model"), "date", "advertiser_id", "product_id",
        F.lit(None).cast("int").alias("click"), F.lit(None).cast("int").alias("impression"),
        F.lit(None).cast("double").alias("ctr"), "views", F.col("views").cast("double").alias("score"))
    return ctr_rows.unionByName(product_rows)


def _history_lists(rows: DataFrame, group: list[str]) -> DataFrame:
    ctr_item = F.when(F.col("model") == TOP_CTR, _by_date_and_score(TOP_CTR, CTR_ITEM))
    product_item = F.when(F.col("model") == TOP_PRODUCT, _by_date_and_score(TOP_PRODUCT, PRODUCT_ITEM))
    grouped = rows.groupBy(*group) if group else rows
    return grouped.agg(
        F.collect_list(ctr_item).alias("ctr_items"),
        F.collect_list(product_item).alias("product_items"),
    )


def _history_struct(ctr_items: Column, product_items: Column) -> Column:
    return F.struct(
        F.coalesce(_sorted_payload(ctr_items), F.array().cast(CTR_LIST)).alias(TOP_CTR),
        F.coalesce(_sorted_payload(product_items), F.array().cast(PRODUCT_LIST)).alias(TOP_PRODUCT),
    )


def history(top_ctr: DataFrame, top_product: DataFrame, advertiser: str, day: dt.date | str,
            lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row (advertiser_id, history) with both models' rows since ``day - lookback``.

    The window has no upper bound, so rows after ``day`` are included.
    Lists are newest first, then by score descending, then product id.
    """
    since = as_date(day) - dt.timedelta(days=lookback)
    rows = _tagged(top_ctr, top_product).where(
        (F.col("advertiser_id") == F.lit(advertiser)) & (F.col("date") >= F.lit(since)))
    lists = _history_lists(rows, [])
    return lists.select(F.lit(advertiser).alias("advertiser_id"),
                        _history_struct(F.col("ctr_items"), F.col("product_items")).alias("history"))


def history_rows(top_ctr: DataFrame, top_product: DataFrame, advertiser: str, day: dt.date | str,
                 lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The history of one advertiser as rows, with each row's position in its model's list."""
    since = as_date(day) - dt.timedelta(days=lookback)
    rows = _tagged(top_ctr, top_product).where(
        (F.col("advertiser_id") == F.lit(advertiser)) & (F.col("date") >= F.lit(since)))
    order = Window.partitionBy("model").orderBy(F.desc("date"), F.desc("score"), F.asc("product_id"))
    return rows.select(
        "model", F.row_number().over(order).alias("position"),
        "date", "product_id", "click", "impression", "ctr", "views")


def all_histories(top_ctr: DataFrame, top_product: DataFrame, day: dt.date | str,
                  lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """History records as of ``day`` for every stored advertiser; lists may be empty.

    Only recent rows are read in full; of older ones just the advertiser id.
    """
    since = as_date(day) - dt.timedelta(days=lookback)
    recent = _tagged(top_ctr.where(F.col("date") >= F.lit(since)), top_product.where(F.col("date") >= F.lit(since)))
    lists = stored_advertisers(top_ctr, top_product).join(_history_lists(recent, ["advertiser_id"]), "advertiser_id", "left")
    return lists.select("advertiser_id", _history_struct(F.col("ctr_items"), F.col("product_items")).alias("history"))

def answer_requests(requests: DataFrame, traffic: DataFrame, top_ctr: DataFrame, top_product: DataFrame) -> DataFrame:
    """One row per request with its traffic, both recommendation lists and recent history.

    ``requests`` has ``advertiser_id``, ``date`` and ``since``; ``traffic`` has
    one row per advertiser and day with ``click``, ``impression`` and ``views``.
    Traffic counts from ``since`` through ``date``, history from ``since`` on
    without an upper bound, and the lists are those stored for ``date``.

    Only rows of requested advertisers since their earliest requested day are
    read on. They are gathered once for each advertiser, and a request then
    picks from these arrays.
    """
    asked = requests.groupBy("advertiser_id").agg(F.min(F.least("date", "since")).alias("earliest"))

    def needed(rows: DataFrame) -> DataFrame:
        return rows.join(asked, "advertiser_id").filter(F.col("date") >= F.col("earliest")).select(rows.columns)

    traffic, top_ctr, top_product = needed(traffic), needed(top_ctr), needed(top_product)
    days = traffic.groupBy("advertiser_id").agg(
        F.collect_list(F.struct("date", "click", "impression", "views")).alias("days"))
    lists = _history_lists(_tagged(top_ctr, top_product), ["advertiser_id"]).select(
        "advertiser_id", _history_struct(F.col("ctr_items"), F.col("product_items")).alias("stored"))
    found = requests.join(days, "advertiser_id", "left").join(lists, "advertiser_id", "left")

    def total(name: str) -> Column:
        inside = F.filter("days", lambda d: d["date"].between(F.col("since"), F.col("date")))
        return F.coalesce(F.aggregate(inside, F.lit(0).cast("bigint"), lambda sum_, d: sum_ + d[name]),
                          F.lit(0).cast("bigint")).alias(name)

    def on_day(model: str) -> Column:
        rows = F.filter(F.col("stored")[model], lambda x: x["date"] == F.col("date"))
        return F.coalesce(F.transform(rows, lambda x: x["product_id"]), F.array().cast("array<string>"))

    def recent(model: str, empty: str) -> Column:
        rows = F.filter(F.col("stored")[model], lambda x: x["date"] >= F.col("since"))
        return F.coalesce(rows, F.array().cast(empty)).alias(model)

    return found.select(
        "advertiser_id", "date", total("click"), total("impression"), total("views"),
        on_day(TOP_CTR).alias("top_ctr"), on_day(TOP_PRODUCT).alias("top_product"),
        F.struct(recent(TOP_CTR, CTR_LIST), recent(TOP_PRODUCT, PRODUCT_LIST)).alias("history"))


def as_documents(records: DataFrame) -> DataFrame:
    """Each record as one JSON document (``document`` STRING), as a serving response body.

    Dates render as ``YYYY-MM-DD``; nested lists keep their order; null fields are kept as null.
    """
    options = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}
    return records.select(F.to_json(F.struct(*records.columns), options).alias("document"))
