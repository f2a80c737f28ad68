"""Table schemas, keys and model constants of the ad-recommendation service.

Raw logs arrive as text: every column is a string and any field may be null.
The two result tables are keyed by ``(date, advertiser_id, product_id)`` and
hold at most ``TOP_K`` products per advertiser and day from a fresh load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Model names exposed to callers; they are exact and case-sensitive.
TOP_CTR = "TOP_CTR"
TOP_PRODUCT = "TOP_PRODUCT"
MODELS = (TOP_CTR, TOP_PRODUCT)

# Product id of the row an advertiser gets when a model has nothing to recommend.
PLACEHOLDER = "-"

# Event types that count in the click-through model; other texts are not ad events.
CLICK = "click"
IMPRESSION = "impression"

# Products kept per advertiser and day, top changers reported, and history lookback in days.
TOP_K = 20
TOP_CHANGERS = 5
LOOKBACK_DAYS = 7

KEY = ["date", "advertiser_id", "product_id"]
DAY_GROUP = ["date", "advertiser_id"]

# Raw inputs, all text, columns resolved by header name.
ADS_VIEWS_COLUMNS = ["advertiser_id", "product_id", "type", "date"]
PRODUCT_VIEWS_COLUMNS = ["advertiser_id", "product_id", "date"]
ADVERTISER_IDS_COLUMNS = ["advertiser_id"]

ADS_VIEWS = T.StructType([T.StructField(c, T.StringType()) for c in ADS_VIEWS_COLUMNS])
PRODUCT_VIEWS = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_VIEWS_COLUMNS])
ADVERTISER_IDS = T.StructType([T.StructField(c, T.StringType()) for c in ADVERTISER_IDS_COLUMNS])

TOP_CTR_RESULT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("click", T.IntegerType()),
    T.StructField("impression", T.IntegerType()),
    T.StructField("ctr", T.DoubleType()),
])

TOP_PRODUCT_RESULT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("views", T.IntegerType()),
])

RESULT_SCHEMAS = {TOP_CTR: TOP_CTR_RESULT, TOP_PRODUCT: TOP_PRODUCT_RESULT}
VALUE_COLUMNS = {TOP_CTR: ["click", "impression", "ctr"], TOP_PRODUCT: ["views"]}
SCORE_COLUMN = {TOP_CTR: "ctr", TOP_PRODUCT: "views"}

# Both models in one frame, tagged by model, with the other model's values null.
TAGGED_RESULT_COLUMNS = ["model", "date", "advertiser_id", "product_id", "click", "impression", "ctr", "views"]


def result_columns(model: str) -> list[str]:
    """Column names of a model's result table, in storage order."""
    return [f.name for f in RESULT_SCHEMAS[check_model(model)].fields]


def check_model(model: str) -> str:
    """Return ``model`` if it names a model exactly; raise ``ValueError`` otherwise."""
    if model not in MODELS:
        raise ValueError(f"Invalid model {model!r}; use one of {', '.join(MODELS)}")
    return model
