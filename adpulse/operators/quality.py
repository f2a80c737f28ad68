"""Validation of the raw logs before ranking: date audit, problem counts, quarantine.

All checks are column expressions over the raw text. Counts per advertiser
are aggregated before the active list is joined, so a hot advertiser's rows
are folded map-side and the join only sees one row per advertiser.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import log_day, midnight_day, parse_iso_timestamp
from adpulse.operators.filtering import active_advertisers
from adpulse.schemas import CLICK, IMPRESSION

ADS_ISSUES = ["rows", "null_advertiser", "inactive_advertiser", "null_product", "unparsed_date",
              "not_midnight", "other_type"]
VIEWS_ISSUES = ["rows", "null_advertiser", "inactive_advertiser", "null_product", "unparsed_date",
                "not_midnight"]


def other_type(type_text: Column) -> Column:
    """True when an ad row's type is null or not exactly ``click`` or ``impression``."""
    return type_text.isNull() | ~type_text.isin(CLICK, IMPRESSION)


def date_audit(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Per distinct date text of both logs (null is one value): its parse, its day and row counts.

    Texts are grouped first, so the parse runs once per distinct text.
    """
    texts = ads.select(F.col("date").alias("date_text"), F.lit(1).alias("a"), F.lit(0).alias("v")).unionByName(
        views.select(F.col("date").alias("date_text"), F.lit(0).alias("a"), F.lit(1).alias("v")))
    counts = texts.groupBy("date_text").agg(
        F.sum("a").cast("bigint").alias("ad_rows"), F.sum("v").cast("bigint").alias("view_rows"))
    parsed = parse_iso_timestamp(F.col("date_text"))
    return counts.select(
        "date_text",
        parsed.alias("parsed"),
        F.when(parsed == F.date_trunc("day", parsed), F.to_date(parsed)).alias("day"),
        "ad_rows", "view_rows",
    )


def _issue_totals(log: DataFrame, advertiser_ids: DataFrame, issues: list[str]) -> DataFrame:
    parsed = parse_iso_timestamp(F.col("date"))
    per_row = {
        "null_product": F.col("product_id").isNull(),
        "unparsed_date": parsed.isNull(),
        "not_midnight": parsed.isNotNull() & (parsed != F.date_trunc("day", parsed)),
        "other_type": other_type(F.col("type")) if "type" in log.columns else F.lit(False),
    }
    row_issues = [i for i in issues if i in per_row]
    per_advertiser = log.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(per_row[i]).alias(i) for i in row_issues])
    active = active_advertisers(advertiser_ids).select("advertiser_id", F.lit(True).alias("active"))
    flagged = per_advertiser.join(active, "advertiser_id", "left")
    adv_null = F.col("advertiser_id").isNull()
    inactive = F.col("advertiser_id").isNotNull() & F.col("active").isNull()
    totals = {
        "rows": F.sum("rows"),
        "null_advertiser": F.sum(F.when(adv_null, F.col("rows"))),
        "inactive_advertiser": F.sum(F.when(inactive, F.col("rows"))),
        **{i: F.sum(i) for i in row_issues},
    }
    return flagged.agg(*[F.coalesce(totals[i], F.lit(0)).cast("bigint").alias(i) for i in issues])


def quality_report(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """(log, issue, rows) for every log and issue, 0 where no row has it.

    A row with several issues counts under each.
    """
    ads_totals = _issue_totals(ads, advertiser_ids, ADS_ISSUES).unpivot([], ADS_ISSUES, "issue", "rows")
    views_totals = _issue_totals(views, advertiser_ids, VIEWS_ISSUES).unpivot([], VIEWS_ISSUES, "issue", "rows")
    return (ads_totals.select(F.lit("ads_views").alias("log"), "issue", "rows")
            .unionByName(views_totals.select(F.lit("product_views").alias("log"), "issue", "rows")))


def quarantine(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Log rows with a problem, as their input text plus sorted reasons.

    Reasons: ``bad_date`` (no day can be read from the text), ``null_advertiser``,
    ``null_product`` and, for ads, ``other_type``. Inactive advertisers alone
    are not a problem. Repeated rows stay repeated.
    """
    def reasons(has_type: bool) -> Column:
        checks = [
            F.when(midnight_day(F.col("date")).isNull(), F.lit("bad_date")),
            F.when(F.col("advertiser_id").isNull(), F.lit("null_advertiser")),
            F.when(F.col("product_id").isNull(), F.lit("null_product")),
        ]
        if has_type:
            checks.append(F.when(other_type(F.col("type")), F.lit("other_type")))
        return F.array_compact(F.array(*checks))

    ads_rows = ads.select(F.lit("ads_views").alias("log"), "advertiser_id", "product_id", "type", "date",
                          reasons(True).alias("reasons"))
    view_rows = views.select(F.lit("product_views").alias("log"), "advertiser_id", "product_id",
                             F.lit(None).cast("string").alias("type"), "date", reasons(False).alias("reasons"))
    return ads_rows.unionByName(view_rows).where(F.size("reasons") > 0)


def advertiser_traffic(ads: DataFrame, views: DataFrame) -> DataFrame:
    """(advertiser_id, ad_rows, view_rows) over all log rows, pre-aggregated per log."""
    ad_counts = ads.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("ad_rows"))
    view_counts = views.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("view_rows"))
    both = ad_counts.select("advertiser_id", "ad_rows", F.lit(0).cast("bigint").alias("view_rows")).unionByName(
        view_counts.select("advertiser_id", F.lit(0).cast("bigint").alias("ad_rows"), "view_rows"))
    return both.groupBy("advertiser_id").agg(F.sum("ad_rows").alias("ad_rows"), F.sum("view_rows").alias("view_rows"))


def active_traffic(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Every distinct active entry with its row counts in both logs, 0 when none."""
    traffic = advertiser_traffic(ads, views)
    joined = active_advertisers(advertiser_ids).join(traffic, "advertiser_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("advertiser_id", F.coalesce("ad_rows", zero).alias("ad_rows"),
                         F.coalesce("view_rows", zero).alias("view_rows"))


def inactive_traffic(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame) -> DataFrame:
    """Log advertisers not on the active list, with the rows the filter drops for them."""
    traffic = advertiser_traffic(ads, views).where(F.col("advertiser_id").isNotNull())
    return traffic.join(active_advertisers(advertiser_ids), "advertiser_id", "left_anti")


def lookalike_products(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Products whose id one advertiser writes in several ways, with the events of each spelling.

    (advertiser_id, common_id, product_id, click, impression, views). Events
    are counted per spelling first, so ids are normalised once per spelling.
    """
    @F.pandas_udf("string")
    def canonical(ids: pd.Series) -> pd.Series:
        # Unicode normal form C without spaces around it; Spark has no function for the normal forms.
        return ids.map(lambda text: unicodedata.normalize("NFC", text).strip(" "))

    none = F.lit(0)
    events = ads.select(
        "advertiser_id", "product_id", F.coalesce((F.col("type") == CLICK).cast("int"), none).alias("click"),
        F.coalesce((F.col("type") == IMPRESSION).cast("int"), none).alias("impression"), none.alias("views"),
    ).unionByName(views.select("advertiser_id", "product_id", none.alias("click"), none.alias("impression"),
                               F.lit(1).alias("views")))
    spellings = events.dropna(subset=["advertiser_id", "product_id"]).groupBy("advertiser_id", "product_id").agg(
        *[F.sum(c).alias(c) for c in ("click", "impression", "views")])
    same = Window.partitionBy("advertiser_id", "common_id")
    counted = spellings.withColumn("common_id", canonical("product_id")).withColumn("n", F.count(F.lit(1)).over(same))
    return counted.where(F.col("n") > 1).select("advertiser_id", "common_id", "product_id", "click", "impression", "views")


def daily_traffic(ads: DataFrame, views: DataFrame) -> DataFrame:
    """(advertiser_id, date, click, impression, views) for every advertiser and day with a row in either log."""
    none = F.lit(0)
    ad_rows = ads.select("advertiser_id", log_day(F.col("date"), ads.schema["date"].dataType).alias("date"),
                         F.coalesce((F.col("type") == CLICK).cast("int"), none).alias("click"),
                         F.coalesce((F.col("type") == IMPRESSION).cast("int"), none).alias("impression"), none.alias("views"))
    view_rows = views.select("advertiser_id", log_day(F.col("date"), views.schema["date"].dataType).alias("date"),
                             none.alias("click"), none.alias("impression"), F.lit(1).alias("views"))
    return ad_rows.unionByName(view_rows).dropna(subset=["advertiser_id", "date"]).groupBy("advertiser_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("click", "impression", "views")])
