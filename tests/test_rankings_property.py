"""Both models against a brute-force version on generated logs full of odd rows.

The logs are made up for the test: ids differ by case and trailing spaces,
types and date texts include near misses.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators.filtering import filter_log
from adpulse.operators.ranking import top_ctr, top_product
from adpulse.schemas import ADS_VIEWS, ADVERTISER_IDS, PRODUCT_VIEWS

DAY = dt.date(2024, 5, 2)
ADVERTISERS = ["A", "a", "A ", "B", None]
PRODUCTS = ["p1", "p2", "007", "7", "x y ", "-", None]
TYPES = ["click", "impression", "Click", " click", "hover", None]
DATES = ["2024-05-02", "2024-05-02 00:00:00", "2024-05-02 00:00:01", "2024-05-01", "02/05/2024", "2024-13-45", "", None]


def on_day(text):
    return text in ("2024-05-02", "2024-05-02 00:00:00")


def expected_top_ctr(ads, active, k=3):
    counts = defaultdict(lambda: [0, 0])
    for adv, product, kind, date in ads:
        if adv in active and on_day(date) and product is not None and kind in ("click", "impression"):
            counts[(adv, product)][0 if kind == "click" else 1] += 1
    out = set()
    for adv in active:
        scored = [(c / i if i else 0.0, p, c, i) for (a, p), (c, i) in counts.items() if a == adv]
        kept = sorted((s for s in scored if s[0] > 0), key=lambda s: (-s[0], s[1]))[:k]
        out |= {(DAY, adv, p, c, i, r) for r, p, c, i in kept} or {(DAY, adv, "-", 0, 0, 0.0)}
    return out


def expected_top_product(views, active, k=3):
    seen = {adv for adv, _, date in views if adv in active and on_day(date)}
    counts = Counter((adv, p) for adv, p, date in views if adv in active and on_day(date) and p is not None)
    out = set()
    for adv in seen:
        ranked = sorted(((n, p) for (a, p), n in counts.items() if a == adv), key=lambda s: (-s[0], s[1]))[:k]
        out |= {(DAY, adv, p, n) for n, p in ranked} or {(DAY, adv, "-", 0)}
    return out


ad_rows = st.lists(st.tuples(st.sampled_from(ADVERTISERS), st.sampled_from(PRODUCTS), st.sampled_from(TYPES),
                             st.sampled_from(DATES)), max_size=60)
view_rows = st.lists(st.tuples(st.sampled_from(ADVERTISERS), st.sampled_from(PRODUCTS), st.sampled_from(DATES)),
                     max_size=40)
active_lists = st.lists(st.sampled_from(ADVERTISERS), max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ads=ad_rows, views=view_rows, listed=active_lists)
def test_models_match_brute_force(spark, ads, views, listed):
    ids = spark.createDataFrame([(a,) for a in listed], ADVERTISER_IDS)
    active = {a for a in listed if a is not None}
    ads_df = spark.createDataFrame(ads, ADS_VIEWS)
    views_df = spark.createDataFrame(views, PRODUCT_VIEWS)
    ctr_rows = {tuple(r) for r in top_ctr(filter_log(ads_df, ids, DAY), ids, DAY, k=3).collect()}
    product_rows = {tuple(r) for r in top_product(filter_log(views_df, ids, DAY), k=3).collect()}
    assert ctr_rows == expected_top_ctr(ads, active)
    assert product_rows == expected_top_product(views, active)
