"""Rankings equal a brute-force computation on random small logs, whatever
the input order and partitioning."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators import rankings as R

RUN = dt.date(2024, 12, 1)
ADVERTISERS = ["a1", "A1", "a1 ", "a2", None]
PRODUCTS = ["p1", "p2", "p3", "007", "NA", None]
DATES = ["2024-11-30", "2024-12-01", "2024-12-01 23:59:59", "2024-12-01T00:00:00", "2024-12-02", None]
TYPES = ["click", "impression", "Click", "conversion", None]
ALLOWED = ["a1", "a2", "a2", None]


def day_of(text):
    if text is None:
        return None
    return dt.date.fromisoformat(text[:10])


def brute_views(rows, k):
    listed = {a for a in ALLOWED if a is not None}
    counts = Counter(
        (a, p) for a, p, d in rows if a in listed and p is not None and d is not None and day_of(d) <= RUN
    )
    per = defaultdict(list)
    for (a, p), n in counts.items():
        per[a].append((-n, p))
    return sorted((a, p, -n) for a, items in per.items() for n, p in sorted(items)[:k])


def brute_ctr(rows, k):
    listed = {a for a in ALLOWED if a is not None}
    clicks, shows = Counter(), Counter()
    for a, p, t, d in rows:
        if a in listed and p is not None and d is not None and day_of(d) <= RUN:
            if t == "click":
                clicks[(a, p)] += 1
            elif t == "impression":
                shows[(a, p)] += 1
    per = defaultdict(list)
    for key in set(clicks) & set(shows):
        per[key[0]].append((-(clicks[key] / shows[key]), key[1]))
    return sorted((a, p, -c) for a, items in per.items() for c, p in sorted(items)[:k])


view_rows = st.lists(st.tuples(st.sampled_from(ADVERTISERS), st.sampled_from(PRODUCTS), st.sampled_from(DATES)), max_size=40)
ad_rows = st.lists(
    st.tuples(st.sampled_from(ADVERTISERS), st.sampled_from(PRODUCTS), st.sampled_from(TYPES), st.sampled_from(DATES)),
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=view_rows, k=st.integers(min_value=1, max_value=3), parts=st.integers(min_value=1, max_value=5))
def test_top_products_equals_brute_force(spark, rows, k, parts):
    views = spark.createDataFrame(rows, "advertiser_id STRING, product_id STRING, date STRING").repartition(parts)
    allow = spark.createDataFrame([(a,) for a in ALLOWED], "advertiser_id STRING")
    got = sorted((r.advertiser_id, r.product_id, r.views) for r in R.top_products(views, allow, RUN, k).collect())
    assert got == brute_views(rows, k)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ad_rows, k=st.integers(min_value=1, max_value=3), parts=st.integers(min_value=1, max_value=5))
def test_top_ctr_equals_brute_force(spark, rows, k, parts):
    ads = spark.createDataFrame(rows, "advertiser_id STRING, product_id STRING, type STRING, date STRING").repartition(parts)
    allow = spark.createDataFrame([(a,) for a in ALLOWED], "advertiser_id STRING")
    got = sorted((r.advertiser_id, r.product_id, r.ctr) for r in R.top_ctr(ads, allow, RUN, k).collect())
    assert got == brute_ctr(rows, k)
