"""Approximate jobs stay within their stated error of the exact answers."""

import math
from collections import defaultdict

from vitrine.plans import batch, lookups, sketches


def exact_views(spark, root):
    per = defaultdict(dict)
    for r in batch.product_view_counts(spark, root).collect():
        per[r["advertiser_id"]][r["product_id"]] = r["views"]
    return per


def test_advertiser_count_within_5_percent(spark, sf001):
    exact = lookups.advertiser_stats(spark, sf001).first()
    est = {r["model"]: r["estimate"] for r in sketches.approx_advertiser_count(spark, sf001).collect()}
    assert abs(est["TopProducts"] - exact["top_products_advertisers"]) <= 0.05 * exact["top_products_advertisers"]
    assert abs(est["TopCTR"] - exact["top_ctr_advertisers"]) <= 0.05 * exact["top_ctr_advertisers"]


def test_distinct_products_within_5_percent(spark, sf001):
    exact = exact_views(spark, sf001)
    est = {r["advertiser_id"]: r["estimate"] for r in sketches.approx_distinct_products(spark, sf001).collect()}
    assert set(est) == set(exact)
    for adv, products in exact.items():
        assert abs(est[adv] - len(products)) <= 0.05 * len(products)


def test_top_products_error_bounds(spark, sf001):
    exact = exact_views(spark, sf001)
    got = defaultdict(dict)
    for r in sketches.approx_top_products(spark, sf001).collect():
        got[r["advertiser_id"]][r["product_id"]] = r["views_estimate"]
    assert set(got) == set(exact)
    for adv, views in exact.items():
        n = sum(views.values())
        ranked = sorted(views.values(), reverse=True)
        t = ranked[19] if len(ranked) >= 20 else 0
        listed = got[adv]
        assert len(listed) == min(20, len(views))
        for product, estimate in listed.items():
            assert abs(estimate - views[product]) <= 0.01 * n
            assert views[product] >= t - 0.02 * n
        for product, v in views.items():
            if v > t + 0.02 * n:
                assert product in listed


def test_quantiles_rank_error(spark, sf001):
    exact = exact_views(spark, sf001)
    for r in sketches.approx_views_quantiles(spark, sf001).collect():
        values = sorted(exact[r["advertiser_id"]].values())
        n = len(values)
        assert r["products"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = values.index(r[col]) + 1
            hi = n - values[::-1].index(r[col])
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
