"""Shape of the physical plans: one scan per log, no Python in batch plans,
and no window without a partition key."""

import re

import pytest

from vitrine.operators import log_audits as A
from vitrine.operators import lookups as L
from vitrine.operators import rankings as R
from vitrine.operators import store_audits as S
from vitrine.operators.uploads import classify_files
from vitrine.plans.common import tables

RUN = "2024-12-15"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


@pytest.fixture(scope="module")
def t(spark, sf001):
    return tables(spark, sf001)


def test_daily_rankings_scan_each_log_once(t):
    plan = plan_of(R.daily_rankings_of(t.ads_views, t.product_views, t.advertiser_ids, RUN))
    assert scans(plan, "ads_views") == 1
    assert scans(plan, "product_views") == 1


def test_backfill_scans_each_log_once(t):
    plan = plan_of(R.backfill_rankings(t.ads_views, t.product_views, t.advertiser_ids, "2024-11-29", "2024-12-31"))
    assert scans(plan, "ads_views") == 1
    assert scans(plan, "product_views") == 1
    assert "Generate explode(sequence" in plan


def batch_plans(t):
    views, ctrs = t.stored_top_products, t.stored_top_ctr
    ads, pv, allow = t.ads_views, t.product_views, t.advertiser_ids
    yield R.top_products(pv, allow, RUN)
    yield R.top_ctr(ads, allow, RUN)
    yield R.backfill_rankings(ads, pv, allow, "2024-12-01", "2024-12-05")
    yield L.recommendation_documents(views, "TopProducts")
    yield L.history_documents(views, ctrs)
    yield L.ranking_changes(views, ctrs)
    yield L.ranking_overlap(views, ctrs)
    yield L.product_rank_history(views, ctrs)
    yield S.missing_snapshot_days(views, ctrs)
    yield S.stale_advertisers(views, ctrs, allow)
    yield A.dropped_events(ads, pv, allow, RUN)
    yield A.near_duplicate_ids(ads, pv, allow)
    yield A.advertiser_activity_summary(ads, pv, allow, RUN)
    yield classify_files(t.upload_lines)[1]


def test_batch_plans_stay_in_the_jvm_and_partition_every_window(t):
    for df in batch_plans(t):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert window.strip(), "a window without a partition key runs in one task"
