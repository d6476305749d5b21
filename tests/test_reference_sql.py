"""Each job at sf0.01 equals its reference SQL run in DuckDB."""

import pytest

from tests.conftest import assert_same_rows
from vitrine.plans import batch, lookups, maintenance, reports, studies, uploads
from vitrine.plans.sql import available, load

JOBS = {
    "top_ctr": batch.top_ctr,
    "top_products": batch.top_products,
    "product_view_counts": batch.product_view_counts,
    "click_impression_counts": batch.click_impression_counts,
    "product_ctr": batch.product_ctr,
    "daily_event_counts": batch.daily_event_counts,
    "validate_event_dates": batch.validate_event_dates,
    "filter_active_events": batch.filter_active_events,
    "backfill_rankings": batch.backfill_rankings,
    "backfill_with_past_allow_lists": batch.backfill_with_past_allow_lists,
    "update_allow_list_history": batch.update_allow_list_history,
    "backtest_recommendations": lookups.backtest_recommendations,
    "ranking_snapshot_retention": lookups.ranking_snapshot_retention,
    "compare_ranking_windows": studies.compare_ranking_windows,
    "repair_event_logs": maintenance.repair_event_logs,
    "rankings_as_received": batch.rankings_as_received,
    "incremental_rankings_as_received": batch.incremental_rankings_as_received,
    "restated_rankings": batch.restated_rankings,
    "verify_published_rankings": batch.verify_published_rankings,
    "upsert_cumulative_counts": batch.upsert_cumulative_counts,
    "dropped_events_report": reports.dropped_events_report,
    "duplicate_event_rows": reports.duplicate_event_rows,
    "near_duplicate_ids": reports.near_duplicate_ids,
    "event_type_values": reports.event_type_values,
    "late_arrivals": reports.late_arrivals,
    "allow_list_coverage": reports.allow_list_coverage,
    "advertiser_activity_summary": reports.advertiser_activity_summary,
    "first_seen_products": reports.first_seen_products,
    "daily_advertiser_ctr": reports.daily_advertiser_ctr,
    "ctr_anomalies": reports.ctr_anomalies,
    "unranked_active_advertisers": reports.unranked_active_advertisers,
    "recommendations_top_products": lookups.recommendations_top_products,
    "recommendations_top_ctr": lookups.recommendations_top_ctr,
    "recommendation_documents": lookups.recommendation_documents,
    "history_top_products": lookups.history_top_products,
    "history_top_ctr": lookups.history_top_ctr,
    "history_documents": lookups.history_documents,
    "advertiser_stats": lookups.advertiser_stats,
    "latest_snapshot_dates": lookups.latest_snapshot_dates,
    "stale_advertisers": lookups.stale_advertisers,
    "missing_snapshot_days": lookups.missing_snapshot_days,
    "duplicate_published_rows": lookups.duplicate_published_rows,
    "oversized_snapshots": lookups.oversized_snapshots,
    "daily_winners": lookups.daily_winners,
    "product_rank_history": lookups.product_rank_history,
    "ranking_changes": lookups.ranking_changes,
    "ranking_overlap": lookups.ranking_overlap,
    "advertiser_count_by_day": lookups.advertiser_count_by_day,
    "export_rankings_csv": lookups.export_rankings_csv,
    "ingest_csv_uploads": uploads.ingest_csv_uploads,
    "rank_uploaded_events": uploads.rank_uploaded_events,
    "upload_file_status": uploads.upload_file_status,
}


def test_every_sql_file_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(set(available()) & set(JOBS)))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same_rows(df, duck.execute(load(name)).fetchall())
