"""Each query with reference SQL must equal it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from channelscope import jobs
from channelscope.operators import dashboard, marts, quality, reports
from tests.compare import assert_same, duck

CASES = {
    "mart_channel": (jobs.mart_channel, marts.MART_CHANNEL_SQL),
    "mart_videos": (jobs.mart_videos, marts.MART_VIDEOS_SQL),
    "mart_videos_full_iso": (jobs.mart_videos_full_iso, marts.MART_VIDEOS_FULL_ISO_SQL),
    "mart_date": (jobs.mart_date, marts.MART_DATE_SQL),
    "mart_metrics": (jobs.mart_metrics, marts.MART_METRICS_SQL),
    "report_avg_engagement_rate": (jobs.report_avg_engagement_rate,
                                   reports.REPORT_AVG_ENGAGEMENT_RATE_SQL),
    "report_avg_video_duration": (jobs.report_avg_video_duration,
                                  reports.REPORT_AVG_VIDEO_DURATION_SQL),
    "report_monthly_engagement": (jobs.report_monthly_engagement,
                                  reports.REPORT_MONTHLY_ENGAGEMENT_SQL),
    "report_monthly_views": (jobs.report_monthly_views, reports.REPORT_MONTHLY_VIEWS_SQL),
    "dash_monthly_engagement": (jobs.dash_monthly_engagement, reports.DASH_MONTHLY_ENGAGEMENT_SQL),
    "weekly_engagement_dashboard": (jobs.weekly_engagement_dashboard,
                                    reports.WEEKLY_ENGAGEMENT_SQL),
    "dash_monthly_views": (jobs.dash_monthly_views, reports.DASH_MONTHLY_VIEWS_SQL),
    "dash_duration_buckets": (jobs.dash_duration_buckets, dashboard.DASH_DURATION_BUCKETS_SQL),
    "dash_avg_videos_per_month": (jobs.dash_avg_videos_per_month,
                                  dashboard.DASH_AVG_VIDEOS_PER_MONTH_SQL),
    "dash_avg_monthly_revenue": (jobs.dash_avg_monthly_revenue,
                                 dashboard.DASH_AVG_MONTHLY_REVENUE_SQL),
    "dash_monthly_revenue": (jobs.dash_monthly_revenue, dashboard.DASH_MONTHLY_REVENUE_SQL),
    "dash_yearly_revenue": (jobs.dash_yearly_revenue, dashboard.DASH_YEARLY_REVENUE_SQL),
    "dash_highest_engagement": (jobs.dash_highest_engagement,
                                dashboard.DASH_HIGHEST_ENGAGEMENT_SQL),
    "dash_top_engaging_videos": (jobs.dash_top_engaging_videos,
                                 dashboard.DASH_TOP_ENGAGING_VIDEOS_SQL),
    "dash_top_viewed_videos": (jobs.dash_top_viewed_videos, dashboard.DASH_TOP_VIEWED_VIDEOS_SQL),
    "dash_subscribers_vs_views": (jobs.dash_subscribers_vs_views,
                                  dashboard.DASH_SUBSCRIBERS_VS_VIEWS_SQL),
    "dash_views_to_subscribers": (jobs.dash_views_to_subscribers,
                                  dashboard.DASH_VIEWS_TO_SUBSCRIBERS_SQL),
    "dq_unique": (jobs.dq_unique, quality.DQ_UNIQUE_SQL),
    "dq_not_null": (jobs.dq_not_null, quality.DQ_NOT_NULL_SQL),
    "dq_relationships": (jobs.dq_relationships, quality.DQ_RELATIONSHIPS_SQL),
    "dq_suite": (jobs.dq_suite, quality.DQ_SUITE_SQL),
    "orphan_videos": (jobs.orphan_videos, quality.ORPHAN_VIDEOS_SQL),
    "duplicate_video_report": (jobs.duplicate_video_report, quality.DUPLICATE_VIDEO_REPORT_SQL),
    "validate_raw_table": (jobs.validate_raw_table, quality.VALIDATE_RAW_TABLE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{dataset}"
    assert_same(job(spark, folder), duck(folder), sql)
