"""Reports on hand-made rows equal hand-worked answers (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from channelscope.operators import dashboard, marts, quality, reports
from tests.golden import VIDEOS, raw_frame

D = dt.date


@pytest.fixture(scope="module")
def m(spark):
    return marts.build_marts(raw_frame(spark))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_marts(m, spark):
    assert m.channel.count() == 2 and m.videos.count() == 8 and m.metrics.count() == 8
    assert m.date.count() == 6
    v = by(m.videos.collect(), "video_id")
    assert [v[f"v{i}"].duration_seconds for i in range(1, 9)] == [299, 300, 1200, 1201, 3, 60, 61, 0]
    d = by(m.date.collect(), "date_id")
    ts = lambda s: dt.datetime.fromisoformat(s)
    assert (d[ts("2018-12-31 23:59:59")].day_of_week, d[ts("2018-12-31 23:59:59")].week_number) == (2, 52)
    assert (d[ts("2019-01-01 00:00:00")].day_of_week, d[ts("2019-01-01 00:00:00")].week_number) == (3, 0)
    assert (d[ts("2019-01-06 12:00:00")].day_of_week, d[ts("2019-01-06 12:00:00")].week_number) == (1, 1)
    assert (d[ts("2022-01-01 08:00:00")].day_of_week, d[ts("2022-01-01 08:00:00")].week_number) == (7, 0)
    assert d[ts("2024-12-01 00:00:00")].week_number == 48
    assert d[ts("2024-11-30 23:59:59")].week_number == 47
    assert d[ts("2024-12-01 00:00:00")].day_name == "Sunday"
    assert d[ts("2024-12-01 00:00:00")].month_name == "December"
    full = by(marts.dim_videos(raw_frame(spark), full_iso=True).collect(), "video_id")
    assert full["v5"].duration_seconds == 3723


def test_stored_reports(m):
    r1 = by(reports.avg_engagement_rate(m).collect(), "channel_name")
    assert r1["Alpha"].avg_engagement_rate == pytest.approx(0.07 / 3)
    assert r1["Beta"].avg_engagement_rate == pytest.approx(0.2 / 3)
    r2 = by(reports.avg_video_duration(m).collect(), "channel_name")
    a = r2["Alpha"]
    assert (a.total_views, a.total_likes, a.total_comments, a.total_videos) == (10250, 630, 61, 5)
    assert a.avg_duration_minutes == pytest.approx(10.01)
    b = r2["Beta"]
    assert (b.total_views, b.total_likes, b.total_comments, b.total_videos) == (1000, 75, 25, 3)
    assert b.avg_duration_minutes == pytest.approx(0.672222, abs=1e-6)
    r3 = by(reports.monthly_engagement(m).collect(), "channel_name", "month")
    assert r3[("Alpha", D(2018, 12, 1))].engagement_rate_by_views == pytest.approx(0.11)
    assert r3[("Alpha", D(2019, 1, 1))].engagement_rate_by_views == pytest.approx(0.03)
    assert r3[("Alpha", D(2022, 1, 1))].engagement_rate_by_views == 0.0
    assert r3[("Alpha", D(2024, 12, 1))].engagement_rate_by_views == pytest.approx(0.1)
    assert r3[("Beta", D(2024, 11, 1))].engagement_rate_by_views == pytest.approx(0.1)
    r4 = {k: r.total_monthly_views for k, r in
          by(reports.monthly_views(m).collect(), "channel_name", "month").items()}
    assert r4 == {("Alpha", D(2018, 12, 1)): 1000, ("Alpha", D(2019, 1, 1)): 5000,
                  ("Alpha", D(2022, 1, 1)): 0, ("Alpha", D(2024, 12, 1)): 4250,
                  ("Beta", D(2019, 1, 1)): 500, ("Beta", D(2024, 11, 1)): 500}
    r6 = {k for k in by(dashboard.monthly_views_since(m).collect(), "channel_name", "month")}
    assert r6 == set(r4) - {("Alpha", D(2018, 12, 1))}


def test_dashboard(m):
    r7 = by(dashboard.duration_bucket_stats(m).collect(), "channel_name", "duration_category")
    assert {k: (r.total_videos, r.total_views) for k, r in r7.items()} == {
        ("Alpha", "Long"): (1, 0), ("Alpha", "Medium"): (2, 5000), ("Alpha", "Short"): (2, 5250),
        ("Beta", "Short"): (3, 1000)}
    r8 = by(dashboard.avg_videos_per_month(m).collect(), "channel_name")
    assert (r8["Alpha"].avg_videos_per_month, r8["Beta"].avg_videos_per_month) == (1.25, 1.5)
    r9 = by(dashboard.avg_monthly_revenue(m).collect(), "channel_name")
    assert r9["Alpha"].avg_monthly_revenue == pytest.approx(49500)
    assert r9["Beta"].avg_monthly_revenue == pytest.approx(9900)
    r10 = {k: r.estimated_monthly_revenue for k, r in
           by(dashboard.monthly_revenue(m).collect(), "channel_id", "month").items()}
    assert r10 == pytest.approx({("A", D(2019, 1, 1)): 99000, ("A", D(2022, 1, 1)): 0,
                                 ("B", D(2019, 1, 1)): 9900, ("B", D(2024, 11, 1)): 9900})
    r11 = {k: r.estimated_yearly_revenue for k, r in
           by(dashboard.yearly_revenue(m).collect(), "channel_id", "year").items()}
    assert r11 == pytest.approx({("A", 2019): 99000, ("A", 2022): 0, ("B", 2019): 9900,
                                 ("B", 2024): 9900})
    r12 = by(dashboard.highest_engagement(m).collect(), "channel_name")
    assert r12["Alpha"].highest_engagement_rate == pytest.approx(0.11)
    assert r12["Beta"].highest_engagement_rate == pytest.approx(0.1)
    r13 = dashboard.top_engaging(m).collect()
    assert [r.video_id for r in r13 if r.channel_name == "Alpha"] == ["v1", "v5", "v2"]
    assert [r.video_id for r in r13 if r.channel_name == "Beta"] == ["v6", "v7", "v8"]
    assert [r for r in r13 if r.video_id == "v8"][0].engagement_rate is None
    r14 = dashboard.top_viewed(m).collect()
    assert [r.video_id for r in r14 if r.channel_name == "Alpha"] == ["v3", "v2", "v1"]
    assert [r.video_id for r in r14 if r.channel_name == "Beta"] == ["v7"]
    r15 = by(dashboard.subscribers_vs_views(m).collect(), "channel_name")
    assert (r15["Alpha"].total_subscribers, r15["Alpha"].total_videos,
            r15["Alpha"].total_views) == (1000, 50, 10250)
    assert (r15["Beta"].total_subscribers, r15["Beta"].total_videos,
            r15["Beta"].total_views) == (0, 9, 1000)
    r16 = by(dashboard.views_to_subscribers(m).collect(), "channel_name")
    assert r16["Alpha"].views_to_subs_ratio == 10.3
    assert r16["Beta"].views_to_subs_ratio is None


def _failures(m):
    return {(r.model, r.column_name, r.check_name): r.failures
            for r in quality.suite(m).collect()}


def test_clean_marts_pass(m):
    assert set(_failures(m).values()) == {0}
    assert quality.unique(m).count() == 0 and quality.relationships(m).count() == 0


def test_exact_repeat_passes_and_double_counts(spark):
    m = marts.build_marts(raw_frame(spark, VIDEOS + [VIDEOS[0]]))
    assert set(_failures(m).values()) == {0}
    r2 = by(reports.avg_video_duration(m).collect(), "channel_name")
    assert r2["Alpha"].total_views == 11250


def test_conflicting_title_fails_unique(spark):
    raw = raw_frame(spark).unionByName(raw_frame(spark).where("video_id = 'v1'")
                                       .withColumn("title", F.lit("other")))
    m = marts.build_marts(raw)
    assert _failures(m)[("videos", "video_id", "unique")] == 1
    assert [(r.model, r.key_value, r.n_records) for r in quality.unique(m).collect()] == [
        ("videos", "v1", 2)]


def test_changed_subscribers_fail_channel_unique(spark):
    raw = raw_frame(spark).withColumn(
        "subscribers", F.when(F.col("video_id") == "v2", 1001).otherwise(F.col("subscribers")))
    assert _failures(marts.build_marts(raw))[("channel", "channel_id", "unique")] == 1


def test_null_publish_time_fails_not_null_only(spark):
    raw = raw_frame(spark).withColumn(
        "publishedAt", F.when(F.col("video_id") == "v3", None).otherwise(F.col("publishedAt")))
    f = _failures(marts.build_marts(raw))
    assert f[("date", "date_id", "not_null")] == 1
    assert f[("metrics", "date_id", "relationships")] == 0


def test_missing_channel_row_fails_relationships(spark, m):
    damaged = marts.Marts(channel=m.channel.where("channel_id != 'B'"), videos=m.videos,
                          date=m.date, metrics=m.metrics)
    assert _failures(damaged)[("metrics", "channel_id", "relationships")] == 3
    assert [(r.column_name, r.key_value, r.n_records)
            for r in quality.relationships(damaged).collect()] == [("channel_id", "B", 3)]


def test_duration_edge_cases(spark):
    rows = [("x1", "A", "2020-01-01 00:00:00", 1, 1, 1, None),
            ("x2", "A", "2020-01-01 00:00:00", 1, 1, 1, "PT1H"),
            ("x3", "A", "2020-01-01 00:00:00", 1, 1, 1, "P1DT2M3S")]
    v = by(marts.dim_videos(raw_frame(spark, rows)).collect(), "video_id")
    assert (v["x1"].duration_seconds, v["x2"].duration_seconds, v["x3"].duration_seconds) == (0, 0, 3)
    full = by(marts.dim_videos(raw_frame(spark, rows), full_iso=True).collect(), "video_id")
    assert (full["x2"].duration_seconds, full["x3"].duration_seconds) == (3600, 86523)


def test_closed_months_against_today(m):
    # Every golden row lies before the current month, so "today" keeps all dated facts.
    rows = reports.avg_engagement_rate(m, as_of="today").collect()
    alpha = by(rows, "channel_name")["Alpha"]
    assert alpha.avg_engagement_rate == pytest.approx((0.06 + 0.01 + 0.0 + 0.1) / 4)
