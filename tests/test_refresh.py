"""Refresh and daily jobs: marts stored, checks gate the reports, reruns store the same tables."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from channelscope.operators import cleaning, marts, quality, reports
from channelscope.plans import publish, refresh
from channelscope.sources.keyed import KeyedTable
from channelscope.sources.store import TableStore
from channelscope.sources.tables import raw_table
from tests.golden import raw_frame


def _store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="channelscope-refresh-"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_raw_table_stores_marts_checks_and_reports(spark):
    store = _store(spark)
    raw = raw_frame(spark)
    results = refresh.refresh(store, raw)
    assert {r.failures for r in results.collect()} == {0} and results.count() == 9
    built = marts.build_marts(raw)
    for name, df in built.tables().items():
        assert _same(store.read("marts", name), df)
    for name, report in reports.STORED_REPORTS.items():
        assert _same(store.read("reports", name), report(built))
    # A rerun on the same raw table stores the same tables.
    refresh.refresh(store, raw)
    for name, report in reports.STORED_REPORTS.items():
        versions = store.versions("reports", name)
        assert len(versions) == 2
        assert _same(spark.read.parquet(versions[0]), spark.read.parquet(versions[1]))


def test_failing_checks_store_results_but_no_reports(spark):
    store = _store(spark)
    raw = raw_frame(spark).unionByName(
        raw_frame(spark).where("video_id = 'v1'").selectExpr(
            *[c if c != "title" else "'other' AS title" for c in raw_frame(spark).columns]))
    results = refresh.refresh(store, raw)
    assert results.where("reports_stored").isEmpty()
    with pytest.raises(quality.ChecksFailed):
        quality.assert_passed(results.collect())
    stored = {(r.model, r.column_name, r.check_name): r.failures
              for r in store.read("checks", "key_checks").collect()}
    assert stored[("videos", "video_id", "unique")] == 1
    assert store.exists("marts", "videos")
    assert not any(store.exists("reports", name) for name in reports.STORED_REPORTS)


def test_dashboards_read_stored_marts(spark):
    from channelscope.operators import dashboard
    store = _store(spark)
    raw = raw_frame(spark)
    refresh.refresh(store, raw)
    stored = refresh.stored_marts(store)
    built = marts.build_marts(raw)
    assert _same(dashboard.views_to_subscribers(stored), dashboard.views_to_subscribers(built))
    top = dashboard.top_engaging(stored, channel_names=["Alpha"], k=2).collect()
    assert [r.video_id for r in top] == ["v1", "v5"]


def test_rows_of_different_videos_are_checked_in_place(spark):
    raw = raw_frame(spark).dropDuplicates(["video_id"])
    raw = raw.unionByName(raw.limit(1).withColumn("video_id", F.lit("no channel")).withColumn("channelId", F.lit(None).cast("string"))).localCheckpoint()
    checked = cleaning.checked_rows(raw, one_row_per_video=True)
    assert sorted(map(str, checked.collect())) == sorted(map(str, cleaning.checked_rows(raw).collect()))
    assert "Exchange" not in checked._jdf.queryExecution().executedPlan().toString()


def test_a_keyed_table_without_changes_is_read_in_place(spark):
    table = KeyedTable(TableStore(spark, tempfile.mkdtemp(prefix="channelscope-keyed-")), "raw", "states", ["id"])
    states = lambda *rows: spark.createDataFrame(rows, "id string, state struct<n: int>")
    table.replace(states(("a", (1,)), ("b", (5,)), (None, (1,))))
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    raised = table.raise_to(states(("a", (2,)), ("b", (4,)), ("c", (None,)), (None, (0,))), "state")
    assert sorted(map(str, raised.select("id", "state.n").collect())) == ["Row(id='a', n=2)", "Row(id='c', n=None)", "Row(id=None, n=0)"]
    assert sorted(map(str, table.read().select("id", "state.n").collect())) == [
        "Row(id='a', n=2)", "Row(id='b', n=5)", "Row(id='c', n=None)", "Row(id=None, n=0)"]


def test_publishing_different_videos_keeps_no_copy_of_the_raw_table(spark):
    store = _store(spark)
    raw = raw_frame(spark).dropDuplicates(["video_id"])
    store.replace(raw.unionByName(raw.where("video_id = 'v2'").withColumns({"video_id": F.lit("undated"), "publishedAt": F.lit(None).cast("timestamp_ntz")})),
                  "raw", "video_raw")
    excluded = spark.createDataFrame([("v1",), ("v1x",)], "video_id string")
    publish.publish_clean(store, store.read("raw", "video_raw"), excluded, one_row_per_video=True)
    clean = store.within("clean")
    assert not clean.exists("staging", "checked_rows")
    aside = {(r["video_id"], r["reason"]) for r in clean.read("quarantine", "raw_rows").collect()}
    assert {("v1", "excluded"), ("undated", "missing_key")} <= aside
    kept = {r["video_id"] for r in clean.read("raw", "video_raw").collect()}
    assert "v2" in kept and not kept & {"v1", "undated"}


def test_key_checks_read_each_dimension_once(spark):
    store = _store(spark)
    plan = quality.suite(refresh.store_marts(store, raw_frame(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 6  # three dimensions, and the fact once for each of its keys


def test_orphan_keys_with_missing_and_repeated_keys(spark):
    keys = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    child, parent = keys("fk", None, "a", "a", "b"), keys("pk", "b", "b", None, "c")
    assert [tuple(r) for r in quality.orphan_keys(child, "fk", parent, "pk").collect()] == [("a", 2)]
    every = quality.orphan_keys(child, "fk", parent, "pk", every_key=True).select("fk", "n_records", "n_parents")
    assert {tuple(r) for r in every.collect()} == {(None, 1, 1), ("a", 2, 0), ("b", 1, 2), ("c", 0, 1)}


def test_monthly_reports_from_facts_summed_by_month(spark):
    built = marts.build_marts(raw_frame(spark))
    facts = built.metrics.unionByName(built.metrics.limit(1).withColumn("date_id", F.lit(None).cast("timestamp_ntz")))
    built = replace(built, metrics=facts.unionByName(facts.limit(2).withColumn("channel_id", F.lit(None).cast("string"))).localCheckpoint())
    monthly = replace(built, metrics=marts.facts_by_month(built.metrics))
    for name in reports.MONTHLY_REPORTS:
        assert _same(reports.STORED_REPORTS[name](monthly), reports.STORED_REPORTS[name](built))


def test_few_channel_figures_are_joined_without_moving_videos(spark, data_root):
    checked = cleaning.checked_rows(raw_table(spark, f"{data_root}/sf0.01").dropDuplicates(["video_id"]).localCheckpoint(), one_row_per_video=True)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = cleaning.clean_rows(checked)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
