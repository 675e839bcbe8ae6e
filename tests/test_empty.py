"""Every job runs on empty landed tables: empty results, or check rows with zero failures."""

from __future__ import annotations

import tempfile

import pytest

from channelscope import jobs
from channelscope.schemas import TABLE_SCHEMAS

SKIP = {"predict_video_views", "cluster_channels_by_profile"}  # nothing to train on
COUNT_ROWS = {"dq_suite": 9, "dq_not_null": 3, "validate_raw_table": 7,
              "refresh_marts_and_reports": 9, "daily_refresh_end_to_end": 9}


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="channelscope-empty-")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _job_names():
    import inspect
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.mark.parametrize("name", _job_names())
def test_job_on_empty_tables(spark, empty_folder, name):
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    if name in COUNT_ROWS:
        assert len(rows) == COUNT_ROWS[name]
        assert all(v == 0 for r in rows for v in r if type(v) is int)
    else:
        assert rows == []
