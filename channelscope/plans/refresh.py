"""Rebuild marts, run the nine key checks, then rebuild the stored reports.

The marts are written first (each replacing its previous version) and read
back, so the checks and reports scan stored columnar tables instead of
recomputing the raw-table aggregations.  The nine check results are stored
too.  Reports are rebuilt only when every check passes; otherwise earlier reports
stay as they are, and the results say so.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators import quality
from channelscope.operators.ingest import EXTRACT_RAW_TABLE_SQL
from channelscope.operators.marts import Marts, build_marts, facts_by_month
from channelscope.operators.reports import MONTHLY_REPORTS, STORED_REPORTS
from channelscope.sources.store import TableStore


MART_NAMES = ("channel", "videos", "date", "metrics")


def stored_marts(store: TableStore) -> Marts:
    """The marts as last stored by a refresh, for dashboards that should not rebuild them."""
    return Marts(**{name: store.read("marts", name) for name in MART_NAMES})


def monthly_marts(store: TableStore) -> Marts:
    """The stored marts with the facts summed by month, as left by a refresh whose checks passed."""
    return replace(stored_marts(store), metrics=store.read("staging", "facts_by_month"))


def store_marts(store: TableStore, raw: DataFrame, one_row_per_video: bool = False) -> Marts:
    for name, df in build_marts(raw, one_row_per_video=one_row_per_video).tables().items():
        store.replace(df, "marts", name)
    return stored_marts(store)


def refresh(store: TableStore, raw: DataFrame, one_row_per_video: bool = False) -> DataFrame:
    """Store marts and check results, and reports when all checks pass; returns the results with ``reports_stored``."""
    marts = store_marts(store, raw, one_row_per_video)
    results = quality.suite(marts)
    passed = F.max("failures").over(Window.partitionBy(F.lit(1))) == 0  # nine rows
    store.replace(results.withColumn("reports_stored", passed).coalesce(1), "checks", "key_checks")
    results = store.read("checks", "key_checks")
    if results.where("not reports_stored").isEmpty():
        store.replace(facts_by_month(marts.metrics), "staging", "facts_by_month")
        monthly = monthly_marts(store)
        for name, report in STORED_REPORTS.items():
            store.replace(report(monthly if name in MONTHLY_REPORTS else marts), "reports", name)
    return results


# Reference SQL (DuckDB) over the raw table, and over the pages of the run of 2024-12-18.
REFRESH_MARTS_AND_REPORTS_SQL = f"SELECT *, max(failures) OVER () = 0 AS reports_stored FROM ({quality.DQ_SUITE_SQL})"
DAILY_REFRESH_END_TO_END_SQL = f"WITH video_extract AS ({EXTRACT_RAW_TABLE_SQL}) {REFRESH_MARTS_AND_REPORTS_SQL}"
