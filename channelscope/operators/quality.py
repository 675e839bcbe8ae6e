"""Key checks of the marts and expectations over the raw table.

A check returns its violating rows (or a count) and passes when there are
none.  The nine mart checks are: unique and not-null on the three dimension
keys, and relationships from each fact key to its dimension.  Every check is
an aggregation or an anti-join, so nothing is collected to the driver; the
suite unions nine one-row counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.operators.marts import Marts, dim_channel
from channelscope.schemas import RAW_NAMES

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# (model, key column) of the three dimensions, and fact column -> dimension.
DIMENSION_KEYS = [("videos", "video_id"), ("date", "date_id"), ("channel", "channel_id")]
FACT_KEYS = [("video_id", "videos"), ("date_id", "date"), ("channel_id", "channel")]


def key_text(c: Column, dtype: str) -> Column:
    """Key values as text; timestamps with microseconds."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def _dtype(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_counts(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Rows per key value, NULL included, and those that meet each condition (one aggregation, combined map-side)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_records"), *[F.count_if(c).alias(name) for name, c in conditions.items()])


def duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return key_counts(df, key).where(F.col(key).isNotNull() & (F.col("n_records") > 1))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, every_key: bool = False) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows per key.

    One aggregation counts the rows of both tables, so each is read once and no
    key is too hot.  With ``every_key`` all keys are returned, NULL included, with
    the number of their parent rows as ``n_parents``.
    """
    rows = child.select(fk, F.lit(False).alias("is_parent")).unionByName(
        parent.select(F.col(pk).alias(fk), F.lit(True).alias("is_parent")))
    counts = key_counts(rows, fk, n_parents=F.col("is_parent")).withColumn("n_records", F.col("n_records") - F.col("n_parents"))
    return counts if every_key else counts.where(F.col(fk).isNotNull() & (F.col("n_parents") == 0)).drop("n_parents")


def unique(marts: Marts) -> DataFrame:
    frames = []
    for model, key in DIMENSION_KEYS:
        dim = marts.tables()[model]
        frames.append(duplicated_keys(dim, key).select(
            F.lit(model).alias("model"), key_text(F.col(key), _dtype(dim, key)).alias("key_value"),
            "n_records"))
    return _union(frames)


def not_null(marts: Marts) -> DataFrame:
    frames = []
    for model, key in DIMENSION_KEYS:
        dim = marts.tables()[model]
        frames.append(dim.agg(F.count_if(F.col(key).isNull()).cast("long").alias("null_rows"))
                      .select(F.lit(model).alias("model"), "null_rows"))
    return _union(frames)


def relationships(marts: Marts) -> DataFrame:
    frames = []
    for column, model in FACT_KEYS:
        dim = marts.tables()[model]
        frames.append(orphan_keys(marts.metrics, column, dim, column).select(
            F.lit(column).alias("column_name"),
            key_text(F.col(column), _dtype(marts.metrics, column)).alias("key_value"),
            "n_records"))
    return _union(frames)


def suite(marts: Marts) -> DataFrame:
    """All nine checks, one row each: (model, column_name, check_name, failures).

    Per key, the rows of a dimension and of the fact are counted together; these
    counts answer the three checks of the key.
    """
    frames = []
    for model, key in DIMENSION_KEYS:
        known, parents = F.col(key).isNotNull(), F.col("n_parents")
        failures = {
            (model, "unique"): F.count_if(known & (parents > 1)),
            (model, "not_null"): F.sum(F.when(~known, parents)),
            ("metrics", "relationships"): F.sum(F.when(known & (parents == 0), F.col("n_records")))}
        counts = orphan_keys(marts.metrics, key, marts.tables()[model], key, every_key=True)
        frames.append(counts.agg(F.array(*[
            F.struct(F.lit(table).alias("model"), F.lit(key).alias("column_name"), F.lit(check).alias("check_name"),
                     F.coalesce(failed, F.lit(0)).cast("long").alias("failures"))
            for (table, check), failed in failures.items()]).alias("checks")).select(F.inline("checks")))
    return _union(frames)


class ChecksFailed(RuntimeError):
    """Raised when a check reports failures; the message lists them."""


def assert_passed(results: list) -> None:
    failed = [r for r in results if r["failures"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}({r['model']}.{r['column_name']})={r['failures']}"
                           for r in failed)
        raise ChecksFailed(f"key checks failed: {detail}")


# ---- raw-table expectations ----------------------------------------------

DURATION_FORM = r"^P(\d+D)?(T(?=\d)(\d+H)?(\d+M)?(\d+S)?)?\z"


def duration_well_formed(duration: Column) -> Column:
    """P, optional nD, then optional T with at least one of nH, nM, nS; at least one part."""
    return duration.rlike(DURATION_FORM) & (duration != F.lit("P")) & ~duration.endswith("T")


def raw_expectations(raw: DataFrame, as_of: dt.date | str = dt.date(2024, 12, 18)) -> DataFrame:
    """Seven expectations over the raw table with the number of rows breaking each."""
    as_of_ts = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
                     ).cast("timestamp_ntz")
    id_counts = (raw.where(F.col("video_id").isNotNull()).groupBy("video_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    repeated_rows = id_counts.where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
    counters = ["viewCount", "likeCount", "commentCount"]
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in counters])
    per_row = raw.agg(
        F.count_if(F.col("video_id").isNull()).alias("id_not_null"),
        F.count_if(F.col("publishedAt").isNull()).alias("published_not_null"),
        F.count_if(F.col("publishedAt") > as_of_ts).alias("published_not_future"),
        F.count_if(negative).alias("counters_non_negative"),
        F.count_if(F.col("likeCount") > F.col("viewCount")).alias("likes_within_views"),
        F.count_if(F.col("duration").isNotNull()
                   & ~duration_well_formed(F.col("duration"))).alias("duration_format"),
    )
    names = ["id_not_null", "published_not_null", "published_not_future", "counters_non_negative",
             "likes_within_views", "duration_format"]
    stacked = per_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("expectation"), F.col(n).cast("long").alias("failures"))
        for n in names])).alias("e")).select("e.*")
    unique_row = repeated_rows.select(F.lit("id_unique").alias("expectation"), "failures")
    return stacked.unionByName(unique_row)


def duplicate_videos(raw: DataFrame) -> DataFrame:
    """Video ids in more than one raw row: row count, distinct versions, differing columns.

    Ids are counted first, so only rows of repeated ones are shuffled in full.
    Those are collapsed into distinct versions with their multiplicity.  Per video, a column differs when its
    versions hold both NULL and a value, or two different values (min != max).
    """
    repeated = raw.where(F.col("video_id").isNotNull()).groupBy("video_id").count().where("count > 1")
    rows = raw.join(repeated, "video_id", "left_semi")
    others = [c for c in RAW_NAMES if c != "video_id"]
    versions = rows.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for c in others:
        aggs.append(((F.count_if(F.col(c).isNull()) > 0) & (F.count(c) > 0)
                     | (F.min(c) != F.max(c))).alias(f"d_{c}"))
    grouped = versions.groupBy("video_id").agg(*aggs)
    differing = F.filter(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in others]),
                         lambda x: x.isNotNull())
    return grouped.select(
        "video_id", F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_versions").cast("long").alias("n_versions"),
        (F.col("n_versions") > 1).alias("conflicting"),
        differing.alias("differing_columns"))


def reconciled_totals(raw: DataFrame) -> DataFrame:
    """Per channel, its views in the monthly report beside each video's counted once, and what makes the difference."""
    rows = raw.where(F.col("channelId").isNotNull()).select(
        F.col("channelId").alias("channel_id"), "video_id", F.coalesce("viewCount", F.lit(0)).alias("views"), F.col("publishedAt").isNotNull().alias("dated"))
    videos = rows.groupBy("channel_id", "video_id").agg(
        F.max("views").alias("once"), F.sum("views").alias("views"), F.sum(F.when(F.col("dated"), F.col("views")).otherwise(0)).alias("dated"))
    totals = videos.groupBy("channel_id").agg(
        F.count("video_id").alias("videos"), F.sum(F.when(F.col("video_id").isNotNull(), F.col("once")).otherwise(0)).alias("views_once"),
        F.sum("views").alias("views"), F.sum("dated").alias("dated"))
    versions = dim_channel(raw).groupBy("channel_id").agg(F.count(F.lit(1)).alias("versions"))
    return totals.join(versions, "channel_id").select(
        "channel_id", "videos", "views_once", (F.col("dated") * F.col("versions")).alias("report_views"),
        (F.col("views") - F.col("views_once")).alias("repeated_views"), (F.col("dated") * (F.col("versions") - 1)).alias("version_views"),
        (F.col("views") - F.col("dated")).alias("undated_views"))


def orphan_channel_rows(raw: DataFrame) -> DataFrame:
    """Channels present on videos but missing from the channel lookup."""
    missing = (F.col("channelId").isNotNull() & F.col("channel_name").isNull()
               & F.col("subscribers").isNull() & F.col("total_views").isNull()
               & F.col("total_videos").isNull() & F.col("playlistId").isNull())
    return (raw.where(missing).groupBy(F.col("channelId").alias("channel_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")))


# Reference SQL (DuckDB) over the raw table.
_DIMS_SQL = r"""
WITH channel AS (
  SELECT DISTINCT channelId AS channel_id, channel_name, subscribers, total_views, total_videos
  FROM video_extract),
videos AS (SELECT DISTINCT video_id, title, tags, duration FROM video_extract),
date AS (SELECT DISTINCT publishedAt AS date_id FROM video_extract),
metrics AS (SELECT video_id, publishedAt AS date_id, channelId AS channel_id FROM video_extract)
"""

DQ_UNIQUE_SQL = _DIMS_SQL + """
SELECT 'videos' AS model, video_id AS key_value, count(*) AS n_records FROM videos
WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1
UNION ALL
SELECT 'date', strftime(date_id, '%Y-%m-%d %H:%M:%S.%f'), count(*) FROM date
WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'channel', channel_id, count(*) FROM channel
WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 1
"""

DQ_NOT_NULL_SQL = _DIMS_SQL + """
SELECT 'videos' AS model, count(*) FILTER (WHERE video_id IS NULL) AS null_rows FROM videos
UNION ALL SELECT 'date', count(*) FILTER (WHERE date_id IS NULL) FROM date
UNION ALL SELECT 'channel', count(*) FILTER (WHERE channel_id IS NULL) FROM channel
"""

DQ_RELATIONSHIPS_SQL = _DIMS_SQL + """
SELECT 'video_id' AS column_name, m.video_id AS key_value, count(*) AS n_records FROM metrics m
WHERE m.video_id IS NOT NULL AND m.video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'date_id', strftime(m.date_id, '%Y-%m-%d %H:%M:%S.%f'), count(*) FROM metrics m
WHERE m.date_id IS NOT NULL AND m.date_id NOT IN (SELECT date_id FROM date WHERE date_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'channel_id', m.channel_id, count(*) FROM metrics m
WHERE m.channel_id IS NOT NULL
  AND m.channel_id NOT IN (SELECT channel_id FROM channel WHERE channel_id IS NOT NULL)
GROUP BY 2
"""

DQ_SUITE_SQL = _DIMS_SQL + """
SELECT 'videos' AS model, 'video_id' AS column_name, 'unique' AS check_name,
  (SELECT count(*) FROM (SELECT video_id FROM videos WHERE video_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'videos', 'video_id', 'not_null', (SELECT count(*) FROM videos WHERE video_id IS NULL)
UNION ALL SELECT 'date', 'date_id', 'unique',
  (SELECT count(*) FROM (SELECT date_id FROM date WHERE date_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'date', 'date_id', 'not_null', (SELECT count(*) FROM date WHERE date_id IS NULL)
UNION ALL SELECT 'channel', 'channel_id', 'unique',
  (SELECT count(*) FROM (SELECT channel_id FROM channel WHERE channel_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'channel', 'channel_id', 'not_null', (SELECT count(*) FROM channel WHERE channel_id IS NULL)
UNION ALL SELECT 'metrics', 'video_id', 'relationships',
  (SELECT count(*) FROM metrics WHERE video_id IS NOT NULL
     AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL))
UNION ALL SELECT 'metrics', 'date_id', 'relationships',
  (SELECT count(*) FROM metrics WHERE date_id IS NOT NULL
     AND date_id NOT IN (SELECT date_id FROM date WHERE date_id IS NOT NULL))
UNION ALL SELECT 'metrics', 'channel_id', 'relationships',
  (SELECT count(*) FROM metrics WHERE channel_id IS NOT NULL
     AND channel_id NOT IN (SELECT channel_id FROM channel WHERE channel_id IS NOT NULL))
"""

ORPHAN_VIDEOS_SQL = """
SELECT channelId AS channel_id, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM video_extract
WHERE channelId IS NOT NULL AND channel_name IS NULL AND subscribers IS NULL
  AND total_views IS NULL AND total_videos IS NULL AND playlistId IS NULL
GROUP BY 1
"""

VALIDATE_RAW_TABLE_SQL = r"""
SELECT 'id_not_null' AS expectation, count(*) FILTER (WHERE video_id IS NULL) AS failures FROM video_extract
UNION ALL SELECT 'id_unique', COALESCE(sum(n), 0) FROM (
  SELECT count(*) AS n FROM video_extract WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1)
UNION ALL SELECT 'published_not_null', count(*) FILTER (WHERE publishedAt IS NULL) FROM video_extract
UNION ALL SELECT 'published_not_future',
  count(*) FILTER (WHERE publishedAt > TIMESTAMP '2024-12-18 00:00:00') FROM video_extract
UNION ALL SELECT 'counters_non_negative', count(*) FILTER (
  WHERE viewCount < 0 OR likeCount < 0 OR commentCount < 0) FROM video_extract
UNION ALL SELECT 'likes_within_views', count(*) FILTER (WHERE likeCount > viewCount) FROM video_extract
UNION ALL SELECT 'duration_format', count(*) FILTER (
  WHERE duration IS NOT NULL AND NOT (
    regexp_full_match(duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?')
    AND duration <> 'P' AND NOT suffix(duration, 'T'))) FROM video_extract
"""

DUPLICATE_VIDEO_REPORT_SQL = """
WITH r AS (SELECT * FROM video_extract WHERE video_id IS NOT NULL),
g AS (SELECT video_id, count(*) AS n_rows,
        count(DISTINCT {'a': title, 'b': tags, 'c': publishedAt, 'd': channelId, 'e': channelTitle,
                        'f': viewCount, 'g': likeCount, 'h': commentCount, 'i': duration,
                        'j': channel_name, 'k': subscribers, 'l': total_views, 'm': total_videos,
                        'n': playlistId}) AS n_versions,
        count(DISTINCT {'v': title}) AS d_title, count(DISTINCT {'v': tags}) AS d_tags,
        count(DISTINCT {'v': publishedAt}) AS d_publishedAt, count(DISTINCT {'v': channelId}) AS d_channelId,
        count(DISTINCT {'v': channelTitle}) AS d_channelTitle, count(DISTINCT {'v': viewCount}) AS d_viewCount,
        count(DISTINCT {'v': likeCount}) AS d_likeCount, count(DISTINCT {'v': commentCount}) AS d_commentCount,
        count(DISTINCT {'v': duration}) AS d_duration, count(DISTINCT {'v': channel_name}) AS d_channel_name,
        count(DISTINCT {'v': subscribers}) AS d_subscribers, count(DISTINCT {'v': total_views}) AS d_total_views,
        count(DISTINCT {'v': total_videos}) AS d_total_videos, count(DISTINCT {'v': playlistId}) AS d_playlistId
      FROM r GROUP BY video_id HAVING count(*) > 1)
SELECT video_id, n_rows, n_versions, n_versions > 1 AS conflicting,
  list_filter([
    CASE WHEN d_title > 1 THEN 'title' END, CASE WHEN d_tags > 1 THEN 'tags' END,
    CASE WHEN d_publishedAt > 1 THEN 'publishedAt' END, CASE WHEN d_channelId > 1 THEN 'channelId' END,
    CASE WHEN d_channelTitle > 1 THEN 'channelTitle' END, CASE WHEN d_viewCount > 1 THEN 'viewCount' END,
    CASE WHEN d_likeCount > 1 THEN 'likeCount' END, CASE WHEN d_commentCount > 1 THEN 'commentCount' END,
    CASE WHEN d_duration > 1 THEN 'duration' END, CASE WHEN d_channel_name > 1 THEN 'channel_name' END,
    CASE WHEN d_subscribers > 1 THEN 'subscribers' END, CASE WHEN d_total_views > 1 THEN 'total_views' END,
    CASE WHEN d_total_videos > 1 THEN 'total_videos' END, CASE WHEN d_playlistId > 1 THEN 'playlistId' END
  ], lambda x: x IS NOT NULL) AS differing_columns
FROM g
"""

RECONCILE_REPORT_TOTALS_SQL = """
WITH v AS (SELECT channelId AS channel_id, video_id, max(coalesce(viewCount, 0)) AS once FROM video_extract
           WHERE channelId IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL),
once AS (SELECT channel_id, count(*) AS videos, sum(once) AS views_once FROM v GROUP BY channel_id),
marts AS (SELECT channelId AS channel_id, count(*) AS versions FROM (
  SELECT DISTINCT channelId, channel_name, subscribers, total_views, total_videos FROM video_extract) GROUP BY 1),
rows AS (SELECT channelId AS channel_id, sum(coalesce(viewCount, 0)) AS views,
         coalesce(sum(coalesce(viewCount, 0)) FILTER (publishedAt IS NOT NULL), 0) AS dated
         FROM video_extract WHERE channelId IS NOT NULL GROUP BY 1)
SELECT r.channel_id, coalesce(o.videos, 0) AS videos, CAST(coalesce(o.views_once, 0) AS BIGINT) AS views_once,
  CAST(dated * versions AS BIGINT) AS report_views, CAST(views - coalesce(o.views_once, 0) AS BIGINT) AS repeated_views,
  CAST(dated * (versions - 1) AS BIGINT) AS version_views, CAST(views - dated AS BIGINT) AS undated_views
FROM rows r JOIN marts m ON m.channel_id = r.channel_id LEFT JOIN once o ON o.channel_id = r.channel_id
"""
