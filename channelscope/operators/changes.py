"""Change capture between snapshots, run-over-run growth and the incremental raw upsert.

States are picked by aggregation (the latest item per key by fetch time),
and snapshots are compared by a full outer join on the key, never by sorting
a key's history.  Runs are UTC fetch dates; the run list is tiny (one row per
date), so the previous-run lookup is a small join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.schemas import RAW_NAMES
from channelscope.sources.pages import on_run_date, tags_text, video_items


def channel_states(channel_pages: DataFrame) -> DataFrame:
    """Per (run_date, channel_id): the item of the latest-fetched page of that run holding it."""
    items = channel_pages.select(F.to_date("fetched_at").alias("run_date"), "fetched_at",
                                 "fetch_id", F.posexplode("items").alias("pos", "it"))
    keyed = items.where(F.col("it.id").isNotNull()).select(
        "run_date", F.col("it.id").alias("channel_id"), "fetched_at", "fetch_id", "pos",
        F.col("it.snippet.title").alias("title"),
        F.col("it.statistics.subscriberCount").alias("subscribers_text"),
        F.col("it.statistics.viewCount").alias("views_text"),
        F.col("it.statistics.videoCount").alias("videos_text"))
    fields = ["title", "subscribers_text", "views_text", "videos_text"]
    return (keyed.groupBy("run_date", "channel_id")
            .agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id", "pos")).alias("s"))
            .select("run_date", "channel_id", "s.*"))


def _runs(channel_pages: DataFrame) -> DataFrame:
    runs = channel_pages.select(F.to_date("fetched_at").alias("run_date")).distinct()
    w = Window.orderBy("run_date")  # one row per fetch date: a few hundred rows at most
    return runs.withColumn("prev_date", F.lag("run_date").over(w))


def channel_changes(channel_pages: DataFrame) -> DataFrame:
    """Channels that appeared, vanished or changed since the previous run."""
    states = channel_states(channel_pages)
    # One row per fetch date, so every task can hold the list and no run is gathered in one of them.
    runs = F.broadcast(_runs(channel_pages).where(F.col("prev_date").isNotNull()))
    before = states.withColumnRenamed("run_date", "prev_date").join(runs, "prev_date").drop("prev_date")
    return compare_states(states.join(runs, "run_date").drop("prev_date"), before)


def compare_states(now: DataFrame, before: DataFrame) -> DataFrame:
    """Differences between the channel states of runs and those ``before`` them, under the same ``run_date``."""
    c, o = now.alias("c"), before.alias("o")
    joined = c.join(o, (F.col("c.run_date") == F.col("o.run_date"))
                    & (F.col("c.channel_id") == F.col("o.channel_id")), "full_outer")
    both = F.col("c.channel_id").isNotNull() & F.col("o.channel_id").isNotNull()
    differs = ~(F.col("c.title").eqNullSafe(F.col("o.title"))
                & F.col("c.subscribers_text").eqNullSafe(F.col("o.subscribers_text"))
                & F.col("c.views_text").eqNullSafe(F.col("o.views_text"))
                & F.col("c.videos_text").eqNullSafe(F.col("o.videos_text")))
    change = (F.when(F.col("o.channel_id").isNull(), F.lit("new"))
              .when(F.col("c.channel_id").isNull(), F.lit("gone"))
              .when(differs, F.lit("changed")))
    delta = lambda f: F.when(both, F.col(f"c.{f}").try_cast("long") - F.col(f"o.{f}").try_cast("long"))
    return joined.select(
        F.coalesce("c.run_date", "o.run_date").alias("run_date"),
        F.coalesce("c.channel_id", "o.channel_id").alias("channel_id"),
        change.alias("change"),
        delta("subscribers_text").alias("subscriber_delta"),
        delta("views_text").alias("view_delta"),
        (both & ~F.col("c.title").eqNullSafe(F.col("o.title"))).alias("title_changed"),
    ).where(F.col("change").isNotNull())


def subscriber_growth(channel_pages: DataFrame) -> DataFrame:
    """Per (run_date, channel_id): figures and the change since the channel's previous run."""
    states = channel_states(channel_pages).select(
        "run_date", "channel_id",
        F.col("subscribers_text").try_cast("long").alias("subscribers"),
        F.col("views_text").try_cast("long").alias("total_views"),
        F.col("videos_text").try_cast("long").alias("total_videos"))
    # One row per run a channel appears in: bounded by the number of fetch dates.
    w = Window.partitionBy("channel_id").orderBy("run_date")
    return states.select(
        "run_date", "channel_id", "subscribers", "total_views", "total_videos",
        (F.col("subscribers") - F.lag("subscribers").over(w)).alias("subscriber_change"),
        (F.col("total_views") - F.lag("total_views").over(w)).alias("view_change"))


def video_changes(raw: DataFrame, video_pages: DataFrame,
                  run_date: dt.date | str = dt.date(2024, 12, 18)) -> DataFrame:
    """Videos added, removed, or changed in title or duration between the raw table and a run."""
    # The pair leads with NULL flags so that the reported version prefers known values.
    pair = F.struct(F.col("title").isNull().alias("no_title"), "title",
                    F.col("duration").isNull().alias("no_duration"), "duration")
    old = raw.where(F.col("video_id").isNotNull()).select(
        "video_id", F.lit(True).alias("is_old"), pair.alias("pair"))
    new = video_items(video_pages.where(on_run_date(run_date)), collapse_copies=False).where(
        F.col("video_id").isNotNull()).select(
        "video_id", F.lit(False).alias("is_old"), pair.alias("pair"))
    both = old.unionByName(new)
    g = both.groupBy("video_id").agg(
        F.max(F.col("is_old").cast("int")).alias("has_old"),
        F.max((~F.col("is_old")).cast("int")).alias("has_new"),
        F.count_distinct("pair").alias("n_pairs"),
        F.min(F.when(F.col("is_old"), F.col("pair"))).alias("o"),
        F.min(F.when(~F.col("is_old"), F.col("pair"))).alias("n"))
    change = (F.when(F.col("has_old") == 0, F.lit("added"))
              .when(F.col("has_new") == 0, F.lit("removed"))
              .when(F.col("n_pairs") > 1, F.lit("changed")))
    return g.select("video_id", change.alias("change"),
                    F.col("o.title").alias("old_title"), F.col("n.title").alias("new_title"),
                    F.col("o.duration").alias("old_duration"),
                    F.col("n.duration").alias("new_duration")).where(F.col("change").isNotNull())


def explained_views(raw: DataFrame, video_pages: DataFrame, run_date: dt.date | str = dt.date(2024, 12, 18)) -> DataFrame:
    """Per channel, views before and after a run, and how much came from known, added and removed videos."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        views = {side: F.coalesce("viewCount", F.lit(0)) if side == name else F.lit(None).cast("long") for side in ("before", "after")}
        return rows.where("channelId is not null and video_id is not null").select(
            F.col("channelId").alias("channel_id"), "video_id", *[c.alias(side) for side, c in views.items()])

    after = video_items(video_pages.where(on_run_date(run_date)), collapse_copies=False)
    videos = side(raw, "before").unionByName(side(after, "after")).groupBy("channel_id", "video_id").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    added, removed = F.col("before").isNull(), F.col("after").isNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return videos.groupBy("channel_id").agg(
        total("before").alias("views_before"), total(F.col("after") - F.col("before")).alias("growth_views"),
        total(F.when(added, F.col("after"))).alias("added_views"), total(F.when(removed, F.col("before"))).alias("removed_views"),
        total("after").alias("views_after"), F.count_if(added).alias("added_videos"), F.count_if(removed).alias("removed_videos"))


def view_velocity(video_pages: DataFrame) -> DataFrame:
    """Views gained per day between each video's first and last fetch."""
    items = video_items(video_pages, collapse_copies=False).where(
        F.col("video_id").isNotNull() & F.col("viewCount").isNotNull())
    g = items.groupBy("video_id").agg(
        F.min(F.struct("fetched_at", (-F.col("viewCount")).alias("neg"))).alias("first"),
        F.max(F.struct("fetched_at", "viewCount")).alias("last"))
    first_ts, last_ts = F.col("first.fetched_at"), F.col("last.fetched_at")
    seconds = (F.unix_micros(last_ts.cast("timestamp"))
               - F.unix_micros(first_ts.cast("timestamp"))) / F.lit(1e6)
    return g.where(first_ts != last_ts).select(
        "video_id", first_ts.alias("first_fetch"), last_ts.alias("last_fetch"),
        (-F.col("first.neg")).alias("first_views"), F.col("last.viewCount").alias("last_views"),
        ((F.col("last.viewCount") + F.col("first.neg")) / (seconds / F.lit(86400.0)))
        .alias("views_per_day"))


def latest_channel_items(channel_pages: DataFrame) -> DataFrame:
    """Per channel id, its item in the latest-fetched page holding it (any run)."""
    items = channel_pages.select("fetched_at", "fetch_id",
                                 F.posexplode("items").alias("pos", "it")).where(
        F.col("it.id").isNotNull())
    best = F.max_by(F.struct(
        F.col("it.snippet.title").alias("channel_name"),
        F.col("it.statistics.subscriberCount").try_cast("long").alias("subscribers"),
        F.col("it.statistics.viewCount").try_cast("long").alias("total_views"),
        F.col("it.statistics.videoCount").try_cast("long").alias("total_videos"),
        F.col("it.contentDetails.relatedPlaylists.uploads").alias("playlistId")),
        F.struct("fetched_at", "fetch_id", "pos"))
    return (items.groupBy(F.col("it.id").alias("channelId")).agg(best.alias("s"))
            .select("channelId", "s.*"))


def upsert_raw(prior: DataFrame, video_pages: DataFrame, channel_pages: DataFrame) -> DataFrame:
    """Merge every landed detail item into the prior raw table, one row per video.

    A video with items takes its latest item (ties: most views) and the
    current figures of its channel; otherwise the prior row with most views
    stays.  Both picks are aggregations, so merging the same pages twice
    gives the same table.
    """
    items = video_items(video_pages, with_position=True, collapse_copies=False).where(
        F.col("video_id").isNotNull())
    fields = ["title", "tags", "publishedAt", "channelId", "channelTitle", "viewCount",
              "likeCount", "commentCount", "duration"]
    latest = (items.groupBy("video_id")
              .agg(F.max_by(F.struct(*fields),
                            F.struct("fetched_at", F.col("viewCount").isNotNull(), "viewCount",
                                     "fetch_id", "item_pos"))
                   .alias("s"))
              .select("video_id", "s.*")
              .withColumn("tags", tags_text(F.col("tags"))))
    fresh = (latest.join(latest_channel_items(channel_pages), "channelId", "left")
             .select(*RAW_NAMES).withColumn("source", F.lit("pages")))
    prior_rows = prior.where(F.col("video_id").isNotNull())
    others = [c for c in RAW_NAMES if c != "video_id"]
    kept = (prior_rows.groupBy("video_id")
            .agg(F.max_by(F.struct(*others),
                          F.struct(F.col("viewCount").isNotNull(), "viewCount",
                                   *[F.col(c) for c in others])).alias("s"))
            .select("video_id", "s.*")
            .join(fresh.select("video_id"), "video_id", "left_anti")
            .withColumn("source", F.lit("prior")))
    return fresh.unionByName(kept.select(*RAW_NAMES, "source"))


# Reference SQL (DuckDB) over the landed tables.
_CHANNEL_STATES_SQL = """
WITH items AS (SELECT CAST(fetched_at AS DATE) AS run_date, fetched_at, fetch_id, unnest(items) AS it
               FROM channel_pages),
ranked AS (SELECT run_date, it.id AS channel_id, it.snippet.title AS title,
             it.statistics.subscriberCount AS subs, it.statistics.viewCount AS views,
             it.statistics.videoCount AS videos,
             row_number() OVER (PARTITION BY run_date, it.id ORDER BY fetched_at DESC, fetch_id DESC) AS k
           FROM items WHERE it.id IS NOT NULL),
s AS (SELECT * FROM ranked WHERE k = 1)
"""

CHANNEL_SUBSCRIBER_GROWTH_SQL = _CHANNEL_STATES_SQL + """
SELECT run_date, channel_id, TRY_CAST(subs AS BIGINT) AS subscribers,
  TRY_CAST(views AS BIGINT) AS total_views, TRY_CAST(videos AS BIGINT) AS total_videos,
  TRY_CAST(subs AS BIGINT) - lag(TRY_CAST(subs AS BIGINT)) OVER w AS subscriber_change,
  TRY_CAST(views AS BIGINT) - lag(TRY_CAST(views AS BIGINT)) OVER w AS view_change
FROM s WINDOW w AS (PARTITION BY channel_id ORDER BY run_date)
"""

CAPTURE_CHANNEL_CHANGES_SQL = _CHANNEL_STATES_SQL + """
, runs AS (SELECT * FROM (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date
           FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date FROM channel_pages))
           WHERE prev_date IS NOT NULL),
cur AS (SELECT s.*, r.prev_date FROM s JOIN runs r ON s.run_date = r.run_date),
old AS (SELECT s.*, r.run_date AS next_date FROM s JOIN runs r ON s.run_date = r.prev_date),
j AS (
  SELECT COALESCE(c.run_date, o.next_date) AS run_date,
    COALESCE(c.channel_id, o.channel_id) AS channel_id,
    c.channel_id IS NOT NULL AS has_c, o.channel_id IS NOT NULL AS has_o,
    c.title AS ct, o.title AS ot, c.subs AS cs, o.subs AS os, c.views AS cv, o.views AS ov,
    c.videos AS cn, o.videos AS onn
  FROM cur c FULL OUTER JOIN old o ON c.run_date = o.next_date AND c.channel_id = o.channel_id)
SELECT run_date, channel_id,
  CASE WHEN NOT has_o THEN 'new' WHEN NOT has_c THEN 'gone' ELSE 'changed' END AS change,
  CASE WHEN has_c AND has_o THEN TRY_CAST(cs AS BIGINT) - TRY_CAST(os AS BIGINT) END AS subscriber_delta,
  CASE WHEN has_c AND has_o THEN TRY_CAST(cv AS BIGINT) - TRY_CAST(ov AS BIGINT) END AS view_delta,
  has_c AND has_o AND ct IS DISTINCT FROM ot AS title_changed
FROM j
WHERE NOT (has_c AND has_o) OR ct IS DISTINCT FROM ot OR cs IS DISTINCT FROM os
   OR cv IS DISTINCT FROM ov OR cn IS DISTINCT FROM onn
"""

VIDEO_VIEW_VELOCITY_SQL = """
WITH vp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id) AS k FROM video_pages)
            WHERE k = 1),
i AS (SELECT fetched_at, it.id AS video_id, TRY_CAST(it.statistics.viewCount AS BIGINT) AS v
      FROM (SELECT fetched_at, unnest(items) AS it FROM vp)),
f AS (SELECT * FROM i WHERE video_id IS NOT NULL AND v IS NOT NULL),
g AS (SELECT video_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM f GROUP BY 1),
fv AS (SELECT f.video_id, max(f.v) AS first_views FROM f JOIN g ON f.video_id = g.video_id
       AND f.fetched_at = g.first_fetch GROUP BY 1),
lv AS (SELECT f.video_id, max(f.v) AS last_views FROM f JOIN g ON f.video_id = g.video_id
       AND f.fetched_at = g.last_fetch GROUP BY 1)
SELECT g.video_id, first_fetch, last_fetch, first_views, last_views,
  (last_views - first_views) / ((epoch_us(last_fetch) - epoch_us(first_fetch)) / 1e6 / 86400.0)
    AS views_per_day
FROM g JOIN fv ON g.video_id = fv.video_id JOIN lv ON g.video_id = lv.video_id
WHERE first_fetch <> last_fetch
"""

CAPTURE_VIDEO_CHANGES_SQL = """
WITH vp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id) AS k FROM video_pages
                           WHERE CAST(fetched_at AS DATE) = DATE '2024-12-18') WHERE k = 1),
n AS (SELECT it.id AS video_id,
        {'no_title': it.snippet.title IS NULL, 'title': it.snippet.title,
         'no_duration': it.contentDetails.duration IS NULL, 'duration': it.contentDetails.duration} AS pair
      FROM (SELECT unnest(items) AS it FROM vp) WHERE it.id IS NOT NULL),
o AS (SELECT video_id, {'no_title': title IS NULL, 'title': title,
                        'no_duration': duration IS NULL, 'duration': duration} AS pair
      FROM video_extract WHERE video_id IS NOT NULL),
u AS (SELECT video_id, TRUE AS is_old, pair FROM o UNION ALL SELECT video_id, FALSE, pair FROM n),
g AS (SELECT video_id, bool_or(is_old) AS has_old, bool_or(NOT is_old) AS has_new,
        count(DISTINCT pair) AS n_pairs,
        min(pair) FILTER (WHERE is_old) AS op, min(pair) FILTER (WHERE NOT is_old) AS np
      FROM u GROUP BY 1)
SELECT video_id,
  CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'removed' ELSE 'changed' END AS change,
  op.title AS old_title, np.title AS new_title, op.duration AS old_duration, np.duration AS new_duration
FROM g WHERE NOT has_old OR NOT has_new OR n_pairs > 1
"""

EXPLAIN_VIEW_CHANGES_SQL = """
WITH before AS (SELECT channelId AS channel_id, video_id, coalesce(max(viewCount), 0) AS n FROM video_extract
                WHERE channelId IS NOT NULL GROUP BY ALL),
after AS (SELECT it.snippet.channelId AS channel_id, it.id AS video_id, coalesce(max(TRY_CAST(it.statistics.viewCount AS BIGINT)), 0) AS n
          FROM (SELECT unnest(items) AS it FROM video_pages WHERE CAST(fetched_at AS DATE) = DATE '2024-12-18')
          WHERE it.snippet.channelId IS NOT NULL AND it.id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.channel_id, a.channel_id) AS channel_id, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS views_before,
  CAST(coalesce(sum(a.n - b.n), 0) AS BIGINT) AS growth_views, CAST(coalesce(sum(a.n) FILTER (b.n IS NULL), 0) AS BIGINT) AS added_views,
  CAST(coalesce(sum(b.n) FILTER (a.n IS NULL), 0) AS BIGINT) AS removed_views, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS views_after,
  count(*) FILTER (b.n IS NULL) AS added_videos, count(*) FILTER (a.n IS NULL) AS removed_videos
FROM before b FULL JOIN after a ON a.channel_id = b.channel_id AND a.video_id = b.video_id GROUP BY 1
"""
