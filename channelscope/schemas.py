"""Declared schemas: landed API pages, the raw table and the marts.

Pages are read with these explicit nested schemas so that Spark never infers
types from the data and prunes unread nested fields at the scan.  Counters in
pages are decimal text and are cast strictly after reading.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHANNEL_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S))),
    ("statistics", _struct(("subscriberCount", S), ("viewCount", S), ("videoCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)

CHANNEL_PAGES = _struct(
    ("fetch_id", L),
    ("fetched_at", T.TimestampNTZType()),
    ("items", T.ArrayType(CHANNEL_ITEM)),
)

PLAYLIST_ITEM = _struct(
    ("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))),
)

PLAYLIST_PAGES = _struct(
    ("fetch_id", L),
    ("playlist_id", S),
    ("page_no", T.IntegerType()),
    ("page_token", S),
    ("next_page_token", S),
    ("fetched_at", T.TimestampNTZType()),
    ("items", T.ArrayType(PLAYLIST_ITEM)),
)

VIDEO_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("tags", T.ArrayType(S)), ("publishedAt", S),
                        ("channelId", S), ("channelTitle", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
    ("contentDetails", _struct(("duration", S))),
)

VIDEO_PAGES = _struct(
    ("fetch_id", L),
    ("request_ids", S),
    ("fetched_at", T.TimestampNTZType()),
    ("landed_at", T.TimestampNTZType()),
    ("items", T.ArrayType(VIDEO_ITEM)),
)

# The raw table: 15 nullable columns in load order.
RAW_COLUMNS = [
    ("video_id", S), ("title", S), ("tags", S), ("publishedAt", T.TimestampNTZType()),
    ("channelId", S), ("channelTitle", S), ("viewCount", L), ("likeCount", L),
    ("commentCount", L), ("duration", S), ("channel_name", S), ("subscribers", L),
    ("total_views", L), ("total_videos", L), ("playlistId", S),
]
RAW = _struct(*RAW_COLUMNS)
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

EXCLUDED_VIDEOS = _struct(
    ("video_id", S), ("reason", S), ("excluded_at", T.TimestampNTZType()), ("note", S),
)

TABLE_SCHEMAS = {
    "channel_pages": CHANNEL_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_pages": VIDEO_PAGES,
    "video_extract": RAW,
    "excluded_videos": EXCLUDED_VIDEOS,
}
