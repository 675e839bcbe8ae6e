"""Ingestion queries against reference SQL, and page chains against a plain walk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.sources.tables import load


def _walk_chains(pages):
    """Plain walk over (fetch_id, playlist_id, page_token, next_page_token, fetched_at) rows."""
    kept = {}
    for p in sorted(pages, key=lambda r: r[0]):
        kept.setdefault((p[1], p[2]), p)
    by_token = {(p[1], p[2]): p for p in kept.values()}
    pointed = {(p[1], p[3]) for p in kept.values() if p[3] is not None}
    out = {p[0]: (p[1], None, None) for p in kept.values()}
    for p in kept.values():
        if p[2] is None or (p[1], p[2]) not in pointed:
            pos, cur, seen = 1, p, set()
            while cur is not None and cur[0] not in seen:
                seen.add(cur[0])
                out[cur[0]] = (cur[1], p[0], pos)
                pos += 1
                cur = by_token.get((cur[1], cur[3])) if cur[3] is not None else None
    return out


def test_id_batches_follow_listing_order(spark, data_root):
    folder = f"{data_root}/odd"
    batches = jobs.ingest_id_batches(spark, folder).collect()
    ids = jobs.ingest_playlist_video_ids(spark, folder).groupBy("playlist_id").count().collect()
    per_playlist = {r.playlist_id: r["count"] for r in ids}
    got = {}
    for b in batches:
        got.setdefault(b.playlist_id, []).append((b.batch_no, b.n_ids))
    for playlist, n in per_playlist.items():
        sizes = [s for _, s in sorted(got[playlist])]
        assert sum(sizes) == n
        assert all(s == 50 for s in sizes[:-1]) and 0 < sizes[-1] <= 50


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_id_batches_equal_a_plain_listing(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    known = {r.uploads for r in load(spark, folder, "channel_pages").select(
        F.explode("items.contentDetails.relatedPlaylists.uploads").alias("uploads")).collect()}
    pages = [r for r in load(spark, folder, "playlist_pages").collect() if r.playlist_id in known]
    kept = {}
    for p in sorted(pages, key=lambda r: r.fetch_id):
        kept.setdefault((p.playlist_id, p.page_token), p)
    walked = _walk_chains([(p.fetch_id, p.playlist_id, p.page_token, p.next_page_token,
                            p.fetched_at) for p in kept.values()])
    by_id = {p.fetch_id: p for p in kept.values()}
    first_time = {fid: by_id[fid].fetched_at for fid, (_, start, pos) in walked.items() if pos == 1}

    def listing_key(fid):
        _, start, pos = walked[fid]
        if start is None:
            return (1, by_id[fid].fetched_at, 0, 0, fid)
        return (0, first_time[start], start, pos, 0)

    want = {}
    for playlist in {p.playlist_id for p in kept.values()}:
        ids = []
        for fid in sorted((f for f, p in by_id.items() if p.playlist_id == playlist), key=listing_key):
            ids += [it.contentDetails.videoId for it in (by_id[fid].items or [])]
        for b in range(0, len(ids), 50):
            chunk = ids[b:b + 50]
            want[(playlist, b // 50)] = (",".join(i for i in chunk if i is not None), len(chunk))
    got = {(r.playlist_id, r.batch_no): (r.ids, r.n_ids)
           for r in jobs.ingest_id_batches(spark, folder).collect()}
    assert got == want
