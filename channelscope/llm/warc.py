"""Write pages to WARC archives, index every record, and read records back by byte ranges.

Each task appends the records of its pages to one archive, every record a gzip
member of its own, and returns an index row per record: file, offset, length, URL
and payload digest.  The index is a
Spark table; archives that a lost or repeated task left behind are in no index
row and so are never read.  Readers sort the index rows they want by file and
offset, join neighbouring records into ranges of a bounded size and read each
range once.  Length and digest of every response are worked out again from the
payload that was read; a damaged one fails the job.

Pages with equal payloads are stored once: the one with the largest page id is
the response, the others are revisit records that refer to it.  A revisit keeps
the HTTP header, and with it the length of the full payload.

Archives and readers open files by URI, so any store that pyarrow knows works.

Odd input: a null payload is an empty one.  A null URL, or one with control
characters, is stored percent-encoded.  Rows that repeat a page id are separate
records; where such an id is the largest of its payload, each is a response.  A
null page id sorts below all others.  An empty table writes nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.session import cut_lineage, run_folder

END = b"\r\n\r\n"
RECORD_ID = "urn:page:"
#: Bytes between two wanted records that are read along, and the most bytes of one read of several records.
GAP, RANGE = 1 << 16, 8 << 20
INDEX = "file string, offset long, length long, page_id long, url string, digest string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC record with its closing blank lines."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if is_revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{RECORD_ID}{'' if refers_to is None else refers_to}>"]
    block = http if is_revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + END + block + END


def parse(member: bytes) -> dict:
    """The fields of a compressed record, and its payload (None for a revisit)."""
    head, _, rest = gzip.decompress(member).partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END)
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(text) if (text := fields.get(name, "")[len(RECORD_ID) + 1:-1]) else None
    found = {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
             "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
             "payload_bytes": length, "payload": None}
    if found["record_type"] == "revisit":
        return found
    if (digest(payload), len(payload)) != (found["payload_digest"], length):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return found | {"payload": payload}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   smallest_revisit: int = 0) -> DataFrame:
    """Write a record per row below ``folder`` and return the stored index.

    Payloads of fewer than ``smallest_revisit`` bytes are always stored in full.
    """
    in_small_batches()
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("html"))
    keys = cut_lineage(rows.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("sha"), F.octet_length("html").alias("bytes")), "warc")
    stored = (keys.where(F.col("bytes") >= smallest_revisit).groupBy("sha")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("uses")).where("uses > 1"))
    revisits = (keys.join(stored, "sha").where("page_id < refers_to or page_id is null")
                .select(F.col("page_id").alias("id"), F.col("sha").alias("of"), "refers_to").distinct())
    rows = (rows.withColumn("sha", F.sha1(F.encode("html", "UTF-8")))
            .join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("of")), "left")
            .select("page_id", "url", "html", "refers_to", F.col("of").isNotNull().alias("is_revisit")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for page, address, text, refers_to, is_revisit in batch.itertuples(index=False):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                page, refers_to = (None if pd.isna(x) else int(x) for x in (page, refers_to))
                body = text.encode("utf-8")
                data = gzip.compress(record(page, address, body, refers_to, is_revisit, date), mtime=0)
                out.write(data)
                index.append((name, offset, len(data), page, address, digest(body)))
                offset += len(data)
            yield pd.DataFrame(index, columns=["file", "offset", "length", "page_id", "url", "digest"]).astype({"page_id": "Int64"})
        if out:
            out.close()

    return cut_lineage(rows.mapInPandas(write, INDEX), "warc")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the given index rows, read in ranges sorted by file and offset."""
    wanted = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        for batch in batches:
            end = batch["offset"] + batch["length"]
            apart = (batch["file"] != batch["file"].shift()) | (batch["offset"] - end.shift(fill_value=0) > GAP)
            for (name, *_), rows in batch.groupby(["file", apart.cumsum(), end // RANGE], sort=False):
                with store.open_input_file(f"{root}/{name}") as file:
                    start = int(rows["offset"].iloc[0])
                    file.seek(start)
                    data = file.read(int(end[rows.index[-1]]) - start)
                found = pd.DataFrame([parse(data[at - start:at - start + size]) for at, size in zip(rows["offset"], rows["length"])])
                found = found.astype({"page_id": "Int64", "refers_to": "Int64"})
                yield found if with_payload else found.drop(columns="payload")

    return wanted.mapInPandas(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
                              + ", payload binary" * with_payload)


def new_folder(spark) -> str:
    """A new folder for archives in the shared work folder."""
    return run_folder(spark, "archives")
