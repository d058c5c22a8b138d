"""Writes web pages as WARC archives with an index, and reads selected records back by byte range.

Each record is a gzip member of its own.  The index (archive, offset, length,
URL and digest of every record) is stored before anything is read; reads go
through the archives in order of offset, neighbouring records in one request.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = ("path string, offset long, length long, page_id long, url string, record_type string, "
         "refers_to long, payload_digest string")
RECORD = "page_id long, url string, record_type string, refers_to long, payload binary"
#: Records with gaps up to GAP bytes between them are read in one request of at most REQUEST bytes.
GAP, REQUEST = 64 * 1024, 8 * 1024 * 1024
#: Bytes of an archive that one task reads.
SPLIT = 32 * 1024 * 1024


def filesystem(path: str):
    """File system and path for a folder that all executors share."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit refers to the record with the same payload and has none itself."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def payload_of(data: bytes) -> bytes:
    """The payload of an unpacked record, after its WARC and HTTP headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    block = rest[: int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])]
    return block.partition(b"\r\n\r\n")[2]


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages that repeat the payload (``digest``) of a page with a larger ID."""
    large = pages.where(F.col("payload_bytes") >= least).select("page_id", "digest")
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    last = last.where("first < refers_to").drop("first")
    return large.join(last, "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the index, still to be stored.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest ID is a response and the others revisit it.  Null html is an empty
    payload; a page without an ID is always a response.  A task that runs
    again writes a new archive, and only the archives of tasks that succeeded
    are in the index; so compute and store the index once.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload"))
    again = revisits(rows, least).select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to")
    joined = rows.join(again, (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("of")), "left") \
        .select(F.col("page_id").cast("string").alias("page"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in frames:
                index = []
                for row in frame.itertuples():
                    refers = row.refers if isinstance(row.refers, str) else None
                    url = row.url if isinstance(row.url, str) else None
                    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                    page = row.page if isinstance(row.page, str) else ""
                    data = pack.compress(record(page, url, row.payload, row.digest, refers, date)) + pack.flush()
                    out.write(data)
                    index.append((f"{folder}/{name}", at, len(data), row.page, url,
                                  "revisit" if refers else "response", refers, row.digest))
                    at += len(data)
                yield pd.DataFrame(index, columns=["path", "offset", "length", "page_id", "url", "record_type",
                                                   "refers_to", "payload_digest"])

    as_text = INDEX.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    return joined.mapInPandas(write, as_text).withColumns(
        {"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, with their payloads (empty for revisits)."""
    ordered = (index.withColumn("part", F.floor(F.col("offset") / SPLIT)).repartition("path", "part")
               .sortWithinPartitions("path", "offset")
               .select("path", "offset", "length", F.col("page_id").cast("string").alias("page"), "url", "record_type",
                       F.col("refers_to").cast("string").alias("refers")))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            end = frame["offset"] + frame["length"]
            apart = (frame["path"] != frame["path"].shift()) | (frame["offset"] > end.shift() + GAP)
            request = apart.cumsum().astype(str) + "/" + (frame["offset"] // REQUEST).astype(str)
            for _, rows in frame.groupby(request, sort=False):
                start, stop = int(rows["offset"].iloc[0]), int((rows["offset"] + rows["length"]).iloc[-1])
                fs, path = filesystem(rows["path"].iloc[0])
                with fs.open_input_file(path) as archive:
                    data = archive.read_at(stop - start, start)
                payloads = [payload_of(zlib.decompress(data[o - start:o - start + n], 31))
                            for o, n in zip(rows["offset"], rows["length"])]
                yield pd.DataFrame({"page_id": rows["page"], "url": rows["url"], "record_type": rows["record_type"],
                                    "refers_to": rows["refers"], "payload": payloads})

    as_text = RECORD.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    return ordered.mapInPandas(read, as_text).withColumns(
        {"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})
