"""WARC archives of web pages: written with an index, read back by byte ranges.

The index holds place, length, URL and digest of every record.  A reader sorts
the records it wants by place and fetches neighbouring ones with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm.common import by_bytes, map_frames, staged, table
from staysort.session import qualified, scratch_path, ship_package, store

INDEX = "page_id long, archive string, place long, length long, url string, payload_digest string, record_type string, refers_to long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
#: Records closer than this are fetched together; one read takes at most this much.
GAP, READ = 1 << 16, 1 << 23
#: Compressed bytes that one reading task takes.
TASK = 1 << 26
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC digest fields carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, sha: str, first: int | None, date: str) -> bytes:
    """One compressed record.  A revisit (``first`` is the page it repeats) has the HTTP head only, with the full length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        fields.append(f"WARC-Target-URI: {safe}")
    if first is not None:
        fields += [f"WARC-Refers-To: {record_uri(first)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    body = head if first is not None else head + payload
    fields.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(fields).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parsed(raw: bytes) -> dict:
    """The fields of a record that ``record`` wrote; a response's digest is taken from its payload again."""
    head, _, body = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda uri: int(uri[10:-1]) if uri and uri[10:-1] else None
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` rows as compressed WARC files below ``folder``; returns the index.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest ``page_id`` is stored and the others revisit it.  Rows that repeat that
    ``page_id`` are stored again; null ids never come first unless all are null, in
    which case all are stored.  A null page has an empty payload.  ``folder`` must be
    one that all executors reach; without a scheme it lies in Spark's default file system.  A repeated task writes a new file, and the index
    names only files of tasks that finished.
    """
    ship_package(pages.sparkSession)
    folder = qualified(pages.sparkSession, folder)
    files, base = store(folder)
    files.create_dir(base, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    shared = (
        rows.where(F.length("payload") >= least).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").select(F.col("sha").alias("shared_sha"), "first")
    )
    rows = rows.join(staged(shared, "shared-payloads"), F.col("sha") == F.col("shared_sha"), "left")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = store(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, place = None, 0
        for part in by_bytes(frames, "payload"):
            index = []
            if out is None:
                out = files.open_output_stream(f"{base}/{name}", compression=None)
            for key, url, payload, sha, first in zip(*(part[c] for c in ("page_id", "url", "payload", "sha", "first"))):
                key = None if pd.isna(key) else int(key)
                first = None if pd.isna(first) or first == key else int(first)
                sha = base64.b32encode(bytes.fromhex(sha)).decode()
                raw = record(key, url, payload, sha, first, date)
                out.write(raw)
                index.append((key, f"{folder}/{name}", place, len(raw), url, sha, "response" if first is None else "revisit", first))
                place += len(raw)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
        if out is not None:
            out.close()

    return staged(map_frames(rows.select("page_id", "url", "payload", "sha", "first"), run, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows name, with their payload (null for a revisit).

    Rows are sorted by archive and place over all tasks, whose number follows from the
    bytes to read.  Each task joins records that lie close together into one read of bounded size.
    """
    ship_package(index.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            reads: list[list] = []
            for archive, place, length in zip(rows["archive"], rows["place"], rows["length"]):
                last = reads[-1] if reads else None
                if last and last[0] == archive and place - last[2] <= GAP and place + length - last[1] <= READ:
                    last[2] = max(last[2], place + length)
                    last[3].append((place, length))
                else:
                    reads.append([archive, place, place + length, [(place, length)]])
            for archive, start, end, records in reads:
                files, path = store(archive)
                with files.open_input_file(path) as source:
                    source.seek(start)
                    raw = source.read(end - start)
                found = [parsed(raw[p - start : p - start + n]) for p, n in records]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)

    wanted = index.select("archive", "place", "length")
    size = wanted.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK))
    return map_frames(wanted.repartitionByRange(tasks, "archive", "place").sortWithinPartitions("archive", "place"), run, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back, and return what each of them holds."""
    index = write_archives(table(spark, data_dir, "pages"), scratch_path(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
