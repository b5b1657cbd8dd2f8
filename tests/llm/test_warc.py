"""Archives come back as written, repeated payloads as revisits."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from staysort.llm import warc
from staysort.session import scratch_path


def test_round_trip_with_repeats_and_odd_pages(spark):
    html = ["<p>é😀</p>", None, "", "x" * 200_000, "<p>é😀</p>", "tail\r\n\r\nmore", "<p>é😀</p>", " "]
    rows = [(i + 10, f"http://h.example/{i}\r\nX: y" if i else None, t, "other") for i, t in enumerate(html)] + [(None, "http://n.example", "<p>é😀</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first string").repartition(3)
    for least in (0, 5):
        index = warc.write_archives(pages, f"file://{scratch_path(spark, 'archives')}", least)
        found = {r["page_id"]: r for r in warc.read_records(index).collect()}
        assert len(found) == len(rows)
        for key, _, text, _ in rows:
            raw = (text or "").encode()
            same = [k for k, _, t, _ in rows if (t or "").encode() == raw and k is not None]
            first = min(same) if len(raw) >= least and min(same) != key else None
            r = found[key]
            assert r["payload_bytes"] == len(raw) and r["refers_to"] == first
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
            assert r["record_type"] == ("response" if first is None else "revisit")
            assert r["payload"] == (raw if first is None else None)


def test_index_selects_single_records_and_files_are_plain_warc(spark):
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    index = warc.write_archives(pages.coalesce(2), f"file://{scratch_path(spark, 'archives')}")
    some = warc.read_records(index.where("url like '%7'")).collect()
    assert sorted(bytes(r["payload"]) for r in some) == sorted(f"page {i}".encode() for i in (7, 17, 27, 37, 47))
    files, path = warc.store(index.first()["archive"])
    assert gzip.decompress(files.open_input_file(path).read()).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_empty_table(spark):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{scratch_path(spark, 'archives')}")
    assert warc.read_records(index).count() == 0


def test_paths_and_reading_tasks(spark):
    assert warc.qualified(spark, "/tmp/archives").startswith("file:/")
    assert warc.store("file:/tmp/a")[1] == warc.store("file:///tmp/a")[1] == "/tmp/a"
    pages = spark.createDataFrame([(i, None, f"page {i}") for i in range(200)], "page_id long, url string, html string")
    read = warc.read_records(warc.write_archives(pages, scratch_path(spark, "archives")))
    tasks = [r["n"] for r in read.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(tasks) == spark.sparkContext.defaultParallelism and max(tasks) < 100
