import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.llm import queries
from tallyframe.llm.warc import normalise_archives, payload_digest, read_records, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip_with_revisits(spark, tmp_path):
    pages = {1: "<p>same</p>", 2: None, 3: "", 4: "<p>same</p>", 5: "WARC/1.1\r\n\r\n\r\nContent-Length: 3\n\n", 6: "é" * 100_000, 9: "<p>same</p>", 10: "\n"}
    rows = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\n?x", h, "x") for i, h in pages.items()], "page_id long, url string, html string, digest string")
    write_archives(rows.repartition(3), str(tmp_path / "streams"), date="2024-01-01T00:00:00Z")
    index = normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path))
    found = {int(r.record_id[10:-1]): r for r in read_records(index).collect()}
    assert set(found) == set(pages)
    newest = {1: 9, 4: 9, 2: 3}
    for i, html in pages.items():
        r = found[i]
        assert (r.payload_digest, r.http_length) == (digest(html or ""), len((html or "").encode()))
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{newest[i]}>") if i in newest else ("response", None))
        assert bytes(r.payload) == (b"" if i in newest else (html or "").encode())
    for row in index.collect():  # every record is a gzip member of its own
        data = Path(row.archive.removeprefix("file:")).read_bytes()[row.offset : row.offset + row.length]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n") and gzip.decompress(data).endswith(b"\r\n\r\n")


def test_digest_and_empty_table(spark, tmp_path):
    texts = ["", "a", *(str(i) for i in range(200))]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", payload_digest(F.col("t")).alias("d"))
    assert all(r.d == digest(r.t) for r in rows.collect())
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, str(tmp_path / "streams"), date="2024-01-01T00:00:00Z")
    assert read_records(normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path))).count() == 0


def test_pages_without_an_id_and_cut_archives(spark, tmp_path):
    rows = spark.createDataFrame([(None, "http://a/", "<p>"), (None, "http://b/", "<p>"), (3, "http://c/", "<p>")], "page_id long, url string, html string")
    write_archives(rows.coalesce(1), str(tmp_path / "streams"), date="2024-01-01T00:00:00Z")
    found = read_records(normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "whole"))).collect()
    assert sorted((r.record_id, r.record_type, bytes(r.payload)) for r in found) == [("<urn:page:3>", "response", b"<p>")] + [("<urn:page:>", "response", b"<p>")] * 2
    stream = gzip.decompress(next((tmp_path / "streams").glob("*.gz")).read_bytes())
    (tmp_path / "cut").mkdir()
    second = stream.index(b"WARC/1.1", 9)
    for i, end in enumerate((second + 30, stream.index(b"HTTP/1.1", second) + 20, second)):
        (tmp_path / "cut" / f"{i}.gz").write_bytes(gzip.compress(stream[:end]))
    index = normalise_archives(spark, str(tmp_path / "cut"), str(tmp_path / "left"))
    assert index.groupBy("archive").count().select("count").collect() == [(1,)] * 3


def test_archived_pages_against_plain_python(spark, tmp_path):
    pages = {1: "a", 2: None, 3: "b" * 5000, 4: "a", 5: "", 7: "a", 8: "é"}
    table = spark.createDataFrame([(i, f"http://x/{i}", h, 0) for i, h in pages.items()], "page_id long, url string, html string, refers_to int")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    last = {html or "": i for i, html in pages.items()}
    expected = []
    for i, html in pages.items():
        newest = last[html or ""]
        expected.append((i, len((html or "").encode()), digest(html or ""), "response" if i == newest else "revisit", None if i == newest else newest))
    assert sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())) == expected
