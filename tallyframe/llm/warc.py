"""WARC archives: write pages, give every record its own gzip member, index and read them back.

An archive that is one long gzip stream can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member of
its own and keeps each member's place in an index, so that later reads start at
any record.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "archive string, offset long, length long, record_type string, target string"
RECORD_SCHEMA = "record_id string, record_type string, target string, refers_to string, payload_digest string, http_length long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters, ten hexadecimal digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, date: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row (page_id, url, html) into gzip-compressed archives under the new folder ``path``.

    The payload is the html in UTF-8; NULL counts as empty. Of the records with one payload of at least
    ``min_revisit_bytes`` bytes, the one with the largest page_id is a response and the others revisit it, without
    the payload. Rows with one page_id and payload are all responses or all revisits. A row without a page_id is a response whose
    record id ends in ``page:``. An empty table writes no record.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"), payload_digest(payload).alias("digest"))
    first = marked.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    marked = marked.join(first, "digest", "left")
    again = (F.octet_length("html") >= min_revisit_bytes) & (F.col("page_id") < F.col("first_id"))
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(end * 2))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    refers = F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                          f"{end}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(f">{end}"))).otherwise("")
    record = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">{end}WARC-Date: {date}{end}WARC-Target-URI: "),
        F.regexp_replace("url", r"[\r\n]", ""), F.lit(f"{end}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(end), refers,
        F.lit(f"Content-Type: application/http; msgtype=response{end}Content-Length: "), F.octet_length(block).cast("string"), F.lit(end * 2),
        block, F.lit("\r\n\r"))  # the writer ends each row with the last line feed
    marked.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a uri as Spark prints it."""
    local = re.match(r"(?:file:/*)?(/.*|[^:]*)\Z", uri)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if local else fs.FileSystem.from_uri(uri)


def _headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Split a stream of lines (without their line feeds) into records with their headers.

    A record that the end of the stream cuts off is left out.
    """
    for line in lines:
        if not line.strip():
            continue
        head = [line]
        for line in lines:
            head.append(line)
            if not line.strip():
                break
        else:
            return
        headers = _headers(head[1:-1])
        left, body = int(headers.get("content-length", 0)), []
        while left > 0:
            line = next(lines, None)
            if line is None:
                return
            body.append((line + b"\n")[:left])
            left -= len(line) + 1
        yield headers, b"\n".join(head) + b"\n" + b"".join(body) + b"\r\n\r\n"


def normalise_archives(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Rewrite the gzip archives in ``source`` with one gzip member per record, and index them.

    Every archive is inflated once, as a stream, so memory is bounded by its largest record. The new archives lie in
    ``path``/archives and the index in ``path``/index; the index (archive, offset, length, record_type, target) is
    returned. An archive is written under a name of its own and renamed when complete, so a task that is run again
    leaves whole files. A record that an archive's end cuts off is left out. An empty source gives an empty index.
    """
    out = f"{path}/archives"
    store, folder = _store(out)
    store.create_dir(folder, recursive=True)
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("line"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(out)

        def rows() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                files = batch.column("file").dictionary_encode()
                names = files.dictionary.to_pylist()
                for code, line in zip(files.indices.to_pylist(), batch.column("line")):
                    yield names[code], line.as_py()

        ahead = iter(rows())
        row = next(ahead, None)
        while row:
            name = re.sub(r"(\.txt)?\.gz\Z", "", row[0]) + ".warc.gz"
            partial = f"{folder}/{name}.{uuid4().hex}.partial"
            found, offset = [], 0

            def own_lines(current: str = row[0]) -> Iterator[bytes]:
                nonlocal row
                while row and row[0] == current:
                    yield row[1]
                    row = next(ahead, None)

            with store.open_output_stream(partial, compression=None) as file:
                for headers, record in _records(own_lines()):
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    file.write(member)
                    found.append((f"{out}/{name}", offset, len(member), headers.get("warc-type"), headers.get("warc-target-uri")))
                    offset += len(member)
            store.move(partial, f"{folder}/{name}")
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                                 ["archive", "offset", "length", "record_type", "target"])

    lines.mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records, each from its own place: ids, types, digests and payloads.

    A record without a field has NULL there. ``http_length`` is the length of the whole payload as its HTTP header
    tells it, which a revisit record has although its payload is empty.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if row.archive != name:
                    store, path = _store(row.archive)
                    name, file = row.archive, store.open_input_file(path)
                record = gzip.decompress(file.read_at(row.length, row.offset))
                head, _, body = record.partition(b"\r\n\r\n")
                headers = _headers(head.split(b"\r\n")[1:])
                http, _, payload = body[: int(headers.get("content-length", 0))].partition(b"\r\n\r\n")
                length = _headers(http.split(b"\r\n")[1:]).get("content-length")
                found.append((headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                              headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(length) if length else None, payload))
            yield pd.DataFrame(found, columns=["record_id", "record_type", "target", "refers_to", "payload_digest", "http_length", "payload"])

    return index.select("archive", "offset", "length").mapInPandas(read, RECORD_SCHEMA)
