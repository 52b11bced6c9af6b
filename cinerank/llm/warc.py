"""Web pages as WARC archives: a deterministic sharded writer, and its reader.

Pages are range-sorted by id, so every task writes a run of neighbouring ids.
A file is closed once its compressed size reaches the limit.  Headers and
digests are made anew from the payload.  Files are written under temporary
names, renamed when complete, and listed in a manifest; readers open only what
the manifest lists, so files of failed attempts don't matter.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import a_task_each, open_folder, slices
from cinerank.session import materialize, run_folder

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
FILE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record(page_id: int | None, url: str, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """A WARC record: the page's response, or its revisit of an equal one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    kind = "revisit" if refers_to is not None else "response"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}",
             "WARC-Target-URI: " + UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
             f"WARC-Payload-Digest: sha1:{digest}",
             "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write pages to ``folder`` and return the manifest: file, records, bytes.

    Of equal payloads of at least LEAST_SHARED_BYTES, the page with the largest
    id is stored and the others refer to it; rows that share that id are all
    stored.  Null html counts as empty, a null url as empty, and pages without
    id come first.  Other columns of ``pages`` are not read.
    """
    html = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"),
                        html.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
              .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "stored"))
    shared = materialize(shared, "warc_shared_payloads")
    ready = (rows.join(shared, "digest", "left")
             .select("page_id", "url", "payload",
                     F.expr("if(page_id <=> stored, null, stored)").alias("refers_to"))
             .repartitionByRange("page_id").sortWithinPartitions("page_id", "url", "payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        out, files = None, []
        for batch in slices(batches):
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{path}/pages-{task.partitionId():05d}-{len(files):05d}.warc.gz"
                    temporary = f"{name}.attempt-{task.taskAttemptId()}"
                    out, records, size = store.open_output_stream(temporary, compression=None), 0, 0
                packed = gzip.compress(record(page_id, url, payload, date, refers_to), 6, mtime=0)
                out.write(packed)
                records, size = records + 1, size + len(packed)
                if size >= file_bytes:
                    files.append(finish(store, out, temporary, name, records, size))
                    out = None
        if out is not None:
            files.append(finish(store, out, temporary, name, records, size))
        if files:
            yield pa.RecordBatch.from_pylist(files)

    def finish(store, out, temporary: str, name: str, records: int, size: int) -> dict:
        out.close()
        store.move(temporary, name)
        return {"file": name.rsplit("/", 1)[1], "records": records, "bytes": size}

    return materialize(ready.mapInArrow(run, "file string, records bigint, bytes bigint"), "warc_manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a gzipped archive."""
    with gzip.open(stream) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, archive.read(int(headers["content-length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Pages of the archives that a manifest lists.

    Returns page_id, payload_bytes, payload_digest (hex SHA-1), record_type and
    refers_to.  Stored payloads are digested again; a mismatch with the header
    raises ValueError.
    """

    def page(uri: str) -> int | None:
        number = uri.removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                        if headers["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{name}: damaged payload of {headers['warc-record-id']}")
                        rows.append((page(headers["warc-record-id"]), int(http.rsplit(b" ", 1)[1]), digest.hex(),
                                     headers["warc-type"],
                                     page(headers["warc-refers-to"]) if "warc-refers-to" in headers else None))
                        if len(rows) == 4096:
                            yield as_batch(rows)
                            rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return a_task_each(manifest.select("file")).mapInArrow(run, (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"))


def warc_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back."""
    folder = run_folder(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)
