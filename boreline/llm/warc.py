"""Web archives: writing, normalising to one gzip member per record, and reading by index."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import one_task_each, with_columns
from boreline.session import fresh_output_dir, materialize

RECORD_NAME = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE = "".join(map(chr, range(33, 127)))


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; ``block`` is what follows its headers."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream):
    """Headers and block of each record of an inflated archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers.pop("Content-Length")))


def http_parts(block: bytes) -> tuple[bytes, int, bytes]:
    """The HTTP headers with their blank line, the payload length they state, and the payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, int(head.rpartition(b"Content-Length: ")[2]), payload


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_stream_archives(pages: DataFrame, folder: str, file_bytes: int = 64_000_000,
                          captured: datetime.datetime | None = None) -> DataFrame:
    """Write each page as a response record, a whole archive as one gzip stream.

    Lists the records: ``archive`` (file name), ``position`` in it, page_id,
    payload_digest (base-32 SHA-1) and payload_bytes.  A null html is an empty
    payload; a null url leaves the target out.  Archives hold ``file_bytes``
    of records or a little more.
    """
    date = (captured or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        out, rows, name, written = None, [], "", 0

        def listed():
            own, others = zip(*((r[0], r[1:]) for r in rows))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(own, id_type), *(pa.array(c, k) for c, k in zip(zip(*others), kinds))],
                ["page_id", "archive", "position", "payload_digest", "payload_bytes"])

        for batch in batches:
            id_type = batch.column(0).type
            for page_id, url, html in zip(*batch.columns):
                if out is None:
                    name, rows, written = f"{uuid.uuid4().hex}.warc.gz", [], 0
                    sink = files.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                payload = (html.as_py() or "").encode()
                digest = digest_of(payload)
                headers = {"WARC-Type": "response", "WARC-Record-ID": f"<{RECORD_NAME}{page_id.as_py()}>",
                           "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
                           "Content-Type": "application/http; msgtype=response"}
                if url.is_valid:
                    headers["WARC-Target-URI"] = quote(url.as_py(), safe=URL_SAFE)
                http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {len(payload)}\r\n\r\n").encode()
                written += out.write(record(headers, http + payload))
                rows.append((page_id.as_py(), name, len(rows), digest, len(payload)))
                if written >= file_bytes:
                    out.close()
                    sink.close()
                    yield listed()
                    out = None
        if out is not None:
            out.close()
            sink.close()
            yield listed()

    schema = with_columns(pages, "page_id", "archive string, position bigint, payload_digest string, payload_bytes bigint")
    return materialize(pages.select("page_id", "url", "html").mapInArrow(write, schema), "warc-records")


def repeated_payloads(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records whose payload another record has, with that record's page: the smallest page_id.

    Payloads of under ``least_bytes`` count as no repeats.  Only groups'
    first records are shuffled back to the others, so a payload that very many
    pages share is no burden to one task.
    """
    place = F.struct("page_id", "archive", "position")
    firsts = (records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.min(place).alias("first"), F.count("*").alias("_n")).where(F.col("_n") > 1))
    return (records.join(firsts, ["payload_digest", "payload_bytes"]).where(place != F.col("first"))
            .select("archive", "position", F.col("first.page_id").cast("string").alias("refers_to")))


def normalise_archives(archives: DataFrame, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite archives of any gzip layout so that every record is a member of its own.

    ``archives`` has file names in ``archive`` and in ``revisits`` an array of
    (position, refers_to): records to turn into revisits of another page's.
    Each file is inflated once, from start to end, with one record in memory.
    Beside each new file goes a sidecar index, ``.idx``, with a line of offset
    and length per record.  Returns the new names.
    """

    def rewrite(batches):
        inputs, source_root = fs.FileSystem.from_uri(source)
        outputs, target_root = fs.FileSystem.from_uri(target)
        outputs.create_dir(target_root)
        for batch in batches:
            for archive, revisits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                refers_to = {r["position"]: r["refers_to"] for r in revisits or []}
                name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with (inputs.open_input_stream(f"{source_root}/{archive}", compression=None) as raw,
                      gzip.GzipFile(fileobj=raw) as inflated,
                      outputs.open_output_stream(f"{target_root}/{name}", compression=None) as out):
                    for position, (headers, block) in enumerate(read_records(inflated)):
                        if position in refers_to:
                            headers |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD,
                                        "WARC-Refers-To": f"<{RECORD_NAME}{refers_to[position]}>"}
                            block = http_parts(block)[0]
                        member = gzip.compress(record(headers, block), level, mtime=0)
                        out.write(member)
                        index.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                with outputs.open_output_stream(f"{target_root}/{name}.idx") as out:
                    out.write("".join(index).encode())
                yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return materialize(one_task_each(archives.select("archive", "revisits"), "archive")
                       .mapInArrow(rewrite, "archive string"), "warc-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, each inflated alone at its place in the index.

    ``payload_bytes`` and ``payload_digest`` are of the full payload: measured
    on responses, taken from the headers of revisits.
    """

    def read(batches):
        files, root = fs.FileSystem.from_uri(folder)
        name_of = lambda value: value and value.strip("<>").removeprefix(RECORD_NAME)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with files.open_input_stream(f"{root}/{archive}.idx") as f:
                    places = [tuple(map(int, line.split())) for line in f.read().splitlines()]
                rows = []
                with files.open_input_file(f"{root}/{archive}") as f:
                    for offset, length in places:
                        inflated = io.BytesIO(zlib.decompress(f.read_at(length, offset), wbits=31))
                        headers, block = next(read_records(inflated))
                        _, size, payload = http_parts(block)
                        kind = headers["WARC-Type"]
                        digest = digest_of(payload) if kind == "response" else headers["WARC-Payload-Digest"][5:]
                        rows.append({"page_id": name_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                                     "payload_bytes": len(payload) if kind == "response" else size,
                                     "payload_digest": digest, "record_type": kind,
                                     "refers_to": name_of(headers.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in rows[0]]))

    return one_task_each(archives, "archive").mapInArrow(
        read, "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string,"
              " refers_to string")


def archive_pages(pages: DataFrame, out_dir: str, least_bytes: int = 0) -> DataFrame:
    """Archive pages below ``out_dir``, repeated payloads as revisits, and describe the records read back.

    Repeated rows are archived each.  No pages give no archives and no records.
    """
    kind = pages.schema["page_id"].dataType
    records = write_stream_archives(pages, f"{out_dir}/streams")
    revisits = (repeated_payloads(records, least_bytes).groupBy("archive")
                .agg(F.collect_list(F.struct("position", "refers_to")).alias("revisits")))
    archives = materialize(records.select("archive").distinct().join(revisits, "archive", "left"), "warc-revisits")
    done = normalise_archives(archives, f"{out_dir}/streams", f"{out_dir}/records")
    read = read_archives(done, f"{out_dir}/records")
    return read.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages as web archives that tools can read record by record, without storing a payload twice."""
    return archive_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), fresh_output_dir(spark, "warc"))
