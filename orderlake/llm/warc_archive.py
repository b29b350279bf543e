"""WARC archives of web pages with a two-level capture index.

Pages are written as gzip members into WARC files, one record each. A page whose payload was
captured before becomes a revisit record that names the response with the payload.

The capture index sorts all records by their URL with the host reversed, so that a site's
pages lie together, and stores the sorted lines in compressed blocks. A sparse directory
holds the first key of every block. A lookup finds the index part by the parts' key ranges,
the block by binary search in the part's directory, and the line by binary search in the
block; only that block and then the record's own bytes are read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.materialize import scratch_folder, stored

URL = re.compile(r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", re.S)
CAPTURE = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: "com,example,www)/path?query"; scheme, port and fragment don't count."""
    url = url or ""
    match = URL.match(url)
    if not match:
        return ")" + url
    return ",".join(reversed(match[1].lower().split("."))) + ")" + (match[2] or "/")


@lru_cache(maxsize=8)
def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the path in it."""
    uri = re.sub(r"^file:/(?!/)", "file:///", folder)
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def _create(folder: str, name: str):
    system, path = _store(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None)


@lru_cache(maxsize=4)
def _open(folder: str, name: str):
    system, path = _store(folder)
    return system.open_input_file(f"{path}/{name}")


def _range(folder: str, name: str, offset: int, length: int) -> bytes:
    file = _open(folder, name)
    file.seek(offset)
    return zlib.decompress(file.read(length), wbits=31)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def _record_id(page_id) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record_bytes(page_id, url: str | None, payload: bytes, sha1_hex: str, refers_to, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "X-Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to),
            "X-Refers-To-Page-ID": refers_to,
        }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload of a record.

    The digest is bare lower-case hex. A revisit has its payload's size and digest, but no payload.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?m)^Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["X-Refers-To-Page-ID"]) if revisit else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to WARC files; where each record lies.

    Of equal payloads of at least ``revisit_from`` bytes the one with the largest page_id is
    the response, and the others revisit it; shorter payloads are all responses. A null html
    is an empty payload. Rows that repeat the largest page_id are responses too. Every task
    attempt writes files of its own name, and only those of finished attempts are listed.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("latest"), F.count("*").alias("rows")).where("rows > 1 AND latest IS NOT NULL")
    marked = pages.join(repeated.select("digest", "latest"), "digest", "left")
    marked = marked.withColumn("refers_to", F.expr("CASE WHEN latest <=> page_id THEN NULL ELSE latest END")).drop("latest")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, offset = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            lines = []
            file = file or _create(folder, name)
            for page_id, url, data, digest, refers_to in zip(
                *(batch[c].astype(object).where(batch[c].notna(), None) for c in ("page_id", "url", "payload", "digest", "refers_to"))
            ):
                page_id, refers_to = (None if x is None else int(x) for x in (page_id, refers_to))
                packed = _gzip(record_bytes(page_id, url, bytes(data), digest, refers_to, date))
                file.write(packed)
                lines.append((url_key(url), page_id, name, offset, len(packed)))
                offset += len(packed)
            frame = pd.DataFrame(lines, columns=["url_key", "page_id", "file", "offset", "length"])
            yield frame.astype({"page_id": "Int64"})
        if file:
            file.close()

    return stored(marked.mapInPandas(write, CAPTURE), "warc-captures")


@dataclass(frozen=True)
class CaptureIndex:
    """A sorted capture index in ``folder``; ``parts`` has (first key, last key, file name) in key order.

    There are as many parts as the index was sorted into; each has a directory of its own.
    """

    folder: str
    parts: tuple[tuple[str, str, str], ...]

    def find(self, key: str) -> Iterator[tuple]:
        """All captures (url_key, page_id, file, offset, length) of one URL key."""
        at = bisect_left(self.parts, key, key=lambda part: part[1])
        while at < len(self.parts) and self.parts[at][0] <= key:
            name = self.parts[at][2]
            firsts, places = _directory(self.folder, name)
            block = max(0, bisect_left(firsts, key) - 1)
            while block < len(firsts) and firsts[block] <= key:
                lines = _block(self.folder, name, *places[block])
                line = bisect_left(lines, key, key=lambda x: x[0])
                while line < len(lines) and lines[line][0] == key:
                    yield tuple(lines[line])
                    line += 1
                block += 1
            at += 1


@lru_cache(maxsize=4)
def _directory(folder: str, name: str) -> tuple[list[str], list[tuple[int, int]]]:
    """First key and place of each block, from the directory written behind the part's blocks."""
    file = _open(folder, name)
    size = file.size()
    file.seek(size - 8)
    length = int.from_bytes(file.read(8), "big")
    rows = json.loads(_range(folder, name, size - 8 - length, length))
    return [r[0] for r in rows], [(r[1], r[2]) for r in rows]


@lru_cache(maxsize=4)
def _block(folder: str, name: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in _range(folder, name, offset, length).splitlines()]


def build_index(captures: DataFrame, folder: str, block_lines: int = 3000) -> CaptureIndex:
    """Sort ``captures`` over the cluster and write the index: blocks, and a directory per part."""
    order = [F.col("url_key"), F.col("page_id").asc_nulls_last(), F.col("file"), F.col("offset")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, rows, offset, waiting, last = f"{uuid.uuid4().hex}.idx", None, [], 0, [], None

        def flush(lines: list[list]) -> int:
            packed = _gzip("\n".join(map(json.dumps, lines)).encode())
            file.write(packed)
            rows.append((lines[0][0], offset, len(packed)))
            return offset + len(packed)

        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for line in zip(*(batch[c] for c in ("url_key", "page_id", "file", "offset", "length"))):
                key, page_id, *place = line
                waiting.append([key, None if page_id is None else int(page_id), *place])
                if len(waiting) == block_lines:
                    file = file or _create(folder, name)
                    offset, last, waiting = flush(waiting), key, []
        if waiting:
            file = file or _create(folder, name)
            offset, last = flush(waiting), waiting[-1][0]
        if file:
            directory = _gzip(json.dumps(rows).encode())
            file.write(directory + len(directory).to_bytes(8, "big"))
            file.close()
            yield pd.DataFrame([(rows[0][0], last, name)], columns=["first", "last", "file"])

    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = ordered.mapInPandas(write, "first string, last string, file string").collect()  # a row per part
    return CaptureIndex(folder, tuple(sorted(map(tuple, parts))))


def look_up(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """The captures of every distinct URL in ``urls`` (url); URLs that were never captured have none."""

    @F.pandas_udf("string")
    def keyed(column: pd.Series) -> pd.Series:
        return column.map(url_key, na_action=None)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["url_key", "page_id", "file", "offset", "length"]
        for batch in batches:
            found = []
            for key in batch["url_key"]:
                for capture in index.find(key):
                    found.append(capture)
                    if len(found) == 10_000:
                        yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64"})
                        found = []
            yield pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "offset": "int64", "length": "int64"})

    keys = urls.select(keyed(F.col("url")).alias("url_key")).distinct()
    return keys.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInPandas(find, CAPTURE)


def read_records(captures: DataFrame, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records at ``captures``, read by byte range in the order they lie in each file."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records, size = [], 0
            for name, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
                records.append(parse_record(_range(folder, name, int(offset), int(length))))
                size += len(records[-1]["payload"] or b"")
                if size > batch_bytes:
                    yield _frame(records)
                    records, size = [], 0
            if records:
                yield _frame(records)

    ordered = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORD)


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(records).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under the shared checkpoint folder and read all records back.

    Every URL is looked up in the capture index. One record per page; see ``parse_record``.
    """
    folder = scratch_folder(pages.sparkSession, "warc")
    captures = write_archive(pages, f"{folder}/records")
    index = build_index(captures, f"{folder}/index")
    found = stored(look_up(pages.select("url"), index), "warc-lookups")
    return read_records(found, f"{folder}/records")
