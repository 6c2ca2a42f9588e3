"""WARC archives: writing, normalising and reading back.

Crawlers often compress an archive as one long gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip member of its own and
keeps a sidecar index of their offsets, so that any record can then be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.files import open_folder
from tabulon.session import run_dir

#: Payloads shorter than this are always stored, as a reference would save nothing.
SHORTEST_SHARED = 1000
_CHUNK = 1 << 20
_END = b"\r\n\r\n"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Rows of ``page_id, url, html`` with ``digest`` (hex SHA-1 of the UTF-8 payload) and
    ``refers_to``: of equal payloads of ``SHORTEST_SHARED`` or more bytes, the largest ``page_id``
    stores the payload and the others refer to it. Null html is an empty payload."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    holders = keyed.filter(f"size >= {SHORTEST_SHARED}").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    marked = keyed.join(holders.filter("n > 1").drop("n"), "digest", "left")
    return marked.withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder"))).drop("holder")


def _record(page_id: object, url: str | None, html: str | None, digest: str, refers_to: object) -> bytes:
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{int(refers_to)}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + _END


def _write_streams(folder: str):
    """Writes each partition as one gzip stream. Every attempt of a task has its own file, and only
    the files named by the attempts that Spark accepts are read later."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records, packer = 0, zlib.compressobj(6, wbits=31)
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in frames:
                for row in frame[["page_id", "url", "html", "digest", "refers_to"]].itertuples(index=False):
                    out.write(packer.compress(_record(*row)))
                    records += 1
            out.write(packer.flush())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    return write


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    unpacker = zlib.decompressobj(31)
    data = source.read(_CHUNK)
    while data:
        yield unpacker.decompress(data)
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            unpacker = zlib.decompressobj(31)
        data = data or source.read(_CHUNK)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive's inflated content, each with its closing blank lines. A record cut
    off by the end of the archive is an error."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while len(held) >= need:
            end = held.find(_END)
            if end < 0:
                need = len(held) + 1
                break
            need = end + 2 * len(_END) + int(_fields(bytes(held[:end]))["content-length"])
            if len(held) >= need:
                yield bytes(held[:need])
                del held[:need]
                need = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _normalise(folder: str):
    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                source, inside = open_folder(path)
                target, root = open_folder(folder)
                target.create_dir(root, recursive=True)
                name, offset, index = uuid.uuid4().hex, 0, []
                with (
                    source.open_input_stream(inside, compression=None) as stream,
                    target.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out,
                ):
                    for record in split_records(_inflated(stream)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        index.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                with target.open_output_stream(f"{root}/{name}.index", compression=None) as out:
                    out.write("".join(index).encode())
                yield pd.DataFrame({"path": [f"{folder}/{name}.warc.gz"], "index": [f"{folder}/{name}.index"], "records": [len(index)]})

    return rewrite


def _read_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, index in zip(frame["path"], frame["index"], strict=True):
            system, inside = open_folder(path)
            with system.open_input_stream(open_folder(index)[1], compression=None) as listed:
                places = [tuple(map(int, line.split())) for line in listed.read().splitlines()]
            rows = []
            with system.open_input_file(inside) as archive:
                for offset, size in places:
                    rows.append(_parsed(gzip.decompress(archive.read_at(size, offset))))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows)
                        rows = []
            if rows:
                yield pd.DataFrame(rows)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(_END)
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(_END)
    number = lambda name: fields[name].removeprefix("<urn:page:").rstrip(">") or None if name in fields else None
    revisit = fields["warc-type"] == "revisit"
    stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": number("warc-record-id"),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
    }


def _one_task_each(rows: DataFrame, path: str) -> DataFrame:
    """The written list of archives, dealt out evenly to as many tasks."""
    rows.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return stored.coalesce(1).repartition(max(stored.count(), 1))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page, one gzip stream per partition; returns ``path, records``."""
    written = mark_revisits(pages).mapInPandas(_write_streams(f"{folder}/streams"), "path string, records long")
    return _one_task_each(written, f"{folder}/stream-list")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``path``) with a member per record and an offset index beside each; returns
    ``path, index, records``. Archives that have members already come out the same."""
    written = archives.mapInPandas(_normalise(f"{folder}/members"), "path string, index string, records long")
    return _one_task_each(written, f"{folder}/member-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. Digest and length are those of the full payload, for revisits as stated there."""
    kind = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    found = archives.mapInPandas(_read_members, kind)
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise them and read every record back. Each row of ``page_id,
    url, html`` gives one record, repeated rows included; null html is an empty payload."""
    folder = run_dir(pages.sparkSession, "archives")
    return read_archives(normalise_archives(write_archives(pages, folder), folder))
