"""Write web pages as dictionary-compressed WARC archives, and read them back.

An archive is a ``.warc.zst`` file: a skippable frame with a Zstandard
dictionary, then one compressed frame per record.  Pages resemble each other,
so the dictionary pays off on small records, and any record can still be read
alone.  Each task builds the dictionary of an archive from the first records
that it puts there, so no page leaves its task.

Equal payloads are stored once: one page is a `response`, the others are
`revisit` records that name it.  Tasks write archives under names of their own,
and the list of archives takes in only those of tasks that finished.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revcycle.llm.shared import small, stored

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
DICTIONARY_BYTES = 1 << 16
# Records whose bytes add up to this much are held back to build an archive's dictionary from.
SAMPLE_BYTES = 1 << 22
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file that Spark names by `uri`."""
    scheme, _, path = uri.partition(":")
    if not path or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path or scheme).lstrip("/")
    return fs.FileSystem.from_uri("s3:" + path if scheme in ("s3a", "s3n") else uri)


def record_id(page_id: int | None, digest: str) -> str:
    """The identifier of the record that holds a payload."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit, without its payload, if `refers_to` names another page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    is_revisit = refers_to is not None and refers_to != page_id
    block = http if is_revisit else http + payload
    is_revisited = refers_to is not None and refers_to == page_id
    fields = [("WARC-Type", "revisit" if is_revisit else "response"),
              ("WARC-Record-ID", record_id(page_id, digest) if is_revisited else f"<urn:uuid:{uuid.uuid4()}>"),
              ("WARC-Date", date), ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Page-ID", "" if page_id is None else page_id)]
    if is_revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)), ("Refers-To-Page-ID", refers_to)]
    fields.append(("Content-Length", len(block)))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(r[:DICTIONARY_BYTES] for r in records)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_archive(folder: str, records: Iterator[bytes], archive_bytes: int) -> tuple[str, int, int]:
    """Write records until the archive is full or none are left: its path, records and bytes."""
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= min(SAMPLE_BYTES, archive_bytes):
            break
    if not sample:
        return "", 0, 0
    dictionary = build_dictionary(sample)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    store, path = open_store(f"{folder}/{uuid.uuid4().hex}.warc.zst")
    store.create_dir(path.rpartition("/")[0])
    written = count = 0
    with store.open_output_stream(path) as out:
        raw = dictionary.as_bytes()
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw)
        while sample:
            for record in sample:
                frame = compressor.compress(record)
                written += out.write(frame) or len(frame)
            count += len(sample)
            sample = [record] if written < archive_bytes and (record := next(records, None)) is not None else []
    return f"{folder}/{path.rpartition('/')[2]}", count, written


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
                   date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of `pages` to archives in `folder`; one row per archive: `path`, `records`, `bytes`.

    Of the pages whose payloads are equal and have `min_revisit_bytes` or more,
    the one with the largest id is a response and the others revisit it.  Rows
    that share the largest id, and all rows where no page has an id, are
    responses.  A null payload is an empty one, a null address ``about:blank``.
    Other columns of `pages` are not archived.  An empty table makes no archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    repeated = (rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # Pages stay where they are while the list of repeated payloads is short enough to go to every task.
    rows = rows.join(small(stored(repeated, "repeated-payloads")), "digest", "left")
    day = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = [batch.column(name) for name in ("id", "url", "payload", "digest", "refers_to")]
                for row in zip(*columns):
                    page_id, url, payload, digest, refers_to = (value.as_py() for value in row)
                    yield make_record(page_id, url, payload.encode(), base64.b32encode(digest).decode(), refers_to, day)

        left = records()
        while (archive := _write_archive(folder, left, archive_bytes))[1]:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in archive], names=["path", "records", "bytes"])

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


def _lines(source: io.BufferedReader) -> dict[str, str]:
    """The fields of a head, up to its empty line."""
    fields = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip()] = value.strip()
    return fields


def iterate_records(source, with_payload: bool = False) -> Iterator[dict]:
    """The records of an open archive, one after the other; payloads are digested piece by piece."""
    head = source.read(8)
    if int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(source.read(int.from_bytes(head[4:], "little")))
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_size=PIECE, read_across_frames=True)
    reader = io.BufferedReader(reader, PIECE)
    while reader.readline():  # the version
        fields = _lines(reader)
        reader.readline()  # the HTTP status
        http = _lines(reader)
        size, digest, pieces = int(http["Content-Length"]), hashlib.sha1(), []
        if fields["WARC-Type"] == "response":
            left = size
            while left:
                piece = reader.read(min(left, PIECE))
                if not piece:
                    raise ValueError("the archive ends inside a record")
                digest.update(piece)
                left -= len(piece)
                if with_payload:
                    pieces.append(piece)
            if f"sha1:{base64.b32encode(digest.digest()).decode()}" != fields["WARC-Payload-Digest"]:
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not have its digest")
        reader.read(4)
        yield {"page_id": int(fields["Page-ID"]) if fields["Page-ID"] else None, "url": fields["WARC-Target-URI"],
               "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "record_type": fields["WARC-Type"],
               "refers_to": int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None,
               "payload": b"".join(pieces) if with_payload and fields["WARC-Type"] == "response" else None}


RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload binary")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all archives in `archives` (column `path`), each archive read by one task.

    Payloads are checked against their digests; `payload` is null unless asked
    for, and for revisits, whose `refers_to` names the page that has it.
    """
    schema = StructType.fromDDL(RECORD)
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = open_store(path)
                rows, held = [], 0
                with store.open_input_stream(inner, buffer_size=PIECE) as source:
                    for record in iterate_records(source, with_payload):
                        rows.append(record)
                        held += 200 + len(record["payload"] or b"")
                        if held >= PIECE:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(read, schema)
