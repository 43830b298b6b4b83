"""Web archives in Zstandard-compressed WARC files, written and read by Spark.

An archive starts with a skippable frame that holds a compression dictionary;
each record after it is a frame of its own.  Spark's text writer lays the
frames one after another and puts a separator behind each: here an empty
skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")  # an empty skippable frame
LEAST_SHARED = 1000
ARCHIVE_BYTES = 1 << 27  # an archive is read back as one value
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 4096, 16384
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``payload`` (null as empty), ``digest`` (SHA-1) and ``first_id``.

    Of rows with equal payloads of at least 1000 bytes, ``first_id`` is the
    largest id, and null in that row itself.  Elsewhere it is null.  A row
    without an id may refer to another; none refers to it.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.withColumn("payload", F.coalesce(F.col(payload_col), F.lit("")).cast("binary")).withColumn("digest", F.sha1("payload"))
    shared = (
        pages.where(F.octet_length("payload") >= LEAST_SHARED).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max(id_col).alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n").checkpoint()
    )
    return (
        pages.join(shared, (F.col("digest") == F.col("_digest")) & ~F.col(id_col).eqNullSafe(F.col("first_id")), "left").drop("_digest")
    )


def _record(name: str | None, uri: str | None, payload: bytes, digest: str, first: str | None, now: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    fields = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<urn:page:{name or ''}>", "WARC-Date": now,
        "WARC-Target-URI": " ".join((uri or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if first:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the start of an archive's first records; their raw text where they are too few to train on."""
    samples = [r[:SAMPLE_BYTES] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str, most_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per page into archives below the new folder ``path``.

    Each partition starts a new archive once one has ``most_bytes``.  Pages
    that repeat another's payload become revisit records that refer to it.  A
    page without an id gets a record whose id is empty, read back as null, and
    repeated rows get a record each.
    """
    rows = with_revisits(pages, id_col, payload_col).select(
        F.col(id_col).cast("string"), F.col(uri_col).cast("string"), "payload", "digest", F.col("first_id").cast("string"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(v.as_py() for v in row), now) for b in batches for row in zip(*b.columns))
        archive = 0
        while first := list(islice(records, SAMPLE_RECORDS)):
            trained = _dictionary(first)
            content, records = trained.as_bytes(), chain(first, records)
            pack = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True).compress
            frame, at, size = struct.pack("<II", DICTIONARY_FRAME, len(content)) + content, 0, 0
            while frame:
                yield pa.RecordBatch.from_arrays([pa.array([frame]), pa.array([archive], pa.int32()), pa.array([at])], ["frame", "archive", "at"])
                at, size = at + 1, size + len(frame)
                record = next(records, None) if size < most_bytes or at == 1 else None
                frame = pack(record) if record else None
            archive += 1

    (rows.mapInArrow(frames, "frame binary, archive int, at long").sortWithinPartitions("archive", "at")
     .select(F.col("frame").cast("string"), "archive").write.partitionBy("archive").option("lineSep", SEPARATOR).text(path))


def _frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """The magic number and bytes of each frame; a frame's end follows from its block headers."""
    at = 0
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE_FRAMES:
            end = at + 8 + size
        else:
            info = zstandard.get_frame_parameters(archive[at:at + 18])
            end, last = at + zstandard.frame_header_size(archive[at:at + 18]), False
            while not last:
                block = int.from_bytes(archive[end:end + 3], "little")
                last = bool(block & 1)
                end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
                if end > len(archive):
                    break
            end += 4 * info.has_checksum
        if end > len(archive):
            raise ValueError("the archive ends inside a frame")
        yield magic, archive[at:end]
        at = end


def _loaded(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary in the leading frame, which may be compressed itself."""
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD``; ``problem`` says what is wrong with the headers, lengths or digest, null if nothing."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    told, digest = _fields(http).get("content-length", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(told) if told.isdecimal() else None
    problem = None
    if not head.startswith(b"WARC/1."):
        problem = "no WARC version"
    elif missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]:
        problem = f"no {missing[0]}"
    elif fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        problem = "the block's length is not its content-length"
    elif kind == "revisit" and not fields.get("warc-refers-to"):
        problem = "no warc-refers-to"
    elif kind == "response" and size != len(payload):
        problem = "the payload's length is not the HTTP content-length"
    elif kind == "response" and digest != hashlib.sha1(payload).hexdigest():
        problem = "the payload does not match its digest"
    name = lambda key: fields.get(key, "").removeprefix("<urn:page:").removesuffix(">") or None
    return (name("warc-record-id"), kind, fields.get("warc-target-uri"), name("warc-refers-to"), digest or None, size,
            payload if kind == "response" else None, problem)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``, with the columns of ``RECORD``.

    A revisit has no payload; its digest and length are those of the payload
    that it refers to.  A damaged record has a ``problem``; a damaged frame or
    dictionary makes the read fail.  Without ``payloads`` that column is null,
    though each payload is still checked.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for content in (c for b in batches for c in b.column(0)):
            unpack, rows, held = None, [], 0
            for magic, frame in _frames(memoryview(content.as_buffer())):
                if unpack is None:
                    if magic == DICTIONARY_FRAME:
                        unpack = zstandard.ZstdDecompressor(dict_data=_loaded(bytes(frame[8:])))
                        continue
                    unpack = zstandard.ZstdDecompressor()
                if magic in SKIPPABLE_FRAMES:
                    continue
                row = parse_record(unpack.decompressobj().decompress(frame))
                rows.append(row if payloads else (*row[:6], None, row[7]))
                held += len(row[6] or b"") if payloads else 0
                if len(rows) == 1000 or held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return files.mapInArrow(records, RECORD)
