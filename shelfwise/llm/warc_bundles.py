"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table in a skippable
frame at the end of each bundle lists the frame sizes, so ordinary Zstandard tools still
read the whole file, and a reader that knows a record's frame and offset reads only that
frame. Equal payloads are stored once; later pages refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.storage import stored
from shelfwise.session import run_dir

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 26
MIN_SHARED_BYTES = 100
LEVEL = 3

#: Marks of the seekable format: a skippable frame, and the end of its table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, frame_start long, frame_size int, offset int, length int"


def payload_roles(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-256) and ``refers_to`` to pages.

    Of pages with equal payloads of at least 100 bytes, all but those with the smallest
    ``page_id`` refer to it. A null payload counts as empty.
    """
    html = F.coalesce("html", F.lit(""))
    slim = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    first = (slim.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .where("last > refers_to").drop("last"))
    revisits = slim.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.withColumn("digest", F.sha2(html, 256)).join(revisits, ["page_id", "digest"], "left")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


class BundleWriter:
    """Writes bundles of one task and remembers where each record went."""

    def __init__(self, folder: str):
        self.folder, self.index = folder, []
        self._compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self._open()

    def _open(self) -> None:
        self.path = f"{self.folder}/{uuid.uuid4().hex}.warc.zst"
        self._file, self._frames, self._written = None, [], 0
        self._waiting, self._size = [], 0

    def add(self, page_id: int | None, data: bytes) -> None:
        self._waiting.append((page_id, self._size, data))
        self._size += len(data)
        if self._size >= FRAME_BYTES:
            self._end_frame()
        if self._written >= BUNDLE_BYTES:
            self.close()

    def _end_frame(self) -> None:
        if not self._waiting:
            return
        if self._file is None:
            files, path = fs.FileSystem.from_uri(self.path)
            self._file = files.open_output_stream(path, compression=None)
        frame = self._compress(b"".join(data for _, _, data in self._waiting))
        self._file.write(frame)
        self.index += [(page_id, self.path, len(self._frames), self._written, len(frame), at, len(data))
                       for page_id, at, data in self._waiting]
        self._frames.append((len(frame), self._size))
        self._written += len(frame)
        self._waiting, self._size = [], 0

    def close(self) -> None:
        """End the bundle with its seek table; the next record begins another."""
        self._end_frame()
        if self._file is not None:
            table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
            table += struct.pack("<IBI", len(self._frames), 0, SEEKABLE)
            self._file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self._file.close()
        self._open()


def write_bundles(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page below ``folder`` and return the stored index of records.

    ``folder`` is a URI that every executor can write to. A task that runs twice writes
    new files; only those of the attempt that counted are in the index. ``pages`` needs
    ``page_id``, ``url`` and ``html``; all may be null.
    """
    where = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(where)
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                writer.add(page_id, record(page_id, url, (html or "").encode(), digest, refers_to, date))
        writer.close()
        columns = list(zip(*writer.index)) or [[]] * 7
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["page_id", "bundle", "frame", "frame_start", "frame_size", "offset", "length"])

    folder_path = pages.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(where)
    folder_path.getFileSystem(pages.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder_path)
    roles = payload_roles(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
    return stored(roles.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(written, INDEX), "warc_index")


def seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Start, compressed size and plain size of every frame, from the end of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
    starts = [0]
    for packed, _ in sizes:
        starts.append(starts[-1] + packed)
    return [(start, packed, plain) for start, (packed, plain) in zip(starts, sizes)]


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


READ = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "payload binary")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` names, each frame once, and check their digests.

    Pass a filtered index to fetch single records: only their frames are read. Revisits
    carry the digest and length of the payload they refer to, and no payload.
    """
    number = lambda name: int(name[10:-1]) if name[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        opened, file = None, None
        for batch in batches:
            for bundle, frame, places in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != opened:
                    files, path = fs.FileSystem.from_uri(bundle)
                    opened, file = bundle, files.open_input_file(path)
                    table = seek_table(file)
                start, packed, plain = table[frame]
                file.seek(start)
                data = unpack(file.read(packed), max_output_size=plain)
                rows = []
                for place in places:
                    warc, http, payload = parse_record(data[place["offset"]:place["offset"] + place["length"]])
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    first = warc.get("WARC-Refers-To")
                    if first is None and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {bundle}")
                    rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest,
                                 warc["WARC-Type"], first and number(first), payload if payloads and first is None else None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[f.name for f in schema])

    schema = T._parse_datatype_string(READ)
    frames = (index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
              .select("bundle", "frame", "places"))
    return frames.mapInArrow(read, schema)


def archive_folder(pages: DataFrame) -> str:
    return run_dir(pages.sparkSession, "warc")
