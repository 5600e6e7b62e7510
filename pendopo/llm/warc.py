"""WARC archives stored as seekable Zstandard bundles, with an index from record to frame and offset.

Records are grouped into frames, which compresses far better than one frame per record and still
lets a reader fetch a record by decompressing a fraction of a megabyte. Tasks write bundles directly
under unique file names. Only bundles referenced by the index belong to the archive, and Spark
commits the index, so orphan files from failed or duplicate task attempts are never read.
"""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    when,
)

from pendopo.llm.seekable import FrameReader, FrameWriter
from pendopo.llm.steps import get_shuffle_partitions
from pendopo.operators.joins import lookup_join
from pendopo.sources.filesystem import Location
from pendopo.sources.scratch import materialize

# Values required by WARC 1.1, and the HTTP header that precedes each payload.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_NO_URL = "urn:page:unknown"

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to string,"
    " payload binary"
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


@dataclass(frozen=True)
class Archive:
    """A folder containing `bundles` and an `index`, on storage accessible to Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        revisit_bytes: int = 1000,
        frame_bytes: int = 512 << 10,
        bundle_bytes: int = 256 << 20,
        level: int = 3,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of `pages` (`page_id`, `url`, `html`).

        Identical payloads of at least `revisit_bytes` are deduplicated: the row with the largest
        `page_id` is stored as a response, and the others as revisits of it. Rows tied on that ID
        are all responses. Rows with the same ID and payload are all written and share a record ID.
        Null IDs rank last, null HTML is stored as empty, and whitespace and control characters in
        URLs are percent-encoded. Frames grow to fit oversized records. Other columns are ignored,
        and empty input produces an empty archive. Fails if the archive already exists.
        """
        payload = coalesce(col("html").cast("string").cast("binary"), lit(b""))
        hashed_pages = pages.select(
            col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            octet_length(payload).alias("size"),
            sha1(payload).alias("digest"),
        )
        duplicate_digests = materialize(
            hashed_pages.filter(col("size") >= revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("stored_as"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        canonical_id = col("stored_as")
        is_revisit = canonical_id.isNotNull() & ~canonical_id.eqNullSafe(col("page_id"))
        records = lookup_join(hashed_pages, duplicate_digests, ["digest"]).withColumns(
            {
                "record_id": _record_id("page_id"),
                "refers_to": when(is_revisit, _record_id("stored_as")),
                "payload": when(is_revisit, b"").otherwise(col("payload")),
            }
        )
        write_partition = partial(
            _write_bundles,
            folder=self._bundles().uri(),
            date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
            level=level,
        )
        self._bundles().make_folder()
        records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Return each record's `bundle`, `frame`, and uncompressed in-frame `offset` and `length`."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Return the records for the given index entries (default: all), reading only their frames.

        A revisit has an empty `payload`, and the response's record ID in `refers_to`.
        """
        locations = (entries or self.index()).select(
            "bundle", "frame", "offset", "length"
        )
        return (
            locations.repartitionByRange(
                get_shuffle_partitions(locations), "bundle", "frame"
            )
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(
                partial(_read_bundles, folder=self._bundles().uri()), _RECORDS_SCHEMA
            )
        )

    def pages(self) -> DataFrame:
        """Return the archived pages, restoring each revisit's HTML from its response."""
        records = self.records().withColumn("html", col("payload").cast("string"))
        restored = with_response(records.drop("payload"), "html")
        return restored.select("page_id", "url", "response.html")

    def _bundles(self) -> Location:
        return Location(self.spark, f"{self.folder}/bundles")


def with_response(records: DataFrame, *columns: str) -> DataFrame:
    """Add a `response` struct with `columns` from the record that stores each row's payload."""
    records = materialize(records).withColumn("response", struct(*columns))
    responses = records.filter(col("refers_to").isNull())
    revisits = records.filter(col("refers_to").isNotNull()).drop("response")
    referenced_responses = (
        responses.select(col("record_id").alias("refers_to"), "response")
        .join(revisits.select("refers_to").distinct(), "refers_to", "semi")
        .dropDuplicates(["refers_to"])
    )
    return responses.unionByName(
        lookup_join(revisits, referenced_responses, ["refers_to"])
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    hex_digest = md5(concat_ws(":", "digest", page_id_col))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(row: dict, date: str) -> bytes:
    url = _NO_URL if row["url"] is None else row["url"]
    block = _HTTP_HEAD % row["size"] + _BLANK_LINE + row["payload"]
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "Page-ID": row["page_id"],
        "Content-Type": _BLOCK_TYPE,
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join([_VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or len(body) != int(fields["Content-Length"]) + len(
        _BLANK_LINE
    ):
        raise ValueError("the index doesn't point to a whole record")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2],
    }


def _build_frames(
    rows: Iterable[dict], date: str, size: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield uncompressed frames of about `size` bytes, each with its records' index entries."""
    content, entries = bytearray(), []
    for row in rows:
        record = _format_record(row, date)
        entries.append(row | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= size:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    frames = _build_frames(_rows(batches), date, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
            writer = FrameWriter(stream, level)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": writer.add(content)}
                yield _to_record_batch(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.read(frame)
                spans = map(itemgetter("offset", "length"), entries)
                records = [
                    _parse_record(content[start : start + size])
                    for start, size in spans
                ]
                yield _to_record_batch(records, _RECORDS_SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _to_record_batch(rows: list[dict], schema_ddl: str) -> pa.RecordBatch:
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, schema_ddl.split(","))
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))
