"""Read and write WARC web archives, with support for segmented records.

The segments of a record can appear in any file and in any order. Python tasks only parse files into records and
decode the HTTP framing. Spark groups segments by origin ID, then sorts and validates them; unsegmented records are
never shuffled.
"""

import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    isnotnull,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from hirelens.llm.corpus import deduplicate_by_key
from hirelens.llm.kernels import warc_format
from hirelens.llm.tasks import SLICE_BYTES, map_batches, new_file, open_file
from hirelens.scale.hot_groups import salted_lookup_join
from hirelens.sources.files import FileSystemClient
from hirelens.sources.scratch import materialize, tidy

COMPLETE = "complete"

# Maps each record column to its source WARC header.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "content_type",
    "refers_to",
    "declared_digest",
)
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _HEADER_COLUMNS), ("block", pa.binary())]
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveLayout:
    """Writer settings: maximum segment and HTTP chunk sizes, minimum payload size for a revisit, and capture date."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 0
    captured_at: str = "1970-01-01T00:00:00Z"


def _record_id(page_id: int, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{segment}').urn}>"


def _serialize_page(page: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    page_id = page["page_id"]
    origin_id = _record_id(page["page_id"])
    target_uri = quote(
        page["url"] or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"
    )
    common_headers = {"WARC-Date": layout.captured_at, "WARC-Target-URI": target_uri}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Page-ID": page_id,
    }
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["WARC-Payload-Digest"] = warc_format.payload_digest(page["payload"])
    if page["original_id"] is not None:
        headers |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield warc_format.serialize_record(
            headers | {"WARC-Refers-To": _record_id(page["original_id"])}, _HTTP_HEAD
        )
        return
    block = _HTTP_HEAD + warc_format.encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment, offset in enumerate(offsets, start=1):
        if segment > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, segment),
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = origin_id
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment == len(offsets) else None
            )
        headers["WARC-Segment-Number"] = segment if len(offsets) > 1 else None
        yield warc_format.serialize_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


@tidy
def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as WARC files in a new `folder`. Return each `file` and its `n_records`.

    Among pages with identical HTML, the one with the highest ID is written as the response and the rest as revisit
    records. Null HTML becomes an empty payload, and a missing URL defaults to `urn:page:<id>`. Rows with a null ID
    are dropped, duplicate IDs keep the row with the maximum `html` value, and other columns are ignored. Each task
    streams one file, with one gzip member per record, and publishes it only once fully written. A `_SUCCESS` file
    marks the folder as complete and is written even for empty input.
    """
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = deduplicate_by_key(pages, "page_id", "payload")
    large_pages = pages.filter(length("payload") >= layout.min_revisit_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original_id"), count("*").alias("n_pages")
    )
    revisits = salted_lookup_join(
        digests, originals.filter("n_pages > 1"), ["digest"], "page_id"
    )
    revisits = materialize(
        revisits.filter("page_id != original_id").select("page_id", "original_id")
    )
    fs = FileSystemClient(pages.sparkSession)
    fs.make_folder(folder)
    folder = fs.qualified(folder)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for page in batch.to_pylist()
            for record in _serialize_page(page, layout)
        )
        if (first_record := next(records, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        n_records = 0
        with new_file(f"{folder}/{file_name}") as stream:
            for record in itertools.chain([first_record], records):
                stream.write(zlib.compress(record, level=3, wbits=16 + zlib.MAX_WBITS))
                n_records += 1
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    annotated_pages = pages.join(revisits, "page_id", "left")
    manifest = materialize(
        map_batches(annotated_pages, write_archive, "file string, n_records long")
    )
    fs.touch(f"{folder}/_SUCCESS")
    return manifest


def _read_file_records(path: str) -> Iterator[dict]:
    with io.BufferedReader(
        pa.input_stream(open_file(path), "gzip" if path.endswith(".gz") else None),
        1 << 20,
    ) as data:
        try:
            for headers, block in warc_format.parse_records(data):
                yield {
                    column: headers.get(header)
                    for column, header in _HEADER_COLUMNS.items()
                } | {"block": block}
        except (warc_format.FramingError, OSError) as error:
            raise warc_format.FramingError(f"{path}: {error}") from error


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for path in itertools.chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        for record in _read_file_records(path):
            records.append(record)
            n_bytes += len(record["block"]) + 1024
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `.warc` and `.warc.gz` files into one row per record or segment.

    A corrupt file raises an error that includes its path.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    records = map_batches(
        paths,
        _read_files,
        ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA),
    )
    numeric_columns = ("page_id", "segment_number", "total_length")
    return records.withColumns(
        {name: col(name).try_cast("long") for name in numeric_columns}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Return one row per logical record, with its ordered `blocks` and a validation `status`.

    Identical segments are deduplicated. The status is `complete`, or the first failed check in this order:
    `conflicting_segments` (different segments share a number), `missing_segments` (a gap, or no first or last segment),
    `wrong_length` (the block lengths do not sum to the declared total).
    """
    is_segment = isnotnull("segment_number") | col("record_type").eqNullSafe(
        "continuation"
    )
    unsegmented = records.filter(~is_segment).select(
        *_METADATA_COLUMNS, array("block").alias("blocks")
    )
    grouped = (
        records.filter(is_segment)
        .groupBy(coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.max(
                when(col("segment_number") == 1, struct(*_METADATA_COLUMNS[1:]))
            ).alias("first"),
            sort_array(
                collect_set(struct("segment_number", "total_length", "block"))
            ).alias("segments"),
        )
    )
    numbers = col("segments.segment_number")
    n_segments = size("segments")
    declared_len = element_at("segments", -1)["total_length"]
    actual_len = aggregate(
        "segments.block", lit(0).cast("long"), lambda acc, block: acc + length(block)
    )
    status = (
        when(size(array_distinct(numbers)) < n_segments, "conflicting_segments")
        .when(
            (numbers != sequence(lit(1).cast("long"), n_segments))
            | declared_len.isNull(),
            "missing_segments",
        )
        .when(actual_len != declared_len, "wrong_length")
        .otherwise(COMPLETE)
    )
    assembled = grouped.select(
        "record_id",
        "first.*",
        col("segments.block").alias("blocks"),
        status.alias("status"),
    )
    return unsegmented.withColumn("status", lit(COMPLETE)).unionByName(assembled)


def _decode_record(record: dict) -> tuple[str, bytes | None, str | None]:
    if record["status"] != COMPLETE or record["record_type"] == "revisit":
        return record["status"], None, None
    payload = b"".join(record["blocks"])
    if (record["content_type"] or "").startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except warc_format.FramingError:
            return "bad_framing", None, None
    digest = warc_format.payload_digest(payload)
    declared = record["declared_digest"] or ""
    is_mismatch = (
        declared.startswith("sha1:")
        and len(declared) == len(digest)
        and declared.lower() != digest.lower()
    )
    return "wrong_digest" if is_mismatch else COMPLETE, payload, digest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per logical record, with its metadata, `n_segments`, `status`, `payload` and `payload_digest`.

    The status comes from `reassemble_segments`, or is `bad_framing` for malformed HTTP or chunked encoding, or
    `wrong_digest` for a digest mismatch. The payload is null for revisits and for records that cannot be reassembled
    or decoded. Invalid records are reported through their status and never dropped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = batch.select(
                ["status", "record_type", "content_type", "declared_digest", "blocks"]
            )
            statuses, payloads, digests = zip(*map(_decode_record, inputs.to_pylist()))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _METADATA_COLUMNS},
                    "n_segments": batch["blocks"].value_lengths(),
                    "status": pa.array(statuses, pa.string()),
                    "payload": pa.array(payloads, pa.binary()),
                    "payload_digest": pa.array(digests, pa.string()),
                }
            )

    records = reassemble_segments(read_records(spark, folder))
    metadata_schema = ", ".join(
        map(" ".join, records.select(*_METADATA_COLUMNS).dtypes)
    )
    decoded_schema = (
        "n_segments int, status string, payload binary, payload_digest string"
    )
    return map_batches(records, decode_batches, f"{metadata_schema}, {decoded_schema}")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, adding that page's ID as `original_page_id`.

    These columns are null if the response is not in `records`. The join is salted to handle skew from responses
    with many revisits.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    row = struct(col("page_id").alias("original_page_id"), *columns)
    responses = (
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(row).alias("row"))
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = salted_lookup_join(
        revisits,
        responses.select("refers_to", "row.*"),
        ["refers_to"],
        "record_id",
        "left",
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
