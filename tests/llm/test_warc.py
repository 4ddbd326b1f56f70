import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from hirelens.llm import queries
from hirelens.llm.kernels.warc_format import (
    FramingError,
    decode_chunked,
    serialize_record,
)
from hirelens.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    read_sample_texts,
)

# All records in this file, including the corrupt ones, are synthetic test data.
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=x\r\nhello\r\nA\r\n\r\nWARC/1.1\r\n0\r\nEnd: 1\r\n\r\n"
)
MESSAGE_PARTS = (CHUNKED_RESPONSE[:20], CHUNKED_RESPONSE[20:50], CHUNKED_RESPONSE[50:])


def to_pages_df(documents_df):
    url = when(col("doc_id") % 2 == 0, "http://example.com/é x\r\nWARC-Type: revisit")
    return documents_df.withColumn("url", url).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def segment(
    origin_id: str, segment_number: int, block: bytes, total: int | None = None
) -> bytes:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}-{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total,
    }
    return serialize_record(
        (response_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def build_segments(
    origin_id: str, parts: tuple = MESSAGE_PARTS, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    return [
        segment(origin_id, n, part, total if n == len(parts) else None)
        for n, part in enumerate(parts, start=1)
    ]


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nhel",
        b"3\r\nhello\r\n0\r\n\r\n",
        b"x\r\n",
        b"1\r\na\r\n",
        b"f" * 30 + b"\r\n",
    ],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FramingError):
        decode_chunked(body)


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    records = [
        *build_segments("sound"),
        *build_segments("many", tuple(bytes([byte]) for byte in CHUNKED_RESPONSE)),
        *build_segments("twice") * 2,
        *build_segments("gap")[::2],
        *build_segments("headless")[1:],
        *build_segments("endless")[:2],
        *build_segments("short", total=len(CHUNKED_RESPONSE) + 1),
        *build_segments("rivals"),
        segment("rivals", 2, b"other"),
        *build_segments("torn", (CHUNKED_RESPONSE[:20], CHUNKED_RESPONSE[20:58]), 58),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(b"".join(records[0::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert collect_by_id(
        read_archives(spark, str(tmp_path)), "status", "payload", key="record_id"
    ) == {
        **dict.fromkeys(["sound", "many", "twice"], ("complete", b"hello\r\nWARC/1.1")),
        **dict.fromkeys(["gap", "headless", "endless"], ("missing_segments", None)),
        "short": ("wrong_length", None),
        "rivals": ("conflicting_segments", None),
        "torn": ("bad_framing", None),
    }


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(build_segments("sound")[0][:-10])
    with pytest.raises(PythonException, match="cut.warc: record sound is cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_duplicate_page_with_highest_id_is_stored_as_response(
    spark, tmp_path, as_on_a_cluster
):
    texts = {n: "the same long page" if n < 60 else "tiny" for n in range(62)}
    write_archives(
        to_pages_df(documents(spark, texts)),
        f"{tmp_path}/crawl",
        ArchiveLayout(min_revisit_bytes=5),
    )
    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/crawl"), "payload")
    assert collect_by_id(
        records_df, "record_type", "original_page_id", "payload", key="page_id"
    ) == {
        n: (
            ("revisit", 59, text.encode())
            if n < 59
            else ("response", None, text.encode())
        )
        for n, text in texts.items()
    }


def test_sample_round_trip_preserves_payloads(spark, sample_dir):
    payloads = {
        n: html.encode()
        for n, html in read_sample_texts(
            sample_dir, "pages", ("page_id", "html")
        ).items()
    }
    result_df = queries.archived_pages(spark, sample_dir)
    assert collect_by_id(
        result_df, "payload_bytes", "payload_digest", "status", key="page_id"
    ) == {
        n: (
            len(data),
            base64.b32encode(hashlib.sha1(data).digest()).decode(),
            "complete",
        )
        for n, data in payloads.items()
    }
    assert result_df.filter("n_segments > 1").count() > 0


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    layout = ArchiveLayout(segment_bytes=70, chunk_bytes=33)
    write_archives(
        to_pages_df(make_edge_case_documents(spark)), f"{tmp_path}/odd rows", layout
    )
    records_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/odd rows"), "payload"
    )
    assert collect_by_id(records_df, "payload", "original_page_id", key="page_id") == {
        n: ((text or "").encode(), {-(2**63): 7, -5: 0, 2: 4}.get(n))
        for n, text in EDGE_CASE_TEXTS.items()
    }
    assert (
        write_archives(to_pages_df(documents(spark, {})), f"{tmp_path}/none").count()
        == 0
    )
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
