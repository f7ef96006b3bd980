"""Tests for WARC files and derived records. All responses, valid or malformed, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gustline.llm.web.content import Page, decode_payload, parse_page, parse_response
from gustline.llm.web.derivatives import (
    METADATA_SCHEMA,
    derive_archive,
    derive_records,
    parse_derived_records,
)
from gustline.llm.web.warc import (
    RECORD_SCHEMA,
    digest,
    format_fields,
    read_warc,
    write_warc,
)
from tests.llm.corpora import generate_prose
from tests.support.compare import collect_sorted_rows

PAGE = """<!DOCTYPE html><html><head><meta name=robots content="a &amp; b"><TITLE>Wind &amp;
 rain</TITLE><style>p{}</style><script>var t = "</p><a href=no>";</script></head>
<body><!-- <p>unseen --><h1>Café</h1><p title="a > b">1 < 2, <b>bo</b>ld
<a HREF='/x?a=1&amp;b'>link</a><br>next<p><img src=i.png>&copy; end"""
TEXT = "Café\n1 < 2, bold link\nnext\n© end"
LINKS = [{"tag": "a", "url": "/x?a=1&b"}, {"tag": "img", "url": "i.png"}]


def build_http_response(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def compress_content(content: bytes, *codecs: str) -> bytes:
    for codec in codecs:
        content = pa.compress(content, codec, asbytes=True)
    return content


def response(
    number: int, block: bytes | None, **extra_fields: str
) -> tuple[str, bytes | None]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T10:00:00Z",
        "WARC-Target-URI": f"https://site.example/{number}",
    }
    return format_fields(fields | extra_fields), block


def test_parse_page_extracts_text_title_and_links():
    meta_tags = [{"name": "robots", "content": "a & b"}]
    assert parse_page(PAGE) == Page(TEXT, "Wind & rain", meta_tags, LINKS)


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<title x='", "<a b= "]
)
def test_text_extraction_stops_at_unclosed_markup(opening):
    assert parse_page("seen" + opening * 100_000).text == "seen"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*"<>/=\"' &#;a\n", "<a", "<title", "<meta", "9" * 5000]))
)
def test_parse_page_tolerates_malformed_markup(fragments):
    assert "  " not in parse_page("".join(fragments)).text


@pytest.mark.parametrize(
    "block",
    [
        "café".encode(),
        build_http_response(
            "café".encode(), "Content-Type: text/html; charset=nonsense"
        ),
        build_http_response(
            "café".encode("latin-1"),
            "content-type: text/html;",
            ' charset="ISO-8859-1"',
        ),
        build_http_response(
            "café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        build_http_response(
            b"3;x=1\r\ncaf\r\n2\r\n\xc3\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        build_http_response("café".encode(), "Transfer-Encoding: chunked"),
        build_http_response(
            gzip.compress("café".encode(), mtime=0), "Content-Encoding: gzip"
        ),
        build_http_response(
            zlib.compress("café".encode(), wbits=-15), "Content-Encoding: deflate"
        ),
        build_http_response(
            compress_content(b"caf", "gzip") + compress_content("é".encode(), "gzip"),
            "Content-Encoding: gzip",
        ),
        build_http_response(
            compress_content("café".encode(), "gzip") + b"\r\n",
            "Content-Encoding: gzip",
        ),
        build_http_response(
            compress_content("café".encode(), "gzip")[:-6], "Content-Encoding: gzip"
        ),
        build_http_response(
            compress_content("café".encode(), "brotli"), "Content-Encoding: br"
        ),
        build_http_response(
            compress_content("café".encode(), "gzip", "zstd"),
            "Content-Encoding: gzip, ZSTD",
        ),
    ],
)
def test_decode_payload_handles_charsets_chunking_and_compression(block):
    assert decode_payload(parse_response(block)) == "café"


@pytest.mark.parametrize(
    ("text", "written_in", "named"),
    [
        ("“5 €”", "cp1252", "ISO-8859-1"),
        ("①番", "cp932", "Shift_JIS"),
        ("風速", "gb18030", "gb2312"),
        ("café", "utf-8", "utf-16"),
    ],
)
def test_charset_resolution_matches_browsers(text, written_in, named):
    page = f'<meta charset="{named}">{text}'
    assert (
        decode_payload(parse_response(build_http_response(page.encode(written_in))))
        == page
    )


@pytest.mark.parametrize(
    ("content", "coding", "reason"),
    [
        (compress_content(bytes(60), "gzip") * 2, "gzip", "implausibly large"),
        (compress_content(bytes(101), "brotli"), "br", "implausibly large"),
        (b"not zstd", "zstd", "damaged"),
        (b"anything", "compress", "unsupported"),
    ],
)
def test_decompression_failure_reports_reason(monkeypatch, content, coding, reason):
    monkeypatch.setattr("gustline.llm.web.content.MOST_INFLATED_BYTES", 100)
    with pytest.raises(ValueError, match=reason):
        decode_payload(
            parse_response(build_http_response(content, f"Content-Encoding: {coding}"))
        )


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)) * 30_000,
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    records = [response(number, block) for number, block in enumerate(blocks)]
    output_dir = str(tmp_path / "with blank")
    assert (
        write_warc(
            spark.createDataFrame([*records, (None, None)], RECORD_SCHEMA), output_dir
        )
        == 4
    )
    expected = [
        (f"{header}Content-Length: {len(block)}\r\n", block)
        for header, block in records
    ]
    assert collect_sorted_rows(read_warc(spark, output_dir)) == [
        ("Content-Length: 0\r\n", b""),
        *expected,
    ]


def test_writes_each_record_as_gzip_member_with_correct_content_length(spark, tmp_path):
    records = [("A: 1\ncontent-length: 99\n\nB: 2", b"one"), ("A: 2", b"")]
    write_warc(spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1), str(tmp_path))
    (warc_path,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    first_record = decompressor.decompress(warc_path.read_bytes())
    assert (
        first_record
        == b"WARC/1.1\r\nA: 1\r\nB: 2\r\nContent-Length: 3\r\n\r\none\r\n\r\n"
    )
    assert gzip.decompress(decompressor.unused_data).startswith(b"WARC/1.1\r\nA: 2")


def test_reads_uncompressed_file_and_rejects_truncated_file(spark, tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record * 2)
    assert (
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "block")
        == [(b"hello",)] * 2
    )
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_rejects_truncated_gzip_file(spark, tmp_path):
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:12])
    with pytest.raises(PythonException, match="Truncated"):
        read_warc(spark, str(tmp_path)).collect()


def test_derived_records_preserve_provenance_and_reference_each_other(spark, tmp_path):
    block = build_http_response(PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b")
    payload_digest = f"sha256:{hashlib.sha256(PAGE.encode()).hexdigest()}"
    digests = {
        "WARC-Block-Digest": digest(b"other"),
        "WARC-Payload-Digest": payload_digest,
    }
    write_warc(
        spark.createDataFrame([response(7, block, **digests)], RECORD_SCHEMA),
        f"{tmp_path}/in",
    )
    derived_df = parse_derived_records(
        derive_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    )
    parsed_df = derived_df.withColumn("about", F.from_json("metadata", METADATA_SCHEMA))
    text_row, metadata_row = parsed_df.orderBy("warc_type").collect()

    assert (text_row.text, text_row.block_digest) == (TEXT, digest(TEXT.encode()))
    assert (
        text_row.concurrent_to
        == metadata_row.record_id
        != text_row.record_id
        == metadata_row.concurrent_to
    )
    assert {
        (row.refers_to, row.target_uri, row.warc_date)
        for row in (text_row, metadata_row)
    } == {("<urn:test:7>", "https://site.example/7", "2024-01-01T10:00:00Z")}
    metadata = metadata_row.about
    assert (
        dict(metadata.warc_headers).items() >= digests.items()
        and len(metadata.warc_headers) == 7
    )
    assert metadata.http_headers == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert (metadata.block_digest, metadata.block_digest_ok) == (
        digest(b"other"),
        False,
    )
    assert (metadata.payload_digest, metadata.payload_digest_ok) == (
        payload_digest,
        True,
    )
    assert (metadata.http_status, metadata.title) == (200, "Wind & rain")
    assert [link.asDict() for link in metadata.links] == LINKS


def test_derive_records_handles_edge_cases(spark):
    long_text = generate_prose(200_000, 0)
    records = [
        response(0, None),
        response(1, build_http_response(b"<b> kept", "Content-Type: text/plain")),
        response(1, build_http_response(b"<b> kept", "Content-Type: text/plain")),
        response(2, build_http_response(b"\x89PNG", "Content-Type: image/png")),
        response(3, build_http_response(b"\xff not gzip", "Content-Encoding: gzip")),
        response(4, build_http_response(long_text.replace("\n", "<br>").encode())),
        ("warc-type:response", b"bare"),
        ("WARC-Type: request\r\n", b"GET /"),
        (None, None),
    ]
    clashing_columns = dict.fromkeys(["text", "metadata", "warc_type"], F.lit(1))
    source_df = spark.createDataFrame(records, RECORD_SCHEMA).withColumns(
        clashing_columns
    )
    derived = parse_derived_records(derive_records(source_df)).toArrow()
    texts = [
        row
        for row in collect_sorted_rows(derived, "refers_to", "text")
        if row[1] is not None
    ]
    assert [text for _, text in texts] == [
        "bare",
        "",
        "<b> kept",
        "<b> kept",
        long_text,
    ]
    metadata_records = [
        json.loads(raw)
        for _, raw in collect_sorted_rows(derived, "refers_to", "metadata")
        if raw
    ]
    reasons = [metadata.get("not_converted") for metadata in metadata_records]
    assert reasons == [None] * 4 + [
        "media type image/png",
        "damaged compressed content",
        None,
    ]
    assert metadata_records[0].items() >= {
        ("block_digest", digest(b"bare")),
        ("block_digest_ok", None),
    }
    assert len(set(derived["record_id"].to_pylist())) == derived.num_rows - 2


def test_empty_archive_produces_no_derived_records(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], RECORD_SCHEMA), f"{tmp_path}/in") == 0
    assert derive_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out").isEmpty()
