"""Derive metadata and plain-text records from WARC response records."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.web.content import (
    Response,
    decode_payload,
    parse_page,
    parse_response,
)
from gustline.llm.web.warc import (
    RECORD_SCHEMA,
    digest,
    digest_matches,
    first_values,
    format_fields,
    header_field,
    parse_fields,
    read_warc,
    normalize_records,
    write_warc,
)
from gustline.llm.workers import split_batches
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Schema of the JSON block of a metadata record. Headers are [name, value] pairs.
METADATA_SCHEMA = """
    warc_headers array<array<string>>, http_status int, http_headers array<array<string>>,
    block_digest string, block_digest_ok boolean, payload_digest string, payload_digest_ok boolean,
    payload_length bigint, title string, metas array<map<string, string>>,
    links array<struct<tag: string, url: string>>, not_converted string
"""
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record per ``response``, without a shuffle.

    Both reference the source in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and
    inherit the source's target URI and date. Record IDs are deterministic hashes of the source, so
    task retries and duplicate responses produce identical records.

    The conversion record holds all visible page text. The metadata record follows
    ``METADATA_SCHEMA`` and holds all WARC and HTTP headers, the declared digests (computed if
    missing) and their validation results, and the page's title, meta tags and links. If the payload
    is not text or cannot be decompressed, the conversion is skipped and the metadata records why.

    A null block is treated as an empty page, and fields missing from the source are omitted.
    Records of other types or without a header are dropped. Columns other than ``header`` and
    ``block`` are ignored.
    """
    responses_df = normalize_records(records_df).filter(
        F.lower(header_field("WARC-Type")) == "response"
    )
    return responses_df.mapInArrow(_derive_batches, RECORD_SCHEMA)


def derive_archive(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Run ``derive_records`` on WARC files, write the result to a new folder and read it back."""
    write_warc(derive_records(read_warc(spark, input_path)), output_path)
    return read_warc(spark, output_path)


def parse_derived_records(derived_df: DataFrame) -> DataFrame:
    """Parse header fields into columns and expose each block as ``text`` or ``metadata``."""
    warc_type = header_field("WARC-Type")
    content = F.col("block").cast("string")
    return derived_df.select(
        warc_type.alias("warc_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Concurrent-To").alias("concurrent_to"),
        header_field("WARC-Target-URI").alias("target_uri"),
        header_field("WARC-Date").alias("warc_date"),
        header_field("WARC-Block-Digest").alias("block_digest"),
        F.length("block").cast("bigint").alias("content_length"),
        F.when(warc_type == "conversion", content).alias("text"),
        F.when(warc_type == "metadata", content).alias("metadata"),
    )


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "block"):
        sources = zip(batch["header"].to_pylist(), batch["block"].to_pylist())
        yield pa.RecordBatch.from_pylist(
            [record for source in sources for record in _derive_from_response(*source)]
        )


def _derive_from_response(header: str, block: bytes) -> Iterator[dict]:
    fields = parse_fields(header)
    response = parse_response(block)
    source_fields = first_values(fields)
    metadata = {
        "warc_headers": fields,
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(response.payload),
    }
    for part, content in (("block", block), ("payload", response.payload)):
        declared_digest = source_fields.get(f"warc-{part}-digest")
        metadata[f"{part}_digest"] = declared_digest or digest(content)
        metadata[f"{part}_digest_ok"] = digest_matches(declared_digest, content)
    text, page_metadata = _extract_text_and_metadata(response)

    metadata_json = json.dumps(
        metadata | page_metadata, ensure_ascii=False, separators=(",", ":")
    )
    contents = {"metadata": ("application/json", metadata_json)}
    if text is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", text)
    id_seed = header + metadata["block_digest"]
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, id_seed + warc_type).urn}>"
        for warc_type in contents
    }

    for warc_type, (content_type, content) in contents.items():
        derived_block = content.encode(errors="replace")
        derived_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": source_fields.get("warc-date"),
            "WARC-Target-URI": source_fields.get("warc-target-uri"),
            "WARC-Refers-To": source_fields.get("warc-record-id"),
            "WARC-Concurrent-To": next(
                (ids[other] for other in ids if other != warc_type), None
            ),
            "WARC-Block-Digest": digest(derived_block),
            "Content-Type": content_type,
            "Content-Length": len(derived_block),
        }
        yield {"header": format_fields(derived_fields), "block": derived_block}


def _extract_text_and_metadata(response: Response) -> tuple[str | None, dict]:
    """Return the response's plain text (None if not convertible) and extra metadata fields."""
    content_type = first_values(response.headers).get("content-type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, {"not_converted": f"media type {media_type}"}
    try:
        content = decode_payload(response)
    except ValueError as error:
        return None, {"not_converted": str(error)}
    if media_type == "text/plain":
        return content, {}
    page = parse_page(content)
    return page.text, {"title": page.title, "metas": page.metas, "links": page.links}
