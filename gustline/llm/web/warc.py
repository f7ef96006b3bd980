"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has a ``header`` string with its raw header fields and a binary ``block``. Files are
streamed, so task memory depends on the largest record rather than the file size.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.workers import (
    create_file_atomically,
    create_output_folder,
    open_file,
    split_batches,
    task_file_name,
)
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

RECORD_SCHEMA = "header string, block binary"
GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 2**22
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+)[ \t]*:([^\r\n]*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_PATTERN = re.compile(r"[\r\n]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    r"^Content-Length[ \t]*:[ \t]*([0-9]*).*\n?", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    A truncated or non-WARC file fails the read, so records are never silently dropped.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    return files_df.select("_metadata.file_path").mapInArrow(_read_files, RECORD_SCHEMA)


def write_warc(records_df: DataFrame, folder: str, compression_level: int = 1) -> int:
    """Write one ``.warc.gz`` file per partition to a new folder and return the record count.

    Each record is a separate gzip member, which allows random access by offset. ``Content-Length``
    is set from the block. Null headers and blocks are treated as empty. A ``_SUCCESS`` marker is
    written on completion.
    """
    folder_uri = create_output_folder(records_df.sparkSession, folder)
    counts_df = normalize_records(records_df).mapInArrow(
        partial(_write_file, folder_uri, compression_level), "records bigint"
    )
    (record_count,) = counts_df.agg(F.zeroifnull(F.sum("records"))).first()
    with create_file_atomically(f"{folder_uri}/_SUCCESS"):
        return record_count


def normalize_records(records_df: DataFrame) -> DataFrame:
    """Select ``header`` (as valid UTF-8) and ``block``, replacing nulls with empty values."""
    return records_df.select(
        F.make_valid_utf8(F.coalesce("header", F.lit(""))).alias("header"),
        F.coalesce("block", F.lit(b"")).alias("block"),
    )


def header_field(name: str) -> Column:
    """Extract a ``header`` field's first value by case-insensitive name, or null if missing."""
    pattern = rf"(?imd)^{re.escape(name)}[ \t]*:[ \t]*([^\r\n]*)"
    return F.nullif(F.rtrim(F.regexp_extract("header", pattern, 1)), F.lit(""))


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into (name, value) pairs, preserving order and duplicates."""
    return [
        (name, value.strip())
        for name, value in _HEADER_FIELD_PATTERN.findall(
            _LINE_FOLD_PATTERN.sub(" ", header)
        )
    ]


def first_values(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_fields(fields: Mapping[str, object]) -> str:
    """Serialize fields as header lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def digest(content: bytes) -> str:
    """Compute a digest in the ``sha1:<base32>`` format common in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 ``algorithm:value`` digest. Return None if missing or unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _write_file(
    folder: str, compression_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress_record(header: str, block: bytes) -> bytes:
        fields = filter(
            None, _LINE_BREAK_PATTERN.split(_CONTENT_LENGTH_PATTERN.sub("", header))
        )
        header_bytes = "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
        ).encode()
        return gzip.compress(
            b"\r\n\r\n".join([header_bytes, block, b""]), compression_level, mtime=0
        )

    batches = split_batches(batches, "block")
    record_count = 0
    if (first_batch := next(batches, None)) is None:
        return
    with create_file_atomically(f"{folder}/{task_file_name('.warc.gz')}") as file:
        for batch in chain([first_batch], batches):
            members = map(
                compress_record, batch["header"].to_pylist(), batch["block"].to_pylist()
            )
            file.write(b"".join(members))
            record_count += batch.num_rows
    yield pa.record_batch({"records": [record_count]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        with io.BufferedReader(
            _decompress_if_gzipped(open_file(uri)), _BATCH_BYTES
        ) as stream:
            for header, block in _parse_records(stream, uri):
                buffer.append({"header": header, "block": block})
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _decompress_if_gzipped(file: pa.NativeFile) -> pa.NativeFile:
    is_gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(0)
    return pa.CompressedInputStream(file, "gzip") if is_gzipped else file


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[tuple[str, bytes]]:
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"{uri} holds something other than WARC records")
        header_lines = []
        while (line := stream.readline()).rstrip(b"\r\n"):
            header_lines.append(line)
        header = b"".join(header_lines).decode(errors="replace")
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match or not length_match[1]:
            raise ValueError(f"A record in {uri} has no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{uri} ends within a record")
        yield header, block
