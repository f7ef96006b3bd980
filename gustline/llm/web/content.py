"""Parse archived HTTP responses and extract page text, titles and links."""

import codecs
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from gustline.llm.web.warc import GZIP_MAGIC, first_values, parse_fields
from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A body that decompresses to more than this is rejected as a decompression bomb.
MOST_INFLATED_BYTES = 2**28

_BYTES_PER_READ = 2**20
# Arrow codec names for the content encodings that zlib does not support.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SEARCH_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared charsets to the supersets that pages use in practice.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed markup matches to the end of the input, so that nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|noscript|template|title)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Elements that cause a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td "
    "th tr ul".split()
)
# The attribute that holds the URL for each linking element.
_LINK_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}


class Response(NamedTuple):
    """A parsed HTTP response. For a non-HTTP block, status is None and payload is the block."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes


class Page(NamedTuple):
    """The visible text, title, meta tags and links of an HTML page."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_response(block: bytes) -> Response:
    """Parse a response record's block into its status, headers and raw payload."""
    status_match = _STATUS_LINE_PATTERN.match(block)
    if not status_match:
        return Response(None, [], block)
    header, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return Response(
        int(status_match[1]), parse_fields(header.decode("latin-1")), b"".join(payload)
    )


def decode_payload(response: Response) -> str:
    """Decode the payload to text, raising ``ValueError`` if decompression fails.

    The charset comes from the byte order mark, the HTTP header or the start of the page, in that
    order, and defaults to UTF-8. Charset labels are interpreted as in browsers. A gzip body
    truncated by the crawler is decoded as far as possible.
    """
    headers, content = first_values(response.headers), response.payload
    if "chunked" in headers.get("transfer-encoding", "").lower():
        content = _decode_chunked_body(content)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        content = _decompress(content, encoding.strip())

    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    page_charsets = _find_charsets(content[:_CHARSET_SEARCH_BYTES].decode("latin-1"))
    # If the charset declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32.
    valid_charsets = (
        name for name in page_charsets if not name.startswith(("utf-16", "utf-32"))
    )
    for charset in [
        *bom_charsets,
        *_find_charsets(headers.get("content-type", "")),
        *valid_charsets,
    ]:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8", "replace")


def parse_page(markup: str) -> Page:
    """Parse possibly malformed HTML into one whitespace-normalized line per block of text."""
    leading_text, *parts = _MARKUP_PATTERN.split(markup)
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    for hidden_tag, content, tag, attributes, text in zip(
        *(parts[i::5] for i in range(5))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTE_BY_TAG and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTE_BY_TAG[tag])
            ):
                links.append({"tag": tag, "url": url})
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_whitespace(content)
        if text:
            lines[-1].append(text)
    visible_lines = filter(
        None, (_normalize_whitespace("".join(line)) for line in lines if line)
    )
    return Page("\n".join(visible_lines), title, metas, links)


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text)
    # The ASCII space is the only printable whitespace, so most lines can skip the split.
    is_normalized = text.isprintable() and "  " not in text
    return text.strip() if is_normalized else " ".join(text.split())


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        return (
            text  # Raised for a numeric character reference with thousands of digits.
        )


def _parse_attributes(text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {name.lower(): _unescape("".join(values)) for name, *values in matches}


def _decode_chunked_body(content: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it has no chunks.

    Some crawlers dechunk the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(content, position):
        position = min(chunk_header.end() + int(chunk_header[1], 16), len(content))
        chunks.append(content[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else content


def _find_charsets(text: str) -> Iterator[str]:
    """Yield the codec to use for each recognized charset declared in the text."""
    for label in _CHARSET_PATTERN.findall(text):
        try:
            name = codecs.lookup(label).name
        except LookupError:
            continue
        yield _CHARSET_SUPERSETS.get(name, name)


def _decompress(content: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return content
    if encoding in _ARROW_CODECS:
        decoders = [_read_stream(content, _ARROW_CODECS[encoding])]
    elif encoding in ("gzip", "x-gzip", "deflate"):
        auto_detect_wbits = zlib.MAX_WBITS | 32
        raw_deflate_wbits = -zlib.MAX_WBITS
        decoders = [
            _inflate(content, auto_detect_wbits),
            _inflate(content, raw_deflate_wbits),
        ]
    else:
        raise ValueError(f"unsupported content encoding {encoding}")
    for decoder in decoders:
        try:
            return _join_with_size_limit(decoder)
        except (OSError, zlib.error):
            continue
    raise ValueError("damaged compressed content")


def _inflate(content: bytes, wbits: int) -> Iterator[bytes]:
    """Yield each decompressed member, since a gzip stream may contain several."""
    while content:
        decompressor = zlib.decompressobj(wbits)
        yield decompressor.decompress(content, MOST_INFLATED_BYTES + 1)
        content = (
            decompressor.unused_data
            if decompressor.unused_data.startswith(GZIP_MAGIC)
            else b""
        )


def _read_stream(content: bytes, codec: str) -> Iterator[bytes]:
    with pa.CompressedInputStream(pa.BufferReader(content), codec) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            yield chunk


def _join_with_size_limit(chunks: Iterator[bytes]) -> bytes:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > MOST_INFLATED_BYTES:
            raise ValueError("compressed content is implausibly large")
    return bytes(buffer)
