"""Parse an archived HTTP response into its status, headers, page title, links and visible text."""

import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from html import unescape
from itertools import pairwise

import pyarrow as pa

from crewlens.llm.warc.records import HEADERS_TYPE, parse_headers

RESPONSE_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": HEADERS_TYPE,
        "payload_length": pa.int64(),
        "payload_sha1": pa.string(),
        "title": pa.string(),
        "metas": HEADERS_TYPE,
        "links": pa.list_(
            pa.struct({"path": pa.string(), "url": pa.string(), "text": pa.string()})
        ),
        "text": pa.string(),
        "error": pa.string(),
    }
)

# Payloads that decompress beyond this limit are reported as errors to avoid exhausting executor memory.
MAX_INFLATED_BYTES = 128 << 20

# HTTP Content-Encoding values decompressed by zlib and by Arrow, respectively.
_ZLIB_CODINGS = ("gzip", "x-gzip", "deflate")
_ARROW_CODINGS = {"br": "brotli", "zstd": "zstd"}

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\r\n]*")
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\r\n]*\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# As in a browser, unclosed markup extends to the end of the page. This also keeps matching linear-time.
_NON_VISIBLE_MARKUP = r"!--.*?(?:-->|\Z)|(script|style|template|noscript)(?![\w-]).*?(?:</\1\s*>|\Z)|[!?][^>]*+>?"
_TAG = r"""(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_MARKUP = re.compile(
    f"<(?:{_NON_VISIBLE_MARKUP}|{_TAG})", re.IGNORECASE | re.DOTALL | re.ASCII
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Elements that start and end a line of text, and the URL attribute of each linking element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main nav ol option p pre section table td th title tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def read_response(block: bytes) -> dict:
    """Parse a block into :data:`RESPONSE_TYPE` fields. Only HTML and plain text set ``text``; failures set ``error``."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        return {"error": "not an HTTP response"}
    header_end = _HEAD_END.search(block)
    headers = parse_headers(
        block[status_match.end() : header_end.start()].decode("latin-1")
    )
    payload = block[header_end.end() :]
    response = {
        "status": int(status_match[1]),
        "headers": headers,
        "payload_length": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }
    try:
        return response | _extract_content(
            {name.lower(): value.lower() for name, value in headers}, payload
        )
    except (OSError, ValueError, zlib.error) as error:
        return response | {"error": str(error)}


def parse_html(html: str) -> dict:
    """Extract a page's ``title``, ``metas``, unresolved ``links``, and ``text`` with one line per block element."""
    parts = _MARKUP.split(html)
    text_nodes = [parts[0]]
    line_starts = [0]
    metas = []
    links = []
    title = anchor = anchor_start = None
    for tag, raw_attrs, text in zip(parts[2::4], parts[3::4], parts[4::4], strict=True):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            line_starts.append(len(text_nodes))
            if tag == "title" and title is None:
                title = _normalize_text(text)
        if anchor and tag in ("a", "/a"):
            anchor["text"], anchor = (
                _normalize_text("".join(text_nodes[anchor_start:])),
                None,
            )
        if tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attrs).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url.strip()}
            )
            if tag == "a":
                anchor, anchor_start = links[-1], len(text_nodes)
        elif tag == "meta":
            attrs = _parse_attributes(raw_attrs)
            if (
                name := attrs.get("name")
                or attrs.get("property")
                or attrs.get("http-equiv")
            ):
                metas.append((name, attrs.get("content")))
        text_nodes.append(text)
    lines = (
        "".join(text_nodes[start:end])
        for start, end in pairwise([*line_starts, len(text_nodes)])
    )
    text = "\n".join(filter(None, map(_normalize_text, filter(None, lines))))
    return {"title": title, "metas": metas, "links": links, "text": text}


def _extract_content(headers: dict[str, str], payload: bytes) -> dict:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return {}
    if "chunked" in headers.get("transfer-encoding", ""):
        payload = _dechunk(payload)
    for encoding in reversed(headers.get("content-encoding", "").split(",")):
        payload = _decompress(payload, encoding.strip())
    if media_type == "text/plain":
        return {"text": _decode_text(payload, content_type.encode())}
    if media_type or payload.lstrip().startswith(b"<"):
        return parse_html(
            _decode_text(payload, content_type.encode() + b" " + payload[:1024])
        )
    return {}


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode the payload but leave the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes, encoding: str) -> bytes:
    if not payload or encoding in ("", "identity"):
        return payload
    if encoding in _ARROW_CODINGS:
        with pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODINGS[encoding]
        ) as stream:
            content = stream.read(MAX_INFLATED_BYTES + 1)
    elif encoding in _ZLIB_CODINGS:
        # Many servers send raw "deflate" data without the required two-byte zlib header.
        is_raw = encoding == "deflate" and (
            payload[0] % 16 != zlib.DEFLATED or int.from_bytes(payload[:2]) % 31
        )
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw else zlib.MAX_WBITS | 32
        )
        content = decompressor.decompress(payload, MAX_INFLATED_BYTES + 1)
    else:
        raise ValueError(f"unsupported content encoding: {encoding}")
    if len(content) > MAX_INFLATED_BYTES:
        raise ValueError(f"payload inflates to more than {MAX_INFLATED_BYTES} bytes")
    return content


def _decode_text(payload: bytes, charset_hints: bytes) -> str:
    """Decode a payload using its byte-order mark or else the first supported declared charset, defaulting to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    ]
    for charset in (*bom_charsets, *map(bytes.decode, _CHARSET.findall(charset_hints))):
        with suppress(LookupError, UnicodeError):
            # Pages that declare Latin-1 mean its superset, Windows-1252. Re-encoding rejects lone surrogates.
            codec = "cp1252" if codecs.lookup(charset).name == "iso8859-1" else charset
            return payload.decode(codec, "replace").encode().decode()
    return payload.decode(errors="replace")


def _parse_attributes(markup: str) -> dict[str, str]:
    """Parse HTML attributes, keeping the first value of any duplicates."""
    return {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(markup))
    }


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())
