"""Parse an archived HTTP response into its status, headers and decoded body, and extract HTML text and links.

All regular expressions here run in linear time, even on pages with unclosed tags, comments or quotes.
"""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field
from typing import NamedTuple

from biograft.llm.warc import Fields, get_field_value, parse_fields

# A body that decompresses beyond this size is treated as a decompression bomb and reported as undecodable.
MAX_BODY_BYTES = 128 * 1024 * 1024

_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,12})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_SNIFFED_BYTES = 1024

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?![^\s/>]){_INSIDE_TAG}>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# Browsers render block elements on separate lines, while table cells are only separated by spacing.
_BLOCK_TAGS = """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul""".split()
_CELL_TAGS = ("td", "th")
_LINE_END = "\0"
_SPACING = {
    slash + name: _LINE_END if name in _BLOCK_TAGS else " "
    for name in (*_BLOCK_TAGS, *_CELL_TAGS)
    for slash in ("", "/")
}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "base": "href",
    "img": "src",
    "iframe": "src",
}


class ResponseDecodeError(ValueError):
    """Raised when a response or its body cannot be decoded."""


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded ``payload``."""

    status: int
    fields: Fields
    payload: bytes


@dataclass
class Page:
    """The visible text, metadata and links of a page. Relative URLs are not resolved."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_response(block: bytes) -> Response:
    """Parse the HTTP response in a WARC record's block."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        raise ResponseDecodeError("no HTTP status line")
    header_end = _HEADER_END.search(block, status_match.end())
    return Response(
        int(status_match[1]),
        parse_fields(block[status_match.end() : header_end.start()]),
        block[header_end.end() :],
    )


def dechunk_body(response: Response) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers dechunk the payload but keep the header."""
    payload, chunks, offset = response.payload, [], 0
    if (
        "chunked"
        in (get_field_value(response.fields, "Transfer-Encoding") or "").lower()
    ):
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            not chunks or chunks[-1]
        ):
            offset = size_match.end() + int(size_match[1], 16)
            chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def parse_page(response: Response) -> Page | None:
    """Parse an HTML or plain-text response, or return ``None`` for other media types. The default type is HTML."""
    content_type = get_field_value(response.fields, "Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body = _decompress_body(
        dechunk_body(response),
        (get_field_value(response.fields, "Content-Encoding") or "").lower(),
    )
    source = _decode_body(body, content_type)
    return Page(source) if media_type == "text/plain" else parse_html(source)


def parse_html(source: str) -> Page:
    """Extract the title, language, meta elements, links and visible text (one line per block, whitespace collapsed)."""
    page = Page()
    parts = _MARKUP.split(source.replace(_LINE_END, ""))
    text_parts = [parts[0]]
    for raw_element, content, tag, attribute_text, trailing_text in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        name = (tag or raw_element or "").lower()
        text_parts += _SPACING.get(name, ""), trailing_text
        if name == "title" and page.title is None:
            page.title = " ".join(_unescape_html(content).split())
        elif name == "html":
            page.language = _parse_attributes(attribute_text).get("lang")
        elif name == "meta":
            page.metas.append(_parse_attributes(attribute_text))
        elif name in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attribute_text).get(_LINK_ATTRIBUTES[name])
        ):
            page.links.append({"element": name, "url": url})
    lines = (
        " ".join(line.split())
        for line in _unescape_html("".join(text_parts)).split(_LINE_END)
    )
    page.text = "\n".join(filter(None, lines))
    return page


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(values))
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }


def _unescape_html(text: str) -> str:
    """Resolve character references, first replacing numeric ones that could exceed Python's integer digit limit."""
    return (
        html.unescape(re.sub(r"&#[0-9]{32,};?", "&#0;", text)) if "&" in text else text
    )


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ResponseDecodeError(f"unknown content encoding {encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_BODY_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_BODY_BYTES:
            raise ResponseDecodeError("the body inflates beyond the limit")
        return decompressed
    raise ResponseDecodeError(f"damaged {encoding} body")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence: byte order mark, ``Content-Type``, in-page declaration, then UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:_SNIFFED_BYTES].decode("latin-1")
    )
    try:
        encoding = codecs.lookup(
            bom_encodings[0]
            if bom_encodings
            else charset_match[1] if charset_match else "utf-8"
        ).name
        if encoding != "utf-8":
            # Browsers treat ISO-8859-1 and ASCII as Windows-1252.
            text = body.decode(
                "cp1252" if encoding in ("iso8859-1", "ascii") else encoding, "replace"
            )
            return text.encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        pass
    return body.decode(errors="replace")
