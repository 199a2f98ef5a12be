"""Derived WARC records: metadata and plain text of archived HTTP responses.

Every response record yields a ``metadata`` record (JSON with the response's own record
headers, its HTTP status and headers, title and links) and a ``conversion`` record (the
page's text, a line for each block) if its body is text.  Both refer to the response by its identifier and
keep its address, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.main_text import page_blocks

DERIVED_SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
                  "content_type string, source_payload_digest string, block_digest string, content string")
_LINK = re.compile(r"<(?:a|area|link)\s[^>]*?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Size of a chunk in a chunked body, after the line end of the chunk before it.
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n")
_TEXT_TYPE = re.compile(r"text/.+|application/(?:.+\+)?(?:xml|json)")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)


def digest(content: bytes) -> str:
    """Digest in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Status, headers (names in lower case) and body of an HTTP response.

    The status is None, and everything is body, if the block doesn't begin with a status line.
    A header given twice has its values joined by a comma.
    """
    first = re.match(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n", block)
    if not first:
        return None, {}, block
    end = re.compile(rb"\r?\n\r?\n").search(block, first.end() - 2)
    headers: dict[str, str] = {}
    for line in block[first.end():end.start() if end else len(block)].decode("latin-1").splitlines():
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return int(first[1]), headers, block[end.end():] if end else b""


def without_chunks(body: bytes) -> bytes:
    """Body sent in chunks as one piece; a body that isn't in chunks stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts and at >= len(body.rstrip(b"\r\n")) else body


def is_text(headers: dict[str, str], body: bytes) -> bool:
    """True if the stated type is one of text, or if none is stated and the body has no zero byte."""
    kind = headers.get("content-type", "").split(";")[0].strip().lower()
    return bool(_TEXT_TYPE.fullmatch(kind)) if kind else b"\0" not in body


def page_source(body: bytes, headers: dict[str, str]) -> str:
    """Body as text: in one piece, uncompressed where it is gzip or deflate, and decoded by its stated character set."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = without_chunks(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        try:
            body = zlib.decompress(body, 47)
        except zlib.error:
            pass  # archives often keep the header of a body that was stored uncompressed
    charset = re.search(r"charset=\"?([\w-]+)", headers.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str | None], block: bytes) -> list[dict[str, str | None]]:
    """The metadata record of a response with these WARC headers and, if its body is text, the conversion record."""
    status, http, body = split_response(block)
    readable = is_text(http, body)
    page, source, address = page_source(body, http) if readable else "", headers.get("WARC-Record-ID"), headers.get("WARC-Target-URI")
    title = _TITLE.search(page)
    links = []
    for link in _LINK.finditer(page):
        target = unescape(link[1] or link[2] or link[3] or "")
        try:
            links.append(urljoin(address or "", target))
        except ValueError:
            links.append(target)
    metadata = {"warc": dict(sorted(headers.items())), "status": status, "http": http,
                "title": " ".join(unescape(title[1]).split()) if title else None, "links": links}
    found = []
    for kind, content_type, content in (
            ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
            ("conversion", "text/plain", "\n".join(b.text for b in page_blocks(page))))[:1 + readable]:
        content = content.encode("utf-8", "replace").decode()
        seed = f"{kind} {source}" if source else f"{kind} {address} {digest(block)}"
        found.append({
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, seed)}>", "warc_type": kind, "refers_to": source,
            "target_uri": address, "warc_date": headers.get("WARC-Date"), "content_type": content_type,
            "source_payload_digest": headers.get("WARC-Payload-Digest") or digest(body),
            "block_digest": digest(content.encode()), "content": content})
    return found


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of the responses in ``records`` (headers, block).

    ``headers`` maps WARC header names to values and ``block`` is the record's content.
    Records of another WARC-Type have no derivatives, and bodies that aren't text no conversion; null headers and blocks are empty.
    Identifiers depend on the source alone, so a second run gives the same records.
    """
    schema = pa.schema([(name, pa.string()) for name in re.findall(r"(\w+) string", DERIVED_SCHEMA)])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                found = [r for row in rows for r in derive(dict(row["headers"] or ()), row["block"] or b"")]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    responses = records.select("headers", "block").where(F.col("headers")["WARC-Type"] == "response")
    return responses.mapInArrow(build, DERIVED_SCHEMA)


def warc_text(record: str | None = None) -> Column:
    """A derived record in WARC format, without the two line ends that close it.

    ``derived.select(warc_text()).write.text(path, lineSep="\\r\\n\\r\\n")`` writes WARC files.
    """
    names = (("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
             ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("WARC-Block-Digest", "block_digest"),
             ("Content-Type", "content_type"))
    column = (lambda c: F.col(f"{record}.{c}")) if record else F.col
    lines = [F.concat(F.lit(f"{name}: "), column(c)) for name, c in names]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(column("content")).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, length), F.lit("\r\n\r\n"), column("content"))
