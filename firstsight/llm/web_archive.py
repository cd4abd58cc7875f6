"""Derived records for web archives: metadata and plain text of every response.

Each response yields a ``metadata`` record with what is known about it and, if it
holds a page, a ``conversion`` record with its text. Both name the response they
refer to, and keep its address, date and digests, so text can be traced to the
bytes it came from.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADERS = "map<string,string>"
RECORDS = f"response_id string, type string, record_id string, headers {HEADERS}, block binary"
_DROPPED = re.compile(r"<!--.*?-->|<(script|style|template|noscript|svg|head)\b.*?</\1\s*>", re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tbody|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def page_text(page: str) -> str:
    """The visible text of an HTML page: one line per block, spaces joined."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _DROPPED.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order with names in lower case, and body of an HTTP message."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], body


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; one that isn't chunked, as some archives store it, as it is."""
    out, rest = [], body
    while True:
        size, found, rest = rest.partition(b"\r\n")
        try:
            n = int(size.partition(b";")[0], 16)
        except ValueError:
            return b"".join(out) if out else body
        if n <= 0 or not found:
            return b"".join(out)
        out.append(rest[:n])
        rest = rest[n + 2:]


def _unpacked(body: bytes, encoding: str) -> bytes | None:
    """The body without its content encoding; what can be read of a damaged one, and None
    if the encoding is not known."""
    for name in reversed([x.strip() for x in encoding.lower().split(",") if x.strip()]):
        if name in ("gzip", "x-gzip", "deflate"):
            packed = body[:2] == b"\x1f\x8b" or name == "deflate" and body[:1] == b"\x78"
            if not packed and name != "deflate":
                continue  # stored unpacked, with its old header
            reader, out = zlib.decompressobj(47 if packed else -15), []
            try:
                for low in range(0, len(body), 1 << 12):
                    out.append(reader.decompress(body[low:low + (1 << 12)]))
            except zlib.error:
                pass
            body = b"".join(out)
        elif name != "identity":
            return None
    return body


def _derived(source: dict[str, str], block: bytes) -> Iterator[tuple[str, str, dict[str, str], bytes]]:
    status, headers, body = _http(block)
    http = dict(headers)
    about = source.get("WARC-Record-ID", "")
    base = {k: source[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if k in source}
    whole = _joined_chunks(body) if "chunked" in http.get("transfer-encoding", "").lower() else body
    readable = _unpacked(whole, http.get("content-encoding", ""))
    kind = http.get("content-type", "")
    is_page = readable is not None and ("html" in kind.lower() or not kind and readable.lstrip()[:1] == b"<")
    is_text = readable is not None and kind.lower().startswith("text/plain")
    charset = _CHARSET.search(kind)
    try:
        text = readable.decode(charset[1] if charset else "utf-8", "replace") if is_page or is_text else ""
    except LookupError:
        text = readable.decode("utf-8", "replace")
    page = text if is_page else ""
    title = _TITLE.search(page)
    payload = source.get("WARC-Payload-Digest") or digest(body)
    fields = [
        ("http-status", status.partition(" ")[2]), *((f"http-{k}", v) for k, v in sorted(headers, key=lambda h: h[0])),
        ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)), ("source-payload-digest", payload),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
    ]
    parts = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode())]
    if is_page or is_text:
        parts.append(("conversion", "text/plain; charset=utf-8", (page_text(page) if is_page else text).encode()))
    for name, content, data in parts:
        record = uuid.uuid5(uuid.NAMESPACE_URL, f"{about}#{name}").urn
        yield name, f"<{record}>", base | {
            "WARC-Type": name, "WARC-Record-ID": f"<{record}>", "WARC-Refers-To": about, "Content-Type": content,
            "WARC-Block-Digest": digest(data), "WARC-Source-Payload-Digest": payload, "Content-Length": str(len(data))}, data


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses`` (``headers`` map, ``block``
    binary: the HTTP message): ``response_id, type, record_id, headers, block``.

    Record ids follow from the response's id, so reruns agree. A response without a
    block has an empty one. HTML pages and plain texts get a conversion record, read after
    undoing chunks and gzip or deflate; other bodies, and those packed otherwise, get none.
    Headers that occur several times are all kept. Digests are of the bytes as archived.
    Digests that the response lacks are computed. Repeated rows are converted alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part, out = batch.slice(low, 256), []
                for headers, block in zip(part.column("headers").to_pylist(), part.column("block").to_pylist(), strict=True):
                    source = {k: v for k, v in headers or [] if v is not None}
                    out += [(source.get("WARC-Record-ID", ""), *x) for x in _derived(source, block or b"")]
                columns = list(zip(*out, strict=True)) or [()] * 5
                kinds = [pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
                columns[3] = [list(h.items()) for h in columns[3]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["response_id", "type", "record_id", "headers", "block"])

    return responses.select(F.col("headers").cast(HEADERS), F.col("block").cast("binary")).mapInArrow(run, RECORDS)


def _member(headers, block):
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + bytes(block) + b"\r\n\r\n", mtime=0)


def member(headers: Column | str, block: Column | str) -> Column:
    """A record as a gzip member; members written one after another are a .warc.gz."""
    return F.udf(_member, "binary")(headers, block)
