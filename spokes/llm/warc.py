"""Derive metadata and plain-text records from the responses of a web archive (WARC 1.1).

Each response gives a ``metadata`` record, with its status, source headers, digests and links,
and, if its payload is text, a ``conversion`` record with the payload as plain text.  Both name
the response in ``WARC-Refers-To``, so the three can be joined again.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import map_columns

#: Elements that a page doesn't show, what a head may hold, and a title.
HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b[^>]*>", re.I)
IN_HEAD = re.compile(r"\s*+(?:<!--|<(title|script|style|noscript|template)\b[^>]*>|<(?:base|link|meta)\b[^>]*>)", re.I)
TITLE = re.compile(r"<title\b[^>]*>", re.I)
END = {name: re.compile(f"</{name}\\s*>", re.I) for name in ("title", "script", "style", "noscript", "template", "head")}
END[None] = re.compile("-->")
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav"
                   r"|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
LINK = re.compile(r"<a\b[^>]*>", re.I)
HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)
TEXT = re.compile("text/(html|plain)|application/xhtml", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class Page:
    """An HTML page.  Every search for an end runs once past each place, so the time is linear in the page's length."""

    def __init__(self, text: str):
        self.text = text
        self.tags_end = text.rfind(">") + 1  # no tag is complete behind it
        self.endless: set[str | None] = set()

    def end_of(self, name: str | None, start: int) -> int | None:
        """Where the element (None: comment) that was opened before ``start`` ends."""
        found = None if name in self.endless else END[name].search(self.text, start)
        if not found:
            self.endless.add(name)  # then there is none further on either
        return found and found.end()

    def head_end(self, at: int) -> int:
        """A head without an end tag ends before the first thing that cannot stand in a head."""
        while part := IN_HEAD.match(self.text, at, self.tags_end):
            single = part[1] is None and not part[0].endswith("<!--")
            end = part.end() if single else self.end_of(part[1] and part[1].lower(), part.end())
            if end is None:
                break
            at = end
        return at

    def shown(self) -> str:
        """The page without comments and hidden elements; unclosed comments, scripts and styles reach to the end."""
        parts, at, search = [], 0, 0
        while opened := HIDDEN.search(self.text, search, self.tags_end):
            name = opened[1] and opened[1].lower()
            end = self.end_of(name, opened.end())
            if end is None and name == "head":
                end = self.head_end(opened.end())
            if end is None and name in ("noscript", "template"):
                search = opened.end()
                continue
            parts.append(self.text[at:opened.start()])
            if end is None:
                return "".join(parts)
            at = search = end
        behind = max(at, self.tags_end)
        return "".join([*parts, self.text[at:behind], self.text[behind:].partition("<!--")[0]])

    def title(self) -> str | None:
        opened = TITLE.search(self.text, 0, self.tags_end)
        end = opened and re.compile("</title", re.I).search(self.text, opened.end())
        return self.text[opened.end():end.start()] if end else None

    def links(self) -> list[str]:
        return [href[1] for tag in LINK.findall(self.text, 0, self.tags_end) if (href := HREF.search(tag))]


def without_tags(pattern: re.Pattern, instead: str, text: str) -> str:
    end = text.rfind(">") + 1
    return pattern.sub(instead, text[:end]) + text[end:]


def plain_text(page: str) -> str:
    """Visible text of an HTML page: one line per block, white space within a line as one space."""
    shown = html.unescape(without_tags(TAG, "", without_tags(BREAK, "\x00", Page(page).shown())))
    return "\n".join(line for part in shown.split("\x00") if (line := " ".join(part.split())))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """(status line, headers, payload) of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], payload


def join_chunks(body: bytes) -> bytes:
    """The content of a chunked body, as far as it goes; a body that isn't chunked, whatever its headers say, stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + n])
        at = size.end() + n
        if at < len(body) and body[at:at + 2] not in (b"\r\n", b"\r"):
            return body
        at += 2
    return b"".join(parts) if parts and at >= len(body) else body


def decompress(body: bytes, kind: str) -> bytes:
    """The content of a gzip or deflate body, as far as it is intact; a body stored decompressed stays as it is."""
    for bits in (31,) if kind == "gzip" else (15, -15):  # some servers send deflate without its header
        parts, at = [], 0
        try:
            while at < len(body):  # gzip may have several members
                stream = zlib.decompressobj(bits)
                while at < len(body) and not stream.eof:
                    piece = body[at:at + (1 << 16)]
                    at += len(piece)
                    parts.append(stream.decompress(piece))
                if bits != 31:
                    break
                at -= len(stream.unused_data)
        except zlib.error:
            if bits == -15:  # without a header, anything may look like a few compressed bytes
                parts = []
        if any(parts):
            return b"".join(parts)
    return b"" if body[:2] == b"\x1f\x8b" else body


def decoded(headers: list[tuple[str, str]], payload: bytes) -> bytes | None:
    """Payload without transfer and content encodings; None if one of them is not supported."""
    for header in ("transfer-encoding", "content-encoding"):
        named = ",".join(v for k, v in headers if k.lower() == header)
        for encoding in reversed(named.lower().split(",")):  # the last one was applied last
            encoding = encoding.strip().removeprefix("x-")
            if encoding == "chunked":
                payload = join_chunks(payload)
            elif encoding in ("gzip", "deflate"):
                payload = decompress(payload, encoding)
            elif encoding not in ("", "identity"):
                return None
    return payload


def is_text(headers: list[tuple[str, str]]) -> bool:
    return any(k.lower() == "content-type" and TEXT.match(v) for k, v in headers)


def payload_text(headers: list[tuple[str, str]], payload: bytes) -> str | None:
    """Decoded payload as plain text; None if it is not text."""
    kind = {k.lower(): v for k, v in headers}.get("content-type", "").lower()
    if not TEXT.match(kind):
        return None
    named = CHARSET.search(kind)
    try:
        text = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return text if kind.startswith("text/plain") else plain_text(text)


def _record(kind: str, source: dict[str, str], content_type: str, body: str) -> dict[str, str | int]:
    """One record, but for the two line ends that follow it in a file."""
    raw = body.encode("utf-8", "replace")
    refers_to = source.get("WARC-Record-ID", "")
    made = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": made, "WARC-Refers-To": refers_to,
              "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
              "WARC-Block-Digest": digest(raw), "Content-Type": content_type, "Content-Length": str(len(raw))}
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items() if v)
    return {"type": kind, "record_id": made, "refers_to": refers_to, "block_digest": fields["WARC-Block-Digest"],
            "content_length": len(raw), "record": f"WARC/1.1\r\n{head}\r\n{raw.decode()}"}


def derive(source: dict[str, str], block: bytes) -> list[dict[str, str | int]]:
    """The records derived from one response with WARC headers ``source``."""
    status, headers, payload = parse_http(block)
    content = decoded(headers, payload) if is_text(headers) else None
    text = payload_text(headers, content) if content is not None else None
    page = Page(content.decode("utf-8", "replace") if text is not None else "")
    title = page.title()
    fields = [("http-status", status), *((f"http-header-{k}", v) for k, v in headers),
              ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
              ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(payload)),
              *([("title", html.unescape(title))] if title is not None else []),
              *(("outlink", html.unescape(u)) for u in page.links())]
    about = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields)
    made = [_record("metadata", source, "application/warc-fields", about)]
    return made + ([_record("conversion", source, "text/plain; charset=utf-8", text)] if text is not None else [])


def derived_records(responses: DataFrame, key: str) -> DataFrame:
    """(key, type, record_id, refers_to, block_digest, content_length, record) derived from all responses.

    ``responses`` has ``key``, ``headers`` (map of WARC headers) and ``block`` (binary HTTP
    response).  NULL headers and blocks count as empty; a response without a text payload has
    no conversion record.  The same response always gives the same record ids.
    """
    kind = responses.schema[key].dataType.simpleString()
    names = ["type", "record_id", "refers_to", "block_digest", "content_length", "record"]

    def run(c: dict[str, list]) -> dict[str, list]:
        rows = [(k, r) for k, head, block in zip(*c.values()) for r in derive(dict(head or {}), block or b"")]
        return {key: [k for k, _ in rows]} | {n: [r[n] for _, r in rows] for n in names}

    return map_columns(responses.select(F.col(key).alias("key"), "headers", "block"), run,
                       f"`{key}` {kind}, type string, record_id string, refers_to string, block_digest string, "
                       "content_length long, record string")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records as WARC files, gzipped; each task writes a file."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").mode("overwrite").text(folder)
