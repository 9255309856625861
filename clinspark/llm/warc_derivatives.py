"""Derive metadata and plain-text records from the response records of web archives.

Each HTTP response gives a ``metadata`` record (source headers, HTTP headers, title, links
and digests as JSON) and a ``conversion`` record (the page as plain text). Both refer to
the response's record id, and the metadata names its conversion.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

BREAK = "\r\n\r\n"
SKIPPED = r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
MARKUP = re.compile(SKIPPED + r"""|<[!?/]?([a-z][a-z0-9]*)(?:[^>"']|"[^"]*"|'[^']*')*+>""", re.I | re.S)
BLOCKS = frozenset("address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr li main nav ol option p pre section table td th title tr ul".split())
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, date string, "
          "block_digest string, headers string, block string")


class Fields(dict):
    """Header fields by name, whatever the letter case; a repeated field holds all its values in a list."""

    def get(self, name: str, default: str | None = None) -> str | None:
        """The first value of a field."""
        value = next((v for k, v in self.items() if k.lower() == name.lower()), default)
        return value[0] if isinstance(value, list) else value


def header_fields(lines: str) -> Fields:
    """Named fields of a header, first line left out; a folded line continues the one before."""
    fields, names = Fields(), {}
    for line in re.sub(r"\r?\n[ \t]+", " ", lines).splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = names.setdefault(name.strip().lower(), name.strip()), value.strip()
            held = fields[name] if name in fields else []
            values = [*(held if isinstance(held, list) else [held]), value]
            fields[name] = values if len(values) > 1 else value
    return fields


def stored_body(body: bytes, http: Fields) -> bytes:
    """A response's body without the chunks and the compression that its headers name; as it stands where they don't fit it."""
    if "chunked" in (http.get("Transfer-Encoding") or "").lower():
        parts, at = [], 0
        while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
            size = int(found[1], 16)
            parts.append(body[found.end():found.end() + size])
            at = found.end() + size + 2
            if not size:
                break
        body = b"".join(parts) if parts else body
    if (http.get("Content-Encoding") or "").lower() in ("gzip", "x-gzip", "deflate"):
        for bits in (47, -15):  # with a header of either kind, or without one
            try:
                return zlib.decompressobj(bits).decompress(body)
            except zlib.error:
                continue
    return body


def digest(block: bytes) -> str:
    """A block's digest in the form that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def plain_text(page: str) -> str:
    """The readable text of a page: one line per block element, blanks collapsed, entities resolved."""
    text = MARKUP.sub(lambda tag: "\n" if (tag[2] or "").lower() in BLOCKS else "" if tag[2] else " ", re.sub(r"\s+", " ", page))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, source: dict[str, str], content_type: str, block: str, extra: dict[str, str]) -> dict[str, str | None]:
    """One derived record; its id follows from the source's, so that reruns agree."""
    source_id, packed = source.get("WARC-Record-ID"), block.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source_id}')}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id, "WARC-Target-URI": source.get("WARC-Target-URI"),
              "WARC-Date": source.get("WARC-Date"), "WARC-Block-Digest": digest(packed), **extra, "Content-Type": content_type, "Content-Length": str(len(packed))}
    return {"record_id": record_id, "warc_type": kind, "refers_to": source_id, "target_uri": source.get("WARC-Target-URI"), "date": source.get("WARC-Date"),
            "block_digest": fields["WARC-Block-Digest"], "headers": "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]), "block": block}


def derive(headers: str, block: bytes) -> list[dict[str, str | None]]:
    """The metadata and conversion records of one response record; nothing for other types."""
    source = header_fields(headers)
    if source.get("WARC-Type") != "response":
        return []
    head, found, body = block.partition(BREAK.encode())
    if not found:
        head, body = b"", block
    http = header_fields(head.decode("latin-1"))
    kind = http.get("Content-Type") or ""
    content = stored_body(body, http)
    charset = re.search(r"charset=[\"']?([\w-]+)", kind, re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    is_page = "html" in kind.lower() or not kind
    conversion = _record("conversion", source, "text/plain; charset=utf-8", plain_text(page) if is_page else page, {})
    title = TITLE.search(page) if is_page else None
    described = {"source": source, "http": {"status": head.split(b"\r\n")[0].decode("latin-1"), "headers": http},
                 "payload_digest": source.get("WARC-Payload-Digest") or digest(body), "block_digest": source.get("WARC-Block-Digest") or digest(block),
                 "title": " ".join(html.unescape(title[1]).split()) if title else None,
                 "links": [html.unescape(next(filter(None, link), "")) for link in LINK.findall(page)] if is_page else [],
                 "conversion": conversion["record_id"]}
    return [_record("metadata", source, "application/json", json.dumps(described, ensure_ascii=False), {}), conversion]


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all response records.

    ``records`` has the columns ``headers`` (a record's own header lines) and ``block`` (its bytes);
    others are not read. Records of other types, and rows whose headers are NULL, give
    nothing; a NULL block is empty. A response without a payload digest gets it
    computed. Repeated rows give repeated records with the same ids.
    """
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                made = [record for headers, block in zip(rows["headers"], rows["block"]) for record in derive(headers, bytes(block or b""))]
                if made:
                    yield pd.DataFrame(made)

    return records.select("headers", "block").where("headers IS NOT NULL").mapInPandas(compute, SCHEMA)


def write_archive(records: DataFrame, folder: str) -> None:
    """Write derived records as compressed archive files into a new folder."""
    whole = F.concat("headers", F.lit(BREAK), "block")
    records.select(whole.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)
