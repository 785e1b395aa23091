"""Derivatives of web archives: metadata and plain-text records for stored responses.

Every response gives a ``metadata`` record with its HTTP headers, title and links and
a ``conversion`` record with its text.  Both name the response they come from and
carry its target, date and payload digest.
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
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts, text_slices

_BETWEEN = "\r\n\r\n"
_UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head"
                    r"|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>")
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
_TITLE = re.compile(r"(?is)<title[^<>]*>([^<]*)")
_LINK = re.compile(r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)""")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w.:-]+)""")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives label their blocks and payloads."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(head: bytes) -> list[tuple[str, str]]:
    """Name and value of each ``name: value`` line; folded lines continue the value before."""
    found: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            found.append((name.strip(), value.strip()))
    return found


@dataclass
class Response:
    """A response record taken apart."""

    warc: dict[str, str]
    status: str = ""
    http: list[tuple[str, str]] = field(default_factory=list)
    payload: bytes = b""

    @classmethod
    def parse(cls, record: bytes | None) -> Response | None:
        """None for anything but a response record with an id."""
        head, _, block = (record or b"").partition(b"\r\n\r\n")
        warc = {name.lower(): value for name, value in parse_headers(head.partition(b"\r\n")[2])}
        if warc.get("warc-type", "").lower() != "response" or not warc.get("warc-record-id"):
            return None
        size = warc.get("content-length", "")
        block = block[:int(size)] if size.isascii() and size.isdigit() else block
        head, _, payload = block.partition(b"\r\n\r\n")
        status, _, rest = head.partition(b"\r\n")
        return cls(warc, status.decode("utf-8", "replace"), parse_headers(rest), payload)

    def text(self) -> str:
        """The payload as a string, without transfer and content coding; damaged coding is left as it is."""
        headers = {name.lower(): value.lower() for name, value in self.http}
        data = self.payload
        if "chunked" in headers.get("transfer-encoding", ""):
            data = _unchunk(data)
        try:
            if "gzip" in headers.get("content-encoding", ""):
                data = gzip.decompress(data)
            elif "deflate" in headers.get("content-encoding", ""):
                data = zlib.decompress(data)
        except (OSError, EOFError, zlib.error):
            pass
        named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(data[:2048].decode("latin-1"))
        try:
            return data.decode(named[1] if named else "utf-8", "replace")
        except LookupError:
            return data.decode("utf-8", "replace")


def _unchunk(data: bytes) -> bytes:
    parts, at = [], 0
    while (end := data.find(b"\r\n", at)) > 0:
        size = data[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return data
        if not int(size, 16):
            break
        parts.append(data[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts)


def html_text(page: str) -> str:
    """Visible text of an HTML page, a line for each block element, without empty lines."""
    page = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, source: Response, content_type: str, block: bytes, source_digest: str) -> dict:
    refers_to = source.warc["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
              ("WARC-Target-URI", source.warc.get("warc-target-uri")), ("WARC-Date", source.warc.get("warc-date")),
              ("WARC-Source-Payload-Digest", source_digest), ("WARC-Block-Digest", digest(block)),
              ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"\r\n{name}: {value}" for name, value in fields if value)
    return {"type": kind, "record_id": record_id, "refers_to": refers_to, "target_uri": source.warc.get("warc-target-uri"),
            "date": source.warc.get("warc-date"), "source_digest": source_digest, "block_digest": digest(block),
            "content": block.decode(), "record": f"WARC/1.0{head}{_BETWEEN}{block.decode()}"}


def digest_valid(named: str | None, data: bytes) -> str:
    """``true`` or ``false`` for a labelled digest in hexadecimal or base 32, ``unknown`` without one to check."""
    algorithm, _, value = (named or "").strip().partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512") or not value:
        return "unknown"
    found = hashlib.new(algorithm, data).digest()
    in_base_32 = base64.b32encode(found).decode().rstrip("=")
    return str(value.lower() == found.hex() or value.upper().rstrip("=") == in_base_32).lower()


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response; nothing for other records."""
    source = Response.parse(record)
    if source is None:
        return []
    page, found = source.text(), digest(source.payload)
    named = source.warc.get("warc-payload-digest")
    title = _TITLE.search(page)
    links = _LINK.findall(_UNSEEN.sub(" ", page))
    clean = lambda x: " ".join(html.unescape(x).split())
    fields = [("http-status", source.status), *((f"http-header-{n.lower()}", v) for n, v in source.http),
              ("payload-digest-valid", digest_valid(named, source.payload)),
              ("title", clean(title[1]) if title else ""), *(("outlink", clean(x)) for x in links)]
    meta = "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")
    text = html_text(page).encode("utf-8", "replace")
    return [_record("metadata", source, "application/warc-fields", meta, named or found),
            _record("conversion", source, "text/plain; charset=utf-8", text, named or found)]


def build_derivatives(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """Two rows for each response in the binary column ``record``.

    Columns: ``key`` as given, ``type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``date``, ``source_digest``, ``block_digest``, ``content`` and ``record``, the
    whole record as text.  Record ids depend on the source record alone, so a
    rerun gives the same.  Nulls, other record types and records without an
    id give no rows; a wrong payload digest is kept and marked in the metadata.
    """
    names = ["type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest", "content", "record"]
    kind = records.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "source"):
            made = [(i, row) for i, x in enumerate(part.column("source").to_pylist()) for row in derive(x)]
            columns = [pa.array([row[name] for _, row in made], pa.string()) for name in names]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array([i for i, _ in made], pa.int64())), *columns], [key, *names])

    rows = records.select(F.col(key).alias("key"), F.col(record).cast("binary").alias("source"))
    return map_texts(rows, run, f"`{key}` {kind}, " + ", ".join(f"{n} string" for n in names))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record``: every record of plain or gzipped archive files, each in binary form."""
    rows = spark.read.option("lineSep", _BETWEEN + "WARC/").text(path)
    return rows.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("record"))


def write_records(records: DataFrame, path: str, record: str = "record") -> None:
    """Write text records as gzipped archive files."""
    records.select(F.col(record)).write.option("lineSep", _BETWEEN).option("compression", "gzip").text(path)
