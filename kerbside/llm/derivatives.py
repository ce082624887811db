"""Web archive derivatives: a metadata record (WAT) and a plain-text conversion (WET) for each response.

Both reference the response in WARC-Refers-To and preserve its URI and date, and the metadata record
references the conversion in WARC-Concurrent-To. The metadata contains all of the response's WARC and HTTP
headers in order, its digests, and the page's title, meta tags and links. New record ids are derived from
the response id, so reruns produce byte-identical output.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.pages import Page, parse_html
from kerbside.llm.texts import split_batches
from kerbside.llm.warc import WarcMessage, build_record

# Payloads that decompress beyond this size are treated as decompression bombs.
MAX_PAYLOAD_BYTES = 64 * 2**20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")
_SNIFFED_BYTES = 1024
_DERIVATIVE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "warc_type",
                "record_id",
                "refers_to",
                "target_uri",
                "source_payload_digest",
            ),
            pa.string(),
        ),
        "source_digests_ok": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame, origin_col: str = "origin") -> DataFrame:
    """Build WAT and WET records from the responses in the binary column ``record``, skipping other record types.

    Each response produces a ``metadata`` row, plus a ``conversion`` row if it contains HTML or plain text,
    even if empty. Responses are not deduplicated. If the content cannot be decoded, the metadata row reports
    the error in ``problem``. A null or malformed record produces a single row with only the error. No
    shuffle is required.

    Args:
        origin_col: The column identifying where each record came from. Other columns are ignored.

    Returns:
        The origin column, ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
        ``source_payload_digest`` (as declared, or computed if missing), ``source_digests_ok`` (null if no
        digest could be verified), ``problem`` and the new ``record``.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "record"):
            derived = [
                (i, row)
                for i, raw in enumerate(batch["record"].to_pylist())
                for row in _derive_records(raw)
            ]
            origins = batch[origin_col].take(
                pa.array([i for i, _ in derived], pa.int32())
            )
            yield pa.RecordBatch.from_pylist(
                [row for _, row in derived], _DERIVATIVE_SCHEMA
            ).add_column(0, origin_col, origins)

    df = records.select(origin_col, F.coalesce("record", F.lit(b"")).alias("record"))
    return df.mapInArrow(
        derive_partition,
        StructType([df.schema[origin_col], *from_arrow_schema(_DERIVATIVE_SCHEMA)]),
    )


def _derive_records(raw: bytes) -> list[dict]:
    try:
        source = WarcMessage.parse_record(raw)
    except ValueError as error:
        return [{"problem": str(error)}]
    headers = source.by_name()
    if headers.get("warc-type") != "response":
        return []
    source_id, uri, date = (
        headers.get(name) for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )
    if not source_id:
        return [{"target_uri": uri, "problem": "the response has no id"}]

    http = page = error_message = None
    payload = source.body
    try:
        http = _parse_response(source.body)
        payload = http.body
        payload = _decode_chunked_body(http)
        page = _parse_payload(payload, http.by_name())
    except (ValueError, zlib.error) as error:
        error_message = str(error)
    digest_checks = {
        _verify_digest(headers.get("warc-block-digest"), source.body),
        _verify_digest(
            headers.get("warc-payload-digest"), payload, (http or source).body
        ),
    }
    payload_digest = headers.get("warc-payload-digest") or _compute_digest(payload)
    digests = {
        "Block-Digest": headers.get("warc-block-digest")
        or _compute_digest(source.body),
        "Entity-Digest": payload_digest,
    }

    def build_row(
        warc_type: str,
        content_type: str,
        block: bytes,
        concurrent_to: str | None = None,
    ) -> dict:
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"
        )
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Type": content_type,
        }
        return {
            "warc_type": warc_type,
            "record_id": record_id,
            "refers_to": source_id,
            "target_uri": uri,
            "source_payload_digest": payload_digest,
            "source_digests_ok": (
                None if digest_checks == {None} else False not in digest_checks
            ),
            "problem": error_message,
            "record": build_record(fields.items(), block),
        }

    envelope = _build_envelope(source, http, page, digests)
    if page is None:
        return [build_row("metadata", "application/json", envelope)]
    conversion = build_row(
        "conversion",
        "text/plain; charset=utf-8",
        "\n".join(page.lines).encode(errors="replace"),
    )
    return [
        build_row("metadata", "application/json", envelope, conversion["record_id"]),
        conversion,
    ]


def _build_envelope(
    source: WarcMessage,
    http: WarcMessage | None,
    page: Page | None,
    digests: dict[str, str],
) -> bytes:
    """Build the JSON body of a metadata record. Headers are name-value pairs because names can repeat."""
    payload: dict[str, object] = {"Actual-Content-Length": len(source.body), **digests}
    if http:
        response: dict[str, object] = {
            "Status-Line": http.first_line,
            "Headers": http.fields,
        }
        if page:
            response["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
        payload["HTTP-Response-Metadata"] = response
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": payload,
    }
    return json.dumps({"Envelope": envelope}).encode()


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _verify_digest(declared: str | None, *candidates: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches any candidate, or None if it is missing or unsupported.

    Multiple candidates are accepted because crawlers differ in how they hash chunked payloads.
    """
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    expected = expected.rstrip("=")
    return any(
        expected
        in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))
        for digest in digests
    )


def _parse_response(block: bytes) -> WarcMessage:
    if not block.startswith(b"HTTP/"):
        raise ValueError("not an HTTP response")
    return WarcMessage.parse(block)


def _decode_chunked_body(http: WarcMessage) -> bytes:
    if "chunked" not in http.by_name().get("transfer-encoding", "").lower():
        return http.body
    chunks, position = [], 0
    while position < len(http.body) and (
        match := _CHUNK_SIZE.match(http.body, position)
    ):
        position = match.end() + int(match[1], 16)
        if position == match.end():
            return b"".join(chunks)
        chunks.append(http.body[match.end() : position])
    raise ValueError("broken chunked encoding")


def _parse_payload(payload: bytes, headers: dict[str, str]) -> Page | None:
    """Parse an HTML or plain-text payload, returning None for other content types."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None
    text = _decode_text(
        _decompress_payload(payload, headers.get("content-encoding", "").lower()),
        content_type,
    )
    if media_type == "text/plain":
        return Page(lines=text.splitlines())
    return parse_html(text) if media_type or text.lstrip().startswith("<") else None


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    is_raw_deflate = encoding == "deflate" and (
        payload[0] & 0x0F != zlib.DEFLATED or int.from_bytes(payload[:2], "big") % 31
    )
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    content = decompressor.decompress(payload, MAX_PAYLOAD_BYTES)
    if not decompressor.eof:
        raise ValueError("the packed payload is cut short or too large")
    return content


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, HTTP header or page declaration, in that order, defaulting to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charsets = (
        bom_charsets
        or _CHARSET.findall(content_type)
        or _CHARSET.findall(content[:_SNIFFED_BYTES].decode("latin-1"))
    )
    for charset in charsets:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")
