"""Tests for WARC derivatives. All pages, headers and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from kerbside.llm.derivatives import build_derivatives
from kerbside.llm.pages import parse_html
from kerbside.llm.warc import WarcMessage, build_record, read_warc, write_warc
from tests.llm.support import make_df

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute; <1></title><meta name=robots content="a > b"><style>p{}</style>'
    '<script src="/t.js">var t="</p>";</script><!-- <p>hidden --><h1>Menu</h1>'
    "<p>Tea &amp;\n  <b>ca</b>ke, 1 < 2<br><A HREF='/more?a=1&amp;b=2'>see <i>more</i></a> thé"
)
EXPECTED_TEXT = "Café <1>\nMenu\nTea & cake, 1 < 2\nsee more thé"


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_response_record(
    body: bytes, *headers: str, kind: str = "response", digested: bytes | None = None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{zlib.crc32(block)}>",
        "WARC-Date": "2025-03-03T10:00:00Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Block-Digest": sha1_digest(block),
        "WARC-Payload-Digest": sha1_digest(body if digested is None else digested),
    }
    return build_record(fields.items(), block)


def derive_rows_by_record(spark, records):
    rows = build_derivatives(
        make_df(spark, enumerate(records), "origin long, record binary")
    ).collect()
    return [
        [row for row in rows if row.origin == index] for index in range(len(records))
    ]


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    raw = build_response_record(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    )
    (metadata, conversion), duplicate_rows = derive_rows_by_record(spark, [raw, raw])
    assert [row.record for row in duplicate_rows] == [
        metadata.record,
        conversion.record,
    ]

    source, parsed_metadata, parsed_conversion = map(
        WarcMessage.parse_record, (raw, metadata.record, conversion.record)
    )
    for derived in (parsed_metadata, parsed_conversion):
        assert derived.by_name()["warc-refers-to"] == source.by_name()["warc-record-id"]
        assert derived.by_name()["warc-block-digest"] == sha1_digest(derived.body)
        assert derived.by_name()["warc-source-payload-digest"] == sha1_digest(
            SAMPLE_HTML.encode()
        )
        assert all(
            derived.by_name()[name] == source.by_name()[name]
            for name in ("warc-date", "warc-target-uri")
        )
    assert (
        parsed_metadata.by_name()["warc-concurrent-to"]
        == conversion.record_id
        != metadata.record_id
    )
    assert parsed_conversion.body.decode() == EXPECTED_TEXT

    envelope = json.loads(parsed_metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == source.fields
    assert http["Headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Café <1>",
            "Metas": [{"name": "robots", "content": "a > b"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/t.js"},
            {"path": "A@/href", "url": "/more?a=1&b=2", "text": "see more"},
        ],
    }


def test_extracts_same_text_across_charsets_chunking_and_compression(spark):
    body = SAMPLE_HTML.encode()
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"a;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    records = [
        build_response_record(
            SAMPLE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        build_response_record(f"<meta charset='cp1252'>{SAMPLE_HTML}".encode("cp1252")),
        build_response_record(SAMPLE_HTML.encode("utf-16"), "Content-Type: text/html"),
        build_response_record(body, "Content-Type: text/html; charset=nonsense"),
        build_response_record(
            chunked,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            digested=compressed,
        ),
        build_response_record(zlib.compress(body), "Content-Encoding: deflate"),
        build_response_record(zlib.compress(body)[2:-4], "Content-Encoding: deflate"),
        build_response_record(EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    for _, conversion in derive_rows_by_record(spark, records):
        assert (
            conversion.source_digests_ok
            and WarcMessage.parse_record(conversion.record).body.decode()
            == EXPECTED_TEXT
        )


def test_handles_malformed_and_edge_case_records(spark):
    unreadable = [(None, None, True)]
    cases = [
        (None, unreadable),
        (b"junk\r\n\r\n", unreadable),
        (build_response_record(b"<p>cut short")[:-9], unreadable),
        (build_response_record(b"", kind="request"), []),
        (
            build_response_record(b"\x89PNG", "Content-Type: image/png"),
            [("metadata", True, False)],
        ),
        (
            build_response_record(b"not gzip", "Content-Encoding: gzip"),
            [("metadata", True, True)],
        ),
        (
            build_response_record(
                b"ffffffffffffffffff\r\nx", "Transfer-Encoding: chunked"
            ),
            [("metadata", True, True)],
        ),
        (
            build_response_record(b"", "Content-Type: text/html"),
            [("metadata", True, False), ("conversion", True, False)],
        ),
        (
            build_response_record(b"<p>x", digested=b"other"),
            [("metadata", False, False), ("conversion", False, False)],
        ),
    ]
    for rows, (_, expected) in zip(
        derive_rows_by_record(spark, [raw for raw, _ in cases]), cases
    ):
        assert [
            (row.warc_type, row.source_digests_ok, bool(row.problem)) for row in rows
        ] == expected
    assert derive_rows_by_record(spark, []) == []


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<a href=x>y", "word "]
)
def test_parses_long_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_html(unit * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, tmp_path, compression):
    records = [
        build_response_record(bytes(range(256)) * n + b"\r\n\r\nWARC/1.1\r\n")
        for n in range(20)
    ]
    write_warc(
        make_df(spark, enumerate([*records, None]), "origin long, record binary"),
        str(tmp_path / "out"),
        compression,
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_read_warc_reports_corrupt_data_as_rows(spark, tmp_path):
    record = build_response_record(b"<p>whole")
    (tmp_path / "a.warc").write_bytes(b"stray\r\n" + record)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:20]
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("origin").collect()
    assert [(row.origin.offset, row.record) for row in rows] == [
        (0, b"stray\r\n"),
        (7, record),
        (0, record),
        (len(record), None),
    ]
