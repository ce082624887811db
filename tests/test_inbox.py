"""Tests for raw file ingestion. The malformed lines are synthetic test data."""

from datetime import date, datetime
from kerbside.sources.inbox import (
    parse_accepted_rows,
    validate_lines,
    build_file_audit,
    get_rejected_lines,
)
from kerbside.sources.schemas import DEFECTS, GPS, SUPPLIERS
from tests.support import assert_same_rows, table


def check_file_lines(spark, *files):
    rows = [
        {"file_id": file_id, "feed": feed, "body": body}
        for file_id, (feed, body) in enumerate(files)
    ]
    return validate_lines(table(spark, "inbox_files", rows))


def test_each_file_is_parsed_using_its_own_header(spark):
    lines = check_file_lines(
        spark,
        (
            "suppliers",
            '\ufeff"month",supplier,defect_rate,month\r\n\r\n2024-05," A, ""B"" ",1e-2,junk\r\n',
        ),
        ("suppliers", '\nsupplier,note,month\n"NA",x,2024-05-17'),
    )
    assert_same_rows(
        parse_accepted_rows(lines, SUPPLIERS),
        [
            (0, 3, ' A, "B" ', date(2024, 5, 1), None, 0.01, None, None),
            (1, 3, None, date(2024, 5, 17), *[None] * 4),
        ],
    )


def test_malformed_line_is_rejected_with_first_error(spark):
    expected_errors = {
        "R,2025-03-09T02:30:00,1,-2.5,True,-1.9": None,
        "R,2025-02-29 10:00:00,x,1,0,0": ("bad_value", "ts"),
        "R,2025-03-01 10:00:60,1,1,0,0": ("bad_value", "ts"),
        "R,,1d,1,0,0": ("bad_value", "lat"),
        "R,,1,Infinity,0,0": ("bad_value", "lon"),
        "R,,1,1,true,0": ("bad_value", "idle_flag"),
        "R,,1,1,0,3e9": ("bad_value", "engine_on"),
        "R,x,1,1,0": ("field_count", None),
        'R,,1,1,0,"0': ("field_count", None),
        '"R"x,,1,1,0,0': ("field_count", None),
    }
    lines = check_file_lines(
        spark,
        (
            "gps",
            "\n".join(["route_id,ts,lat,lon,idle_flag,engine_on", *expected_errors]),
        ),
    )
    assert_same_rows(
        get_rejected_lines(lines).select("line", "reason", "bad_column"),
        [(line, *error) for line, error in expected_errors.items() if error],
    )
    assert_same_rows(
        parse_accepted_rows(lines, GPS),
        [(0, 2, "R", datetime(2025, 3, 9, 2, 30), 1.0, -2.5, None, 1, -1)],
    )


def test_every_file_is_audited(spark):
    files = {
        ("suppliers", "supplier,month"): ("ok", 0, 0),
        ("suppliers", "supplier,month\nA,2024-01\nsupplier,month"): ("ok", 1, 1),
        ("suppliers", "supplier, month\nA,2024-01"): ("missing_column", 0, 1),
        ("suppliers", "\ufeff\r\n"): ("empty", 0, 0),
        ("suppliers", None): ("empty", 0, 0),
        (None, "a\nb\nc"): ("unknown_feed", 0, 2),
    }
    audit = build_file_audit(check_file_lines(spark, *files)).drop("feed")
    assert_same_rows(
        audit, [(file_id, *expected) for file_id, expected in enumerate(files.values())]
    )


def test_long_files_and_fields_are_not_truncated(spark):
    long_text = 'crushed, "badly" 破損 ' * 20_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    body = "\n".join(
        [
            ",".join(DEFECTS.columns),
            *(f"{n},,," for n in range(2, 5000)),
            f"x,{quoted},,",
        ]
    )
    parsed_df = parse_accepted_rows(
        check_file_lines(spark, ("defects", body)), DEFECTS
    ).select("line_no", "order_id", "defect_type")
    assert_same_rows(
        parsed_df,
        [(line_no, str(line_no), None) for line_no in range(2, 5000)]
        + [(5000, "x", long_text)],
    )
