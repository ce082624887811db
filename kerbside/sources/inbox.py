"""Parse raw partner CSV files, each with its own header, into typed rows and rejected lines.

Spark's CSV reader applies one header to all files and does not report where or why a line failed.
Here each file is a row (``file_id``, ``feed``, ``body``), and its lines are validated with column expressions.
LF or CRLF ends a line even inside quotes, so an unbalanced quote corrupts only one line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import estimate_partitions
from kerbside.sources.schemas import FEEDS, TIMESTAMP_TYPE, ColumnTypes, FeedSchema

# Field values that are parsed as null, even when quoted.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

LINE_KEY = {"file_id": "bigint", "line_no": "int"}
QUARANTINE_COLUMNS = {
    **LINE_KEY,
    "feed": "string",
    "reason": "string",
    "bad_column": "string",
    "line": "string",
}
AUDIT_COLUMNS = {
    "file_id": "bigint",
    "feed": "string",
    "status": "string",
    "accepted": "bigint",
    "rejected": "bigint",
}

_LINES_PER_BLOCK = 2_000

# Possessive quantifiers keep the regex engine from recursing, so fields can be arbitrarily long.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_MONTH_PATTERN = r"(?!0000)\d{4}-\d{2}"
_TYPE_PATTERNS = {
    TIMESTAMP_TYPE: _MONTH_PATTERN + r"-\d{2}[ T]\d{2}:\d{2}:\d{2}",
    "date": _MONTH_PATTERN + r"-\d{2}",
    "month": _MONTH_PATTERN + r"(?:-\d{2})?",
    "double": _NUMBER_PATTERN,
    "int": f"True|False|{_NUMBER_PATTERN}",
}


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per line of each file, with the file's ``status`` and the line's ``verdict``.

    The verdict is ``accepted``, a rejection reason, or null for the header and for empty lines.
    An empty file still produces one row. Files are split into blocks of lines and repartitioned
    before validation, so one very large file does not cause a straggler task.
    """
    blocks = _explode_line_blocks(_parse_headers(files)).repartition(
        estimate_partitions(files), "file_id", "offset"
    )
    lines = blocks.select(
        "*", F.posexplode_outer("block").alias("index", "line")
    ).withColumn("line_no", F.col("offset") + F.col("index") + 1)
    is_data_line = (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    values = F.transform(
        _split_fields(F.col("line")),
        lambda field: F.when(~field.isin(*NULL_TOKENS), field),
    )
    parsed = _with_columns_evaluated_once(
        lines, values=F.when(is_data_line & (F.col("status") == "ok"), values)
    )

    field_count_matches = F.array_size("values") == F.array_size("header")
    first_invalid_pos = F.nullif(
        F.array_position(F.zip_with("values", "kinds", _is_valid), False), F.lit(0)
    )
    bad_column = F.when(
        field_count_matches, F.element_at("header", first_invalid_pos.cast("int"))
    )
    verdict = (
        F.when(F.col("status") != "ok", "bad_file")
        .when(F.col("bad_column").isNotNull(), "bad_value")
        .when(field_count_matches, "accepted")
        .otherwise("field_count")
    )
    return (
        _with_columns_evaluated_once(parsed, bad_column=bad_column)
        .withColumn("verdict", F.when(is_data_line, verdict))
        .select(
            "file_id",
            "line_no",
            "feed",
            "status",
            "verdict",
            "bad_column",
            "line",
            "header",
            "values",
        )
    )


def get_output_schema(feed: FeedSchema) -> ColumnTypes:
    """Return the output schema of :func:`parse_accepted_rows` for a feed."""
    return {**LINE_KEY, **feed.columns}


def parse_accepted_rows(lines: DataFrame, feed: FeedSchema) -> DataFrame:
    """Parse the accepted lines of one feed into typed rows. Columns missing from a file are null."""

    def get_field(name: str) -> Column:
        return F.get("values", F.array_position("header", name).cast("int") - 1)

    return lines.where(
        (F.col("feed") == feed.name) & (F.col("verdict") == "accepted")
    ).select(
        *LINE_KEY,
        *(
            _cast_field(get_field(name), dtype).alias(name)
            for name, dtype in feed.columns.items()
        ),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, rejection reason and first invalid column."""
    rejected = lines.where(F.col("verdict") != "accepted")
    return rejected.withColumnRenamed("verdict", "reason").select(*QUARANTINE_COLUMNS)


def build_file_audit(lines: DataFrame) -> DataFrame:
    """Return each file's status and its accepted and rejected line counts."""
    return lines.groupBy("file_id", "feed", "status").agg(
        F.count_if(F.col("verdict") == "accepted").alias("accepted"),
        F.count_if(F.col("verdict") != "accepted").alias("rejected"),
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Split each body into ``lines``, and resolve the file status and field types from its header."""
    lines = F.split(
        F.regexp_replace("body", "\\A\N{ZERO WIDTH NO-BREAK SPACE}", ""), r"\r?\n"
    )
    header_no = F.array_position(
        F.transform("lines", lambda line: line != ""), True
    ).cast("int")
    with_header = (
        files.select("file_id", "feed", lines.alias("lines"))
        .withColumn("header_no", header_no)
        .withColumn("header", _split_fields(F.get("lines", F.col("header_no") - 1)))
    )
    required_columns = _lookup_by_feed(
        {feed.name: F.lit(feed.required) for feed in FEEDS}
    )
    column_types = _lookup_by_feed(
        {feed.name: _column_type_map(feed) for feed in FEEDS}
    )
    status = (
        F.when(required_columns.isNull(), "unknown_feed")
        .when(F.coalesce("header_no", F.lit(0)) == 0, "empty")
        .when(F.array_size(F.array_except(required_columns, "header")) == 0, "ok")
        .otherwise("missing_column")
    )

    def type_if_first_occurrence(name: Column, index: Column) -> Column:
        return F.when(F.array_position("header", name) == index + 1, column_types[name])

    return with_header.withColumns(
        {"status": status, "kinds": F.transform("header", type_if_first_occurrence)}
    )


def _explode_line_blocks(files: DataFrame) -> DataFrame:
    def slice_block(offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            F.slice("lines", offset + 1, _LINES_PER_BLOCK).alias("block"),
        )

    offsets = F.sequence(F.lit(0), F.array_size("lines") - 1, F.lit(_LINES_PER_BLOCK))
    return files.select("*", F.inline_outer(F.transform(offsets, slice_block))).drop(
        "lines"
    )


def _lookup_by_feed(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))[
        F.col("feed")
    ]


def _column_type_map(feed: FeedSchema) -> Column:
    column_types = {**feed.columns, **dict.fromkeys(feed.months, "month")}
    return F.map_from_arrays(
        F.lit(list(column_types)), F.lit(list(column_types.values()))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"), fields
    )


def _cast_field(text: Column, kind: str) -> Column:
    if kind == "int":
        return (
            F.when(text == "True", 1)
            .when(text == "False", 0)
            .otherwise(text.try_cast("double").try_cast("int"))
        )
    return text.try_cast("date" if kind == "month" else kind)


def _is_valid(text: Column, kind: Column) -> Column:
    """Return whether a field is well-formed and casts to its type; null for nulls, strings and unknown columns."""
    return F.coalesce(
        *(
            F.when(
                kind == dtype,
                text.rlike(rf"\A(?:{pattern})\z")
                & (text.isNull() | _cast_field(text, dtype).isNotNull()),
            )
            for dtype, pattern in _TYPE_PATTERNS.items()
        )
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, as Spark would inline a plain projection into every downstream filter."""
    fields = (value.alias(name) for name, value in columns.items())
    return df.select("*", F.inline_outer(F.array(F.struct(*fields))))
