"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 * 2**20


class WarcMessage(NamedTuple):
    """A parsed WARC record or HTTP message: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> WarcMessage:
        """Split the header from the body at the first blank line and unfold multi-line header fields.

        Raises:
            ValueError: No blank line terminates the header.
        """
        separator = _BLANK_LINE.search(raw)
        if not separator:
            raise ValueError("the header does not end")
        header = (
            raw[: separator.start()]
            .decode(errors="backslashreplace")
            .replace("\r\n", "\n")
        )
        first_line, *lines = header.replace("\n ", " ").replace("\n\t", " ").split("\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, _, value in fields],
            raw[separator.end() :],
        )

    @classmethod
    def parse_record(cls, raw: bytes) -> WarcMessage:
        """Parse a WARC record, using its content block as the body.

        Raises:
            ValueError: The input is not a WARC record, or its body is shorter than its Content-Length.
        """
        message = cls.parse(raw)
        length = message.block_length()
        if len(message.body) < length:
            raise ValueError("the record is cut short")
        return cls(message.first_line, message.fields, message.body[:length])

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def block_length(self) -> int:
        """Return the Content-Length declared in the WARC record header."""
        length = self.by_name().get("content-length", "")
        if not self.first_line.startswith("WARC/") or not re.fullmatch(
            r"[0-9]{1,10}", length
        ):
            raise ValueError("not a WARC record")
        return int(length)


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty header fields and appending Content-Length."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"".join(
        [
            f"{VERSION}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``origin`` (file and uncompressed byte offset) and ``record``.

    Each file is read by a single task and is limited to 2 GB. Malformed data is emitted as separate rows,
    and a corrupt gzip stream ends with a null record, so corruption can be detected downstream.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "origin": pa.struct({"file": pa.string(), "offset": pa.int64()}),
                "record": pa.binary(),
            }
        )
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, flushed_offset = [], 0
                for offset, record in _iter_records(
                    io.BufferedReader(pa.BufferReader(content.as_buffer()))
                ):
                    rows.append(
                        {
                            "origin": {"file": file_path, "offset": offset},
                            "record": record,
                        }
                    )
                    if offset - flushed_offset > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, flushed_offset = [], offset
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        split_records, "origin struct<file: string, offset: long>, record binary"
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one WARC file per partition.

    Uses Spark's text writer because it commits safely on any file system. The writer passes bytes through
    unchanged and restores each record's terminator as the line separator.
    """
    stripped_record = F.substring(
        "record", F.lit(1), F.length("record") - len(RECORD_END)
    ).cast("string")
    lines = records.where(F.col("record").isNotNull()).select(stripped_record)
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def _iter_records(file: io.BufferedReader) -> Iterator[tuple[int, bytes | None]]:
    stream: BinaryIO = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(2).startswith(_GZIP_MAGIC)
        else file
    )
    offset, lines = 0, []
    try:
        for line in iter(stream.readline, b""):
            if lines and line.startswith(b"WARC/"):
                yield offset, b"".join(lines)
                offset, lines = stream.tell() - len(line), []
            if line.strip():
                lines.append(line)
                continue
            if lines:
                header = b"".join([*lines, line])
                yield offset, header + _read_block(header, stream)
            offset, lines = stream.tell(), []
        if lines:
            yield offset, b"".join(lines)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def _read_block(header: bytes, stream: BinaryIO) -> bytes:
    try:
        length = WarcMessage.parse(header).block_length()
    except ValueError:
        return b""
    block = stream.read(length)
    return block + RECORD_END if len(block) == length else block
