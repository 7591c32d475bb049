"""Read WARC files (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    instr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from billwright.llm.rows import field, pack_rows, unpack_rows

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 16_000_000


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Parse all plain or gzipped WARC files under a path, tagging each record with its `file`.

    A task loads one raw file into memory, which Spark limits to 2 GB, and extracts its records in
    batches. A corrupt or non-WARC file fails the job with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return parse_records(files.mapInArrow(_split_files, "file string, record binary"))


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Replace the binary `record` column (one WARC record per row) with its parsed fields.

    Adds `record_id`, `record_type`, `url`, `date`, `profile`, `refers_to_date` and `truncated`.
    HTTP responses also get `status`, `headers` as ordered (name, value) pairs, and the undecoded
    `payload`. For other records, the whole block is the payload. Missing or unparseable fields are
    null, and a record shorter than its declared Content-Length is marked as truncated.
    """
    record = field("record").cast("binary")
    warc_header = col("warc_head")
    http_header = col("http_head")

    def extract_warc_field(name: str) -> Column:
        value = regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(btrim(value, lit(" \t<>")), lit(""))

    content_length = coalesce(
        extract_warc_field("Content-Length").try_cast("int"), length(record)
    )
    is_http = substring("block", 1, 5) == lit(b"HTTP/")
    record_parts = (
        pack_rows(raw_records)
        .withColumn("warc_head", _header_block(record))
        .withColumn("claimed", content_length)
        .withColumn(
            "block", substring(record, _body_offset(warc_header), col("claimed"))
        )
        .withColumn("http_head", when(is_http, _header_block(col("block"))))
    )
    is_incomplete = length("block") < col("claimed")
    return unpack_rows(
        record_parts,
        record_id=extract_warc_field("WARC-Record-ID"),
        record_type=lower(extract_warc_field("WARC-Type")),
        url=extract_warc_field("WARC-Target-URI"),
        date=extract_warc_field("WARC-Date").try_cast("timestamp"),
        profile=extract_warc_field("WARC-Profile"),
        refers_to_date=extract_warc_field("WARC-Refers-To-Date").try_cast("timestamp"),
        truncated=extract_warc_field("WARC-Truncated").isNotNull() | is_incomplete,
        status=regexp_extract(http_header, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int"),
        headers=_http_headers(http_header),
        payload=substr("block", coalesce(_body_offset(http_header), lit(1))),
    ).drop("record")


def _header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body_offset(header_block: Column) -> Column:
    return octet_length(header_block) + len(_BLANK_LINE) + 1


def _http_headers(header_block: Column) -> Column:
    def parse_header(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    unfolded = regexp_replace(
        decode(header_block.cast("binary"), "ISO-8859-1"), r"\r\n[ \t]+", " "
    )
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_header
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2)[:2] == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            buffered_rows, buffered_bytes = [], 0
            try:
                for record in _records(stream):
                    buffered_rows.append({"file": path, "record": record})
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows)
                        buffered_rows, buffered_bytes = [], 0
            except (EOFError, OSError, ValueError) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error
            if buffered_rows:
                yield pa.RecordBatch.from_pylist(buffered_rows)


def _records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield raw records, splitting by Content-Length since a payload may itself look like a record."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with the WARC version")
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        length_match = _CONTENT_LENGTH.search(b"".join(header_lines))
        if not length_match:
            raise ValueError("a record has no Content-Length")
        yield b"".join([*header_lines, stream.read(int(length_match[1]))])
