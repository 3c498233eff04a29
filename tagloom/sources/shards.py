"""Read exported shard files back as records.

Files are split on the ``setex`` header and validated with built-in expressions. If a key or value
contains line breaks, only the length prefixes identify the record boundaries. Such files, corrupt
files and files with other commands fall back to a sequential Python decoder.
"""

import gzip
import io
import sys
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    when,
)

from tagloom.folders import Folder
from tagloom.functions.columns import evaluate_once
from tagloom.functions.wire import set_command
from tagloom.operators.lookup import Lookup
from tagloom.workspace import materialize

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SETEX_HEADER = "*4\r\n$5\r\nsetex\r\n"
_DECODED_SCHEMA = (
    "file string, record_no bigint, pieces array<binary>, bytes bigint, fault string"
)
_RECORDS_PER_BATCH = 10_000
_MAX_LENGTH_DIGITS = 9


class _FramingError(Exception):
    """Raised when a record violates the wire format. The argument is the error code."""


def read_shard_files(*folders: Folder) -> DataFrame:
    """Read the ``file`` path and compressed ``content`` of each shard file under ``folders``."""
    reader = (
        folders[0].spark.read.format("binaryFile").option("recursiveFileLookup", True)
    )
    files = reader.load([folder.path for folder in folders])
    return files.selectExpr("_metadata.file_path AS file", "content")


def read_shards(*exports: Folder) -> DataFrame:
    """Return one row per record in the exports' shard files.

    Columns: ``file``, ``partition_id``, ``pieces`` (the command and its arguments) and ``fault``
    (a framing error code). A malformed record has null ``pieces`` and carries its ``record_no``
    within the file. Reading resumes at the next line that starts a record.
    """
    irregular = _irregular_files_lookup(_summarize_files(exports))
    records = irregular.join(_split_records(exports), "left_anti", stored=True).filter(
        "bytes > 0"
    )
    records = records.selectExpr(
        "file", "bigint(NULL) record_no", "pieces", "string(NULL) fault"
    )
    if irregular.figures["rows"]:
        records = records.unionByName(
            _read_decoded_records(exports, irregular).drop("bytes")
        )
    return records.withColumn("partition_id", _extract_partition_id())


def describe_files(*exports: Folder) -> DataFrame:
    """Return statistics for each shard file.

    Columns: ``file``, ``partition_id``, the count of valid ``records``, their size in ``bytes``,
    ``faults`` (the framing error count) and ``checksum``. The checksum is the sum of each record's
    CRC-32, excluding its trailing line feed, modulo 2^32.
    """
    summaries = materialize(_summarize_files(exports))
    stats = summaries.filter("is_regular").drop("is_regular")
    irregular = _irregular_files_lookup(summaries)
    if irregular.figures["rows"]:
        framed = r"transform(pieces, piece -> '\r\n$' || octet_length(piece) || '\r\n' || piece)"
        kv = expr(rf"'*' || size(pieces) || array_join({framed}, '') || '\r'")
        decoded = _read_decoded_records(exports, irregular).withColumn("kv", kv)
        stats = stats.unionByName(decoded.groupBy("file").agg(*_file_aggregates()))
    return stats.withColumn("partition_id", _extract_partition_id())


def _extract_partition_id() -> Column:
    return regexp_extract("file", "/partition_id=([0-9]+)/[^/]+$", 1).try_cast("int")


def _split_records(exports: Sequence[Folder]) -> DataFrame:
    """Split files on the ``setex`` header. ``pieces`` is null unless the record is valid."""
    reader = exports[0].spark.read.option("ignoreCorruptFiles", True)
    paths = [export.path for export in exports]
    raw_records = reader.text(
        paths, lineSep=_SETEX_HEADER, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file"),
        concat(lit(_SETEX_HEADER), nullif("value", lit(""))).alias("record"),
        evaluate_once(split("value", "\r\n")).alias("lines"),
    )
    arguments = [get("lines", index) for index in (1, 3, 5)]
    is_valid = col("record") == concat("kv", lit("\n"))
    return raw_records.withColumn("kv", set_command(*arguments)).select(
        "file",
        "kv",
        when(is_valid, array(lit("setex"), *arguments)).alias("pieces"),
        expr("coalesce(octet_length(record), 0L) AS bytes"),
    )


def _file_aggregates() -> list[Column]:
    return [
        count("pieces").alias("records"),
        expr("coalesce(sum(bytes), 0) AS bytes"),
        expr(f"bigint(coalesce(sum(decimal(crc32(kv))), 0) % {2**32}) AS checksum"),
        expr("count_if(pieces IS NULL AND NOT bytes <=> 0) AS faults"),
    ]


def _summarize_files(exports: Sequence[Folder]) -> DataFrame:
    """Compute per-file totals and ``is_regular``, true if the file contains only valid records.

    The text reader stops silently on a corrupt file. To detect this, the bytes read are compared
    with the uncompressed size in the gzip trailer (the last four bytes, little-endian).
    """
    size_hex = " || ".join(
        f"hex(substring(content, {-offset}, 1))" for offset in range(1, 5)
    )
    expected_sizes = read_shard_files(*exports).selectExpr(
        "file", f"try_cast(conv({size_hex}, 16, 10) AS long) n"
    )
    starts_with_header = expr("count_if(bytes = 0) = 1 AS has_head")
    totals = (
        _split_records(exports)
        .groupBy("file")
        .agg(*_file_aggregates(), starts_with_header)
    )
    is_regular = expr(f"(has_head AND faults = 0 AND bytes % {2**32} = n) IS TRUE")
    joined = expected_sizes.join(totals, "file", "left")
    return joined.withColumn("is_regular", is_regular).drop("n", "has_head")


def _irregular_files_lookup(summaries: DataFrame) -> Lookup:
    return Lookup(summaries.filter("NOT is_regular").select("file"), ["file"])


def _read_decoded_records(exports: Sequence[Folder], file_lookup: Lookup) -> DataFrame:
    selected_files = file_lookup.join(
        read_shard_files(*exports), "left_semi", stored=True
    )
    records = selected_files.mapInArrow(_decode_files, _DECODED_SCHEMA)
    return records.withColumn("pieces", col("pieces").cast("array<string>"))


def decode_file(
    content: bytes,
) -> Iterator[tuple[list[bytes] | None, int | None, str | None]]:
    """Yield ``(elements, size, error_code)`` for each record in a gzip file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    resyncing = False
    try:
        while header := stream.readline():
            if resyncing and not header.startswith(b"*"):
                continue
            try:
                yield *_read_record(header, stream), None
                resyncing = False
            except _FramingError as error:
                yield None, None, str(error)
                resyncing = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None, "damaged_file"


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(*batch.columns):
            records, offset = decode_file(content.as_py()), 0
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                elements, sizes, errors = zip(*chunk)
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file, len(chunk)),
                        "record_no": pa.array(
                            range(offset + 1, offset + len(chunk) + 1), pa.int64()
                        ),
                        "pieces": pa.array(elements, pa.list_(pa.binary())),
                        "bytes": pa.array(sizes, pa.int64()),
                        "fault": pa.array(errors, pa.string()),
                    }
                )
                offset += len(chunk)


def _read_record(header: bytes, stream: io.BufferedReader) -> tuple[list[bytes], int]:
    elements, size = [], len(header)
    for _ in range(_parse_length_prefix(header, b"*")):
        if stream.peek(1)[:1] != b"$":
            raise _FramingError("piece_count")
        prefix = stream.readline()
        length = _parse_length_prefix(prefix, b"$")
        element = stream.read(length + 2)
        if element[length:] != b"\r\n":
            raise _FramingError("byte_length")
        elements.append(element[:length])
        size += len(prefix) + len(element)
    return elements, size


def _parse_length_prefix(line: bytes, marker: bytes) -> int:
    if not line.endswith(b"\r\n"):
        raise _FramingError("line_ending")
    digits = line[1:-2]
    if line[:1] != marker or not digits.isdigit() or len(digits) > _MAX_LENGTH_DIGITS:
        raise _FramingError("header")
    return int(digits)
