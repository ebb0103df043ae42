"""Decode files on executors with standard parsers, preserving the original values.

Spark's readers take paths rather than binary columns, normalize JSON numbers (87.50 becomes 87.5) and
fail a whole scan on one corrupt file. Each format therefore has one parser here, for files of any size.
The parsers stream one batch of records at a time, and CSV and Parquet files can be read by byte range.
"""

import csv
import io
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, zip_longest
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_METADATA_ROW_NO = 0
WHOLE_FILE_RANGE = range(2**62)
SHEET_RECORDS = 10_000
JSON_READ_CHARS = 1 << 20
# The csv module treats a lone carriage return as a line ending. This code point never occurs in decoded text.
_CARRIAGE_RETURN_PLACEHOLDER = chr(0xD800)
_JSON_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")


class CutRecord(ValueError):
    """A CSV byte range ends inside a quoted field, so the next range does not start on a record boundary."""


class StorageError(Exception):
    """A storage failure unrelated to the file's content. It fails the task so that Spark retries it."""


@dataclass
class ColumnBatch:
    """A batch of records as string columns, with the field names seen in the file so far."""

    header: list[str | None]
    columns: dict[str, pa.StringArray]
    records: int


def decode_csv(
    stream: BinaryIO, part: range = WHOLE_FILE_RANGE
) -> Iterator[ColumnBatch]:
    """Decode UTF-8 CSV with a header row. Empty and missing fields are null; fields beyond the header are ignored."""
    names = next(_iter_csv_records(stream, WHOLE_FILE_RANGE.stop), None)
    if names is None:
        raise ValueError("the file has no header")
    if part.start > stream.tell():
        stream.seek(part.start - 1)
        stream.readline()
    header = [name or None for name in names]
    for records in _batch_records(_iter_csv_records(stream, part.stop)):
        raw_columns = [
            pa.array(column[1:], pa.string())
            for column in islice(zip_longest(names, *records), len(names))
        ]
        nullable_columns = (
            pc.if_else(pc.binary_length(column).cast(pa.bool_()), column, None)
            for column in raw_columns
        )
        yield ColumnBatch(
            header, _first_column_by_name(header, nullable_columns), len(records)
        )


def decode_json(
    stream: BinaryIO, part: range = WHOLE_FILE_RANGE
) -> Iterator[ColumnBatch]:
    """Decode a whole JSON object or array of objects, ignoring ``part``. Numbers and booleans keep their source text."""
    header = {}
    for objects in _batch_records(_StreamingJsonReader(stream).objects()):
        names = dict.fromkeys(chain.from_iterable(objects))
        # An escape may produce a lone surrogate. Raise here so only this file fails, not the whole batch.
        "".join(names).encode()
        header |= names
        columns = {
            name: _json_to_strings([obj.get(name) for obj in objects]) for name in names
        }
        yield ColumnBatch(list(header), columns, len(objects))


def decode_parquet(
    stream: BinaryIO, part: range = WHOLE_FILE_RANGE
) -> Iterator[ColumnBatch]:
    """Decode Parquet to strings using its own schema. Row groups are assigned to byte ranges proportionally."""
    file_size = stream.seek(0, io.SEEK_END)
    parquet_file = pq.ParquetFile(stream)
    header = parquet_file.schema_arrow.names
    yield ColumnBatch(header, {}, 0)
    for row_group in range(parquet_file.num_row_groups):
        if row_group * file_size // parquet_file.num_row_groups in part:
            for batch in parquet_file.iter_batches(
                SHEET_RECORDS, [row_group], use_threads=False
            ):
                yield ColumnBatch(
                    header,
                    _first_column_by_name(
                        header, map(_arrow_to_strings, batch.columns)
                    ),
                    batch.num_rows,
                )


DECODERS = {"csv": decode_csv, "json": decode_json, "parquet": decode_parquet}


def open_file(uri: str) -> BinaryIO:
    return io.BufferedReader(_StoredFile(uri), 1 << 20)


class _StoredFile(io.RawIOBase):
    """A file wrapper that distinguishes storage errors from parser errors, since both can be an ``OSError``."""

    def __init__(self, uri: str) -> None:
        file_system, path = FileSystem.from_uri(uri)
        self._file = self._ask_store(file_system.open_input_file, path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        return self._ask_store(self._file.readinto, buffer)

    @staticmethod
    def _ask_store(operation: Callable, argument: object):
        try:
            return operation(argument)
        except (FileNotFoundError, PermissionError):
            raise
        except OSError as error:
            raise StorageError(error) from error


def decode_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode each input into one row per record, followed by a metadata row numbered ``FILE_METADATA_ROW_NO``.

    An input is either a ``body`` or the byte range ``begin`` to ``end`` of the file at ``uri``. A failed
    body yields no records; a range may yield some before it fails. ``fields`` become top-level columns,
    and all other fields go into the ``extra_fields`` map.
    """
    for batch in batches:
        buffer = []
        buffered_rows = 0
        files = batch.to_pylist()
        for file in files:
            for record_batch in _decode_file(file, schema, fields):
                buffer.append(record_batch)
                buffered_rows += len(record_batch)
                if buffered_rows >= SHEET_RECORDS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        yield pa.concat_batches([*buffer, pa.RecordBatch.from_pylist(files, schema)])


def _decode_file(
    file: dict, schema: pa.Schema, fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the records of one input, updating ``file`` in place with its header and record count, or its error."""
    file.update(row_no=FILE_METADATA_ROW_NO, records=0)
    try:
        if file["file_format"] not in DECODERS:
            raise ValueError("unsupported file format")
        decoder = DECODERS[file["file_format"]]
        has_body = "body" in file
        with io.BytesIO(file["body"]) if has_body else open_file(file["uri"]) as stream:
            for batch in (
                list(decoder(stream))
                if has_body
                else decoder(stream, range(file["begin"], file["end"]))
            ):
                if batch.records:
                    yield _to_record_batch(file, batch, schema, fields)
                file.update(
                    header_fields=batch.header, records=file["records"] + batch.records
                )
    except (
        ValueError,
        OverflowError,
        RecursionError,
        OSError,
        csv.Error,
        pa.ArrowException,
    ) as error:
        if isinstance(error, MemoryError):
            raise
        file.update(
            header_fields=None,
            error_type=type(error).__name__,
            error_message=str(error),
        )


def _to_record_batch(
    file: dict, batch: ColumnBatch, schema: pa.Schema, fields: Sequence[str]
) -> pa.RecordBatch:
    num_rows = batch.records
    columns = {name: batch.columns[name] for name in fields if name in batch.columns}
    columns |= {
        name: np.full(num_rows, file[name])
        for name in ("file_id", "begin")
        if name in file
    }
    columns["row_no"] = np.arange(1, num_rows + 1) + file["records"]
    if extra_columns := {
        name: values for name, values in batch.columns.items() if name not in fields
    }:
        row_indices, key_indices = np.divmod(
            np.arange(num_rows * len(extra_columns)), len(extra_columns)
        )
        offsets = np.arange(num_rows + 1, dtype=np.int32) * len(extra_columns)
        values = pa.concat_arrays(list(extra_columns.values())).take(
            key_indices * num_rows + row_indices
        )
        columns["extra_fields"] = pa.MapArray.from_arrays(
            offsets, pa.array(list(extra_columns)).take(key_indices), values
        )
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(num_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _batch_records(records: Iterator) -> Iterator[list]:
    """Yield records in batches. At least one batch is yielded, even if it is empty."""
    yield list(islice(records, SHEET_RECORDS))
    while batch := list(islice(records, SHEET_RECORDS)):
        yield batch


def _iter_csv_records(stream: BinaryIO, end: int) -> Iterator[list[str]]:
    """Yield the CSV records on lines that start between the stream's current position and ``end``."""
    is_truncated = False

    def iter_lines() -> Iterator[str]:
        nonlocal is_truncated
        position = stream.tell()
        while position < end and (line := stream.readline()):
            text = line.decode("utf-8" if position else "utf-8-sig")
            position += len(line)
            yield (
                re.sub(r"\r(?!\n)", _CARRIAGE_RETURN_PLACEHOLDER, text)
                if text.count("\r") > text.endswith("\r\n")
                else text
            )
        is_truncated = bool(stream.read(1))

    csv.field_size_limit(2**31 - 1)
    for record in filter(None, csv.reader(iter_lines())):
        # The reader only reads past the last line before returning a record if that record is incomplete.
        if is_truncated:
            raise CutRecord("a quoted field runs past the end of the range")
        has_placeholder = _CARRIAGE_RETURN_PLACEHOLDER in "".join(record)
        yield (
            [value.replace(_CARRIAGE_RETURN_PLACEHOLDER, "\r") for value in record]
            if has_placeholder
            else record
        )


class _StreamingJsonReader:
    """An incremental reader that passes one top-level array element at a time to the standard JSON parser."""

    def __init__(self, stream: BinaryIO) -> None:
        self._source = io.TextIOWrapper(stream, "utf-8-sig", newline="")
        self._parser = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_constant
        )
        self._text, self._at = "", 0

    def objects(self) -> Iterator[dict]:
        if not self._skip("["):
            yield self._object()
        elif not self._skip("]"):
            yield self._object()
            while self._skip(","):
                yield self._object()
            if not self._skip("]"):
                raise ValueError("the array is not closed")
        if self._next_character():
            raise ValueError("there is more after the document")

    def _object(self) -> dict:
        if self._next_character() != "{":
            raise ValueError(
                "the document is neither an object nor an array of objects"
            )
        while True:
            try:
                value, self._at = self._parser.raw_decode(self._text, self._at)
                return value
            except json.JSONDecodeError as error:
                may_be_incomplete = (
                    error.msg.startswith("Unterminated")
                    or len(self._text) - error.pos < 16
                )
                if not may_be_incomplete or not self._read_more():
                    raise ValueError(error.msg) from None

    def _skip(self, character: str) -> bool:
        found = self._next_character() == character
        self._at += found
        return found

    def _next_character(self) -> str:
        while not (match := _JSON_NON_WHITESPACE.search(self._text, self._at)):
            self._at = len(self._text)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def _read_more(self) -> bool:
        chunk = self._source.read(max(JSON_READ_CHARS, len(self._text) - self._at))
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)


def _first_column_by_name(
    names: Sequence[str | None], columns: Iterable[pa.Array]
) -> dict[str, pa.Array]:
    columns_by_name: dict[str, pa.Array] = {}
    for name, column in zip(names, columns):
        if name is not None:
            columns_by_name.setdefault(name, column)
    return columns_by_name


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _json_to_strings(values: list) -> pa.StringArray:
    if not {str, type(None)} >= set(map(type, values)):
        values = [
            v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False)
            for v in values
        ]
    return pa.array(values, pa.string())


def _arrow_to_strings(column: pa.Array) -> pa.StringArray:
    if pa.types.is_decimal(column.type) and column.type.scale > 6:
        # Arrow would format very small decimals in scientific notation.
        return pa.array(
            [None if value is None else f"{value:f}" for value in column.to_pylist()],
            pa.string(),
        )
    try:
        strings = column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if value is None else str(value) for value in column.to_pylist()],
            pa.string(),
        )
    strings.validate(full=True)
    return strings
