"""Executor-side parsing of a single CSV block: find record boundaries and split the records into fields.

A record ends at an unquoted LF or CRLF. Any other CR is treated as data. A task holds its block plus one extra record
in memory; to find the end of that record, it reads ahead in chunks and discards them.
"""

import codecs
import io
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

# A record that overflows its block by more than this is far more likely caused by two stray quotes than a real value.
MAX_RECORD_OVERFLOW_BYTES = 256 << 20
READ_AHEAD_BYTES = 64 << 10

_RECORD_TYPE = pa.list_(pa.binary())
_RECORDS_PER_RETRY = 512

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTE_OR_QUOTED = rb'(?<=[^,\n])"|"[^"]*+(?:""[^"]*+)*+"'
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE_OR_QUOTED)
_ONE_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTE_OR_QUOTED)
_FIELD = re.compile(rb',(?:"([^"]*+(?:""[^"]*+)*+)")?([^,]*+)')
_BLANK_LINE = re.compile(rb"\n\r?\n")


class UnparsedRecord(NamedTuple):
    """Byte range and leading bytes of a record that has an unterminated quote or exceeds the overflow limit."""

    byte_start: int
    byte_end: int
    beginning: bytes


def read_block(stream: io.BufferedIOBase, start: int, end: int) -> tuple[int, bytes]:
    """Return a block's offset and bytes, shifting its boundaries past any quotes so the previous block is not needed."""
    start = _find_block_boundary(stream, start)
    end = _find_block_boundary(stream, end)
    stream.seek(start)
    return start, stream.read(end - start)


def ends_in_quotes(block: bytes, starts_in_quotes: bool) -> bool:
    """Return whether the block ends inside a quoted field."""
    text = b'"' + block if starts_in_quotes else block
    return b'"' in text and _BALANCED_QUOTES.match(text).end() < len(text)


def parse_block_records(
    stream: io.BufferedIOBase,
    start: int,
    end: int,
    starts_in_quotes: bool,
    n_fields: int,
) -> tuple[pa.Array, UnparsedRecord | None]:
    """Return the binary fields of the records that start in a block, plus the last record if it cannot be parsed."""
    offset, text = read_block(stream, start, end)
    block_end = offset + len(text)
    if offset > _find_block_boundary(stream, 0) and (
        starts_in_quotes or _read(stream, offset - 1, 1) != b"\n"
    ):
        # Skip the leading partial record, which belongs to an earlier block.
        text = text[_find_record_end(text, starts_in_quotes) or len(text) :]
    in_quotes = ends_in_quotes(text, False)
    if not text or (text.endswith(b"\n") and not in_quotes):
        return _parse_records(text, n_fields), None

    last_end, quotes_closed = _scan_to_record_end(stream, block_end, in_quotes)
    if quotes_closed and last_end - block_end <= MAX_RECORD_OVERFLOW_BYTES:
        return (
            _parse_records(
                text + _read(stream, block_end, last_end - block_end), n_fields
            ),
            None,
        )
    *complete_records, partial_record = _split_records(text)
    last_start = block_end - len(partial_record)
    unparsed = UnparsedRecord(
        last_start, last_end, _read(stream, last_start, READ_AHEAD_BYTES)
    )
    return (
        pa.concat_arrays(
            [
                _parse_records(b"".join(complete_records), n_fields),
                pa.array([[]], _RECORD_TYPE),
            ]
        ),
        unparsed,
    )


def _read(stream: io.BufferedIOBase, offset: int, n_bytes: int) -> bytes:
    stream.seek(offset)
    return stream.read(n_bytes)


def _find_block_boundary(stream: io.BufferedIOBase, offset: int) -> int:
    """Return the actual block boundary for a nominal offset. The first block starts after any byte order mark."""
    bom_length = len(codecs.BOM_UTF8)
    if offset <= bom_length and _read(stream, 0, bom_length) == codecs.BOM_UTF8:
        return bom_length
    offset = stream.seek(min(offset, stream.seek(0, io.SEEK_END)))
    while offset and stream.read(1) == b'"':
        offset += 1
    return offset


def _find_record_end(block: bytes, starts_in_quotes: bool) -> int | None:
    """Return the end offset of the block's first, possibly partial, record, or None if it continues past the block."""
    match = _ONE_RECORD.match(b'"' + block if starts_in_quotes else block)
    return match.end() - starts_in_quotes if match else None


def _scan_to_record_end(
    stream: io.BufferedIOBase, start: int, in_quotes: bool
) -> tuple[int, bool]:
    """Read ahead and return the current record's end offset and whether its quotes are closed."""
    while True:
        start, chunk = read_block(stream, start, start + READ_AHEAD_BYTES)
        if not chunk:
            return start, not in_quotes
        if record_end := _find_record_end(chunk, in_quotes):
            return start + record_end, True
        start = start + len(chunk)
        in_quotes = ends_in_quotes(chunk, in_quotes)


def _split_records(text: bytes) -> list[bytes]:
    """Split text into records, keeping line endings. The last item is the remainder after the last complete record."""
    records, offset = [], 0
    while match := _ONE_RECORD.match(text, offset):
        records.append(match[0])
        offset = match.end()
    return [*records, text[offset:]]


def _parse_records(text: bytes, n_fields: int) -> pa.Array:
    """Parse records with Arrow for speed, falling back to Python only for the small batches Arrow cannot handle."""
    if (fields := _try_parse_with_arrow(text, n_fields)) is not None:
        return fields
    records, arrays = _split_records(text), []
    for batch_start in range(0, len(records), _RECORDS_PER_RETRY):
        batch = records[batch_start : batch_start + _RECORDS_PER_RETRY]
        fields = _try_parse_with_arrow(b"".join(batch), n_fields)
        arrays.append(
            pa.array(
                [_parse_fields(record) for record in batch if record], _RECORD_TYPE
            )
            if fields is None
            else fields
        )
    return pa.concat_arrays(arrays)


def _try_parse_with_arrow(text: bytes, n_fields: int) -> pa.Array | None:
    """Parse with Arrow, or return None if a record does not have `n_fields` fields or Arrow would alter the data.

    Arrow ends a record at a bare CR, drops a leading byte order mark, and pads blank lines with empty fields.
    """
    if text.startswith(codecs.BOM_UTF8) or (
        b"\r" in text and text.count(b"\r") > text.count(b"\r\n")
    ):
        return None
    names = [str(index) for index in range(n_fields)]
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(text),
            arrow_csv.ReadOptions(
                column_names=names, use_threads=False, block_size=len(text) + 1
            ),
            arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.binary())),
        )
    except pa.ArrowInvalid:
        return None
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    has_empty_record = (
        not pc.binary_length(column_major)
        .to_numpy()
        .reshape(n_fields, -1)
        .any(axis=0)
        .all()
    )
    if has_empty_record and _BLANK_LINE.search(b"\n" + text):
        return None
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(n_fields, -1).T.ravel()
    )
    return pa.FixedSizeListArray.from_arrays(row_major, n_fields).cast(_RECORD_TYPE)


def _parse_fields(record: bytes) -> list[bytes]:
    """Split one record into fields. A blank line has no fields."""
    line = record[:-1].removesuffix(b"\r") if record.endswith(b"\n") else record
    return (
        [
            quoted.replace(b'""', b'"') + unquoted
            for quoted, unquoted in _FIELD.findall(b"," + line)
        ]
        if line
        else []
    )
