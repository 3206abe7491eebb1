"""Loading one very large delimited file with many tasks.

Whether a line end ends a record depends on every quote before it.  So tasks
first read a part of the file each, from one line end to another, and tell for
both cases - it begins inside a quoted cell or not - how it ends and how many
records begin in it.  These few numbers, put together in order, settle every
part's case and first record number; then tasks read the parts again and cut the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opencatalog.functions.delimited import split_records
from opencatalog.sources.folders import file_system

PART_BYTES = 32 << 20
READ_BYTES = 1 << 20
# The rest of a quoted cell with the quote that closes it.
REST_OF_CELL = re.compile(rb'[^"]*(?:""[^"]*)*"(?!")')


def _marks(separator: str) -> re.Pattern[bytes]:
    """Line ends outside of quoted cells; a quoted cell is passed over, up to the end if it isn't closed."""
    before = re.escape(separator.encode())
    return re.compile(rb'(?:(?<=[\n' + before + rb'])|(?<![\s\S]))"[^"]*(?:""[^"]*)*(?P<closed>"(?!")|\Z)|\n')


def _part(file: pa.NativeFile, start: int, end: int, size: int) -> bytes:
    """The bytes from the first line that begins at or after ``start`` up to the first that begins at or after ``end``."""
    if start:
        file.seek(start - 1)
        while (ahead := file.read(READ_BYTES)) and b"\n" not in ahead:
            pass
        start = file.tell() - len(ahead) + ahead.find(b"\n") + 1 if ahead else size
    if start >= end:
        return b""
    file.seek(start)
    data = file.read(end - start)
    return data if data.endswith(b"\n") else data + _next_line(file)


def _next_line(file: pa.NativeFile) -> bytes:
    """The bytes up to the next line end, after which the file stands."""
    begin, out = file.tell(), []
    while (ahead := file.read(READ_BYTES)):
        at = ahead.find(b"\n")
        out.append(ahead if at < 0 else ahead[: at + 1])
        if at >= 0:
            break
    line = b"".join(out)
    file.seek(begin + len(line))
    return line


def _first_record(data: bytes, inside: bool, marks: re.Pattern[bytes]) -> tuple[int, bool, int]:
    """(where the first record begins, whether the data ends inside a quoted cell, records that begin in it)."""
    start, position = (-1, 0) if inside else (0, 0)
    if inside:
        rest = REST_OF_CELL.match(data)
        if not rest:
            return len(data), True, 0
        position = rest.end()
    records, open_cell = int(not inside and len(data) > 0), False
    for m in marks.finditer(data, position):
        if m[0] == b"\n":
            start = m.end() if start < 0 else start
            records += m.end() < len(data)
        elif not m["closed"]:
            open_cell = True
    return (len(data) if start < 0 else start), open_cell, records


def read_large_file(spark: SparkSession, path: str, separator: str = ",", part_bytes: int = PART_BYTES) -> DataFrame:
    """(record, cells) of every record in file order, the header being record 0.

    Rules are those of ``split_records``, for cells that hold quotes only when
    quoted.  A task holds one part, and the rest of a record that goes on after it.
    """
    system, place = file_system(path)
    size = system.get_file_info(place).size
    marks = _marks(separator)
    parts = spark.range(0, -(-size // part_bytes), 1, max(1, -(-size // part_bytes)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, place = file_system(path)
        with system.open_input_file(place) as file:
            for number in (n for batch in batches for n in batch["id"]):
                data = _part(file, number * part_bytes, min((number + 1) * part_bytes, size), size)
                rows = [_first_record(data, inside, marks)[1:] if data else (inside, 0) for inside in (False, True)]
                yield pd.DataFrame([(number, *rows[0], *rows[1])])

    # One short row for each part of the file.
    found = parts.mapInPandas(measure, "id bigint, open_outside boolean, n_outside bigint, open_inside boolean, n_inside bigint").collect()
    inside, record, begins = False, 0, []
    for r in sorted(found):
        begins.append((r["id"], inside, record))
        inside, record = (r["open_inside"], record + r["n_inside"]) if inside else (r["open_outside"], record + r["n_outside"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, place = file_system(path)
        with system.open_input_file(place) as file:
            for row in (r for batch in batches for r in batch.itertuples()):
                end = min((row.id + 1) * part_bytes, size)
                data = _part(file, row.id * part_bytes, end, size)
                if not data:
                    continue
                first, is_open, n = _first_record(data, row.inside, marks)
                if not n:
                    continue
                data = [data[first:]]
                while is_open and (more := _next_line(file)):
                    data.append(more)
                    is_open = _first_record(more, True, marks)[1]
                text = b"".join(data).decode("utf-8", errors="replace")
                chunk: list[tuple[int, list[str | None]]] = []
                for i, record in enumerate(split_records(text, separator)):
                    chunk.append((row.record + i, record))
                    if len(chunk) == 1000:
                        yield pd.DataFrame(chunk, columns=["record", "cells"])
                        chunk = []
                yield pd.DataFrame(chunk, columns=["record", "cells"])

    dealt = spark.createDataFrame(begins, "id bigint, inside boolean, record bigint").repartition(max(1, len(begins)), "id")
    return dealt.mapInPandas(cut, "record bigint, cells array<string>")



def header(path: str, separator: str = ",") -> list[str | None]:
    """The cells of a file's first record."""
    system, place = file_system(path)
    with system.open_input_file(place) as file:
        data = _next_line(file)
        is_open = _first_record(data, False, _marks(separator))[1]
        while is_open and (more := _next_line(file)):
            data += more
            is_open = _first_record(more, True, _marks(separator))[1]
    return next(iter(split_records(data.decode("utf-8", errors="replace"), separator)), [])
