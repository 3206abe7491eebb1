"""Splitting delimited text (CSV or TSV) into records and cells.

This is the per-file helper that Spark runs inside tasks: a file's bytes are
one cell, so its records can only be found by reading it from the start.

Rules: records end at LF or CRLF outside quotes; cells split at the
separator; a cell that starts with ``"`` runs to the closing quote, a doubled
quote standing for one; a final line end adds no record; an empty cell,
quoted or not, is None.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

csv.field_size_limit(sys.maxsize)

_LONE_CR = re.compile(r"\r(?!\n)")


def _csv_records(text: str, sep: str) -> Iterator[list[str | None]]:
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True, strict=False)
    for rec in reader:
        yield [c if c != "" else None for c in rec] if rec else [None]


def _scan_records(text: str, sep: str) -> Iterator[list[str | None]]:
    """Character scanner used when the text holds a carriage return outside CRLF."""
    i, n = 0, len(text)
    rec: list[str | None] = []
    while i < n:
        if text[i] == '"':
            j = i + 1
            buf = []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            k = j
            while k < n and text[k] not in (sep, "\n"):
                k += 1
            tail = text[j:k]
            if tail.endswith("\r") and k < n and text[k] == "\n":
                tail = tail[:-1]
            cell = "".join(buf) + tail
        else:
            k = i
            while k < n and text[k] not in (sep, "\n"):
                k += 1
            cell = text[i:k]
            if cell.endswith("\r") and k < n and text[k] == "\n":
                cell = cell[:-1]
        rec.append(cell if cell != "" else None)
        if k < n and text[k] == sep:
            i = k + 1
            if i == n:
                rec.append(None)
            continue
        yield rec
        rec = []
        i = k + 1
    if rec:
        yield rec


def split_records(text: str, sep: str) -> Iterator[list[str | None]]:
    """Records of ``text``, each a list of cells (None for an empty cell)."""
    if not text:
        return iter(())
    if _LONE_CR.search(text):
        return _scan_records(text, sep)
    return _csv_records(text, sep)
