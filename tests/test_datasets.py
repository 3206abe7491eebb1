"""Delimited dataset jobs against a brute-force reader written from the file rules."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import brute
import pytest

from opencatalog.functions.delimited import split_records

NAME = re.compile(r"(^|/)[a-z0-9]{4}-[a-z0-9]{4}\.(tsv|csv)$")


def read_records(text: str, sep: str):
    """Character-by-character reader: LF or CRLF ends a record outside quotes."""
    recs, rec, cell, i, n = [], [], [], 0, len(text)
    quoted = False
    at_start = True
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cell.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cell.append(ch)
            i += 1
            continue
        if at_start and ch == '"':
            quoted, at_start = True, False
            i += 1
            continue
        at_start = False
        if ch == sep:
            rec.append("".join(cell))
            cell, at_start = [], True
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            rec.append("".join(cell))
            recs.append(rec)
            rec, cell, at_start = [], [], True
            if ch == "\r":
                i += 1
        else:
            cell.append(ch)
        i += 1
    if cell or rec or not at_start:
        rec.append("".join(cell))
        recs.append(rec)
    return [[c if c != "" else None for c in r] for r in recs]


def registered(root):
    out = {}
    for r in brute.load(root, "dataset_files"):
        if NAME.search(r["path"]):
            sep = "\t" if r["path"].endswith(".tsv") else ","
            out[r["path"]] = read_records(r["content"].decode("utf-8", errors="replace"), sep)
    return out


def cell_type(v):
    if v is None:
        return "null"
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
        return "text"
    try:
        d = Decimal(v)
    except InvalidOperation:
        return "text"
    if d == d.to_integral_value() and -(2**63) <= d <= 2**63 - 1:
        return "integer"
    return "real"


@pytest.mark.parametrize(
    "text,sep,want",
    [
        ('a,b\r\n1,"x, ""y"""\n', ",", [["a", "b"], ["1", 'x, "y"']]),
        ('a\tb\n"multi\nline"\t\n\n', "\t", [["a", "b"], ["multi\nline", None], [None]]),
        ("h\nx\ry\n", "\t", [["h"], ["x\ry"]]),
        ('h,i\n"",2', ",", [["h", "i"], [None, "2"]]),
        ("", ",", []),
    ],
)
def test_split_records_rules(text, sep, want):
    assert list(split_records(text, sep)) == want
    assert read_records(text, sep) == want


def test_cell_type_rules(spark):
    from pyspark.sql import functions as F

    from opencatalog.functions.cells import cell_type as spark_cell_type

    vals = [None, "007", "1.0", "1.5", "NaN", "1d", "1,000", "1e3", "-2", ".5", "9223372036854775808", " 1", "1."]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(spark_cell_type(F.col("v"))).collect()]
    assert got == [cell_type(v) for v in vals]
    assert got[:7] == ["null", "integer", "integer", "real", "text", "text", "text"]
