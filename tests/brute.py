"""Brute-force Python versions of the catalog jobs, used as test oracles.

Written straight from the job definitions with the standard library, so they
share no code or parsing with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq
import regex


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def is_catalog_path(path: str) -> bool:
    rel = "./" + path
    low = rel.lower()
    return low.endswith(".json") and "metadata" not in low and len(rel) != 9


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def decode(content: bytes):
    """(text, reason): reason is None, 'not_utf8' or 'not_json'."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        doc = parse_json(text)
    except ValueError:
        return None, "not_json"
    return doc, None


def catalog_docs(root: str):
    """Yield (path, mtime, size, doc, reason) for every catalog file."""
    for row in load(root, "catalog_files"):
        if not is_catalog_path(row["path"]):
            continue
        doc, reason = decode(row["content"])
        yield row["path"], row["mtime"], row["size"], doc, reason


def envelopes_of(doc):
    if isinstance(doc, dict) and isinstance(doc.get("results"), list):
        return list(enumerate(doc["results"]))
    return []


def all_envelopes(root: str):
    """(path, mtime, pos, envelope) for each envelope of each valid catalog file."""
    out = []
    for path, mtime, _, doc, reason in catalog_docs(root):
        if reason is None:
            for pos, env in envelopes_of(doc):
                out.append((path, mtime, pos, env))
    return out


def sub(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def as_text(v):
    """Scalar as unquoted text; sub-documents as JSON text; None stays None."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v)


def current_envelopes(root: str) -> dict:
    """resource_id -> envelope with the greatest (mtime, path, pos)."""
    best = {}
    for path, mtime, pos, env in all_envelopes(root):
        rid = sub(env, "resource", "id")
        if rid is None:
            continue
        rid = as_text(rid)
        key = (mtime, path, pos)
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, env)
    return {k: v[1] for k, v in best.items()}


def resource_load(root: str) -> list[dict]:
    rows = []
    for rid, env in current_envelopes(root).items():
        rows.append(
            {
                "domain": as_text(sub(env, "metadata", "domain")),
                "resource_id": rid,
                "name": as_text(sub(env, "resource", "name")),
                "description": as_text(sub(env, "resource", "description")),
                "permalink": as_text(sub(env, "permalink")),
                "metadata": sub(env, "metadata"),
                "classification": sub(env, "classification"),
                "owner": sub(env, "owner"),
                "creator": sub(env, "creator"),
                "resource": sub(env, "resource"),
            }
        )
    return rows


def _get(arr, i):
    if not isinstance(arr, list) or i >= len(arr):
        return None
    return as_text(arr[i])


def column_load(root: str) -> list[dict]:
    rows = []
    for rid, env in current_envelopes(root).items():
        r = sub(env, "resource") or {}
        names = r.get("columns_name") if isinstance(r, dict) else None
        if not isinstance(names, list):
            continue
        for i, nm in enumerate(names):
            rows.append(
                {
                    "resource_id": rid,
                    "field_number": i + 1,
                    "field_name": _get(r.get("columns_field_name"), i),
                    "data_type": _get(r.get("columns_datatype"), i),
                    "name": as_text(nm),
                    "description": _get(r.get("columns_description"), i),
                }
            )
    return rows


ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.(\d+))?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def iso_timestamp(text, truncate=False):
    """ISO-8601 text to a naive UTC datetime, or None."""
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micro)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        t = t - sign * off
    if truncate:
        t = t.replace(microsecond=0)
    return t


TOKEN = regex.compile(r"[\p{L}\p{N}\p{Co}]+")


def fold(s: str) -> str:
    out = []
    for ch in s:
        cp = ord(ch)
        if 0x00C0 <= cp <= 0x024F or 0x1E00 <= cp <= 0x1EFF:
            nfd = unicodedata.normalize("NFD", ch)
            if len(nfd) > 1 and nfd[0].isalpha() and all(
                unicodedata.category(c) == "Mn" for c in nfd[1:]
            ):
                ch = nfd[0]
        out.append(ch)
    return "".join(out).lower()


def folded_tokens(text):
    if text is None:
        return []
    return [fold(t) for t in TOKEN.findall(text)]


def highlight(text, terms):
    def wrap(m):
        return f"<b>{m.group(0)}</b>" if fold(m.group(0)) in terms else m.group(0)

    return TOKEN.sub(wrap, text)
