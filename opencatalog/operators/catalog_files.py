"""From raw catalog files to envelopes.

A catalog file is one portal's catalog page: a JSON object whose ``results``
array holds one envelope per published resource.  Files are single,
unsplittable rows, so every step here is a narrow per-row transformation; the
only shuffles come later, when envelopes are grouped by resource id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opencatalog.functions.json import (
    CATALOG_PAGE_TEXT,
    ENVELOPE_PAGE,
    ENVELOPE_TEXT,
    LENIENT_JSON,
    compute_once,
    is_one_value,
    parse_document,
)


def is_catalog_path(path: Column) -> Column:
    """Name rule for catalog files, applied to the root-relative path.

    ``./<path>`` must end in ``.json`` and contain no ``metadata`` (ASCII case
    ignored) and must not be 9 characters long.
    """
    rel = F.concat(F.lit("./"), path)
    return rel.ilike("%.json") & ~rel.ilike("%metadata%") & (F.length(rel) != 9)


def select_catalog_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Keep the rows of a file listing that are catalog files."""
    return files.filter(is_catalog_path(F.col(path_col)))


def rejection_reason(content: Column) -> Column:
    """'not_utf8', 'not_json' or NULL (valid: UTF-8 text holding exactly one JSON value)."""
    text = content.cast("string")
    utf8 = F.is_valid_utf8(text)
    # Only validity is needed: parsing against a schema with no fields makes the
    # parser check well-formedness without materialising anything; the rare
    # valid documents that are not objects are told apart by a second parse.
    _, well_formed = parse_document(F.when(utf8, text), StructType())
    return F.when(~utf8, F.lit("not_utf8")).when(~well_formed & ~is_one_value(text), F.lit("not_json"))


def catalog_rejects(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Catalog files that cannot be shredded, with the reason.

    Columns: path, mtime, size, reason.  A valid document without a usable
    results array is not a reject; it only yields no envelopes.
    """
    cat = select_catalog_files(files)
    return compute_once(cat, ["path", "mtime", "size"], reason=rejection_reason(F.col(content_col))).filter(
        F.col("reason").isNotNull()
    )


def parse_catalog_pages(
    files: DataFrame, content_col: str = "content", page_schema: StructType = CATALOG_PAGE_TEXT
) -> DataFrame:
    """Catalog files with their parsed ``results`` array (other columns kept).

    Each file is decoded and parsed exactly once.  ``results`` is NULL for a
    file that is not UTF-8, not well-formed JSON, or has no results array, so
    such files yield no envelopes.
    """
    text = F.col(content_col).cast("string")
    keep = [c for c in files.columns if c != content_col]
    page, valid = parse_document(F.when(F.is_valid_utf8(text), text), page_schema)
    return compute_once(files, keep, results=F.when(valid, page["results"]))


def explode_results(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``results`` with its position from 0 as ``pos``.

    A missing or empty results array yields no rows.
    """
    keep = keep if keep is not None else ["path", "mtime"]
    return pages.select(*keep, F.posexplode("results").alias("pos", "element"))


def catalog_envelopes(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Every envelope of every valid catalog file, as JSON text.

    Columns: path, mtime, pos, envelope.
    """
    pages = parse_catalog_pages(select_catalog_files(files), content_col)
    return explode_results(pages).withColumnRenamed("element", "envelope")



def parse_envelopes(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Every envelope of the valid catalog files, split into sub-document texts.

    Columns: the file columns other than the content, pos, and ENVELOPE_TEXT's
    fields (resource, classification, metadata, permalink, link, owner,
    creator).  Pages are parsed straight into envelope parts in one pass.  A
    page that this typed parse rejects - malformed, or valid JSON whose
    results hold a value that is not an object - is parsed again with its
    envelopes as plain JSON text, so one odd element never hides the others;
    such pages are rare, and only they pay for the second parse.
    """
    cat = select_catalog_files(files)
    text = F.col(content_col).cast("string")
    utf8_text = F.when(F.is_valid_utf8(text), text)
    keep = [c for c in cat.columns if c != content_col]
    page, valid = parse_document(utf8_text, ENVELOPE_PAGE)
    parsed = compute_once(cat, [*keep, content_col], _ok=valid, _results=page["results"])
    retry, retry_ok = parse_document(utf8_text, CATALOG_PAGE_TEXT)
    from_text = F.transform(retry["results"], lambda s: F.from_json(s, ENVELOPE_TEXT, LENIENT_JSON))
    elements = F.when(F.col("_ok"), F.col("_results")).otherwise(F.when(retry_ok, from_text))
    pages = compute_once(parsed, keep, _els=elements)
    exploded = pages.select(*keep, F.posexplode("_els").alias("pos", "_e"))
    return exploded.select(*keep, "pos", *[F.col(f"_e.{f.name}").alias(f.name) for f in ENVELOPE_TEXT.fields])
