"""Tokenizing, folding and highlighting text as Spark column expressions.

A token is a maximal run of Unicode letters, digits and private-use
characters; everything else (underscore included) separates tokens.  A token
is folded by stripping diacritics from Latin letters and lower-casing it, so
``Café`` and ``cafe`` index and match alike.  Everything here is a built-in
JVM expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_CLASS = r"\p{L}\p{N}\p{Co}"
TOKEN_PATTERN = f"[{TOKEN_CLASS}]+"
# A run is either a token or a maximal stretch of separator characters, so the
# runs of a text concatenate back to exactly that text.
RUN_PATTERN = f"[{TOKEN_CLASS}]+|[^{TOKEN_CLASS}]+"

# Latin letter blocks whose precomposed letters fold to their base letter:
# Latin-1 Supplement, Latin Extended-A and -B, Latin Extended Additional.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


@lru_cache(maxsize=1)
def diacritic_table() -> tuple[str, str]:
    """Return ``(from_chars, to_chars)`` mapping accented Latin letters to their base.

    Built by rule: a letter whose canonical decomposition is one letter
    followed only by combining marks maps to that letter (``é`` to ``e``, ``ǽ`` to ``æ``).  Letters with
    no such decomposition (``ø``, ``ß``, ``ł``) stay as they are.
    """
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            nfd = unicodedata.normalize("NFD", ch)
            if (
                len(nfd) > 1
                and nfd[0].isalpha()
                and all(unicodedata.category(c) == "Mn" for c in nfd[1:])
            ):
                src.append(ch)
                dst.append(nfd[0])
    return "".join(src), "".join(dst)


def fold(col: Column) -> Column:
    """Fold text: strip Latin diacritics, then lower-case."""
    src, dst = diacritic_table()
    return F.lower(F.translate(col, src, dst))


def fold_py(text: str) -> str:
    """Python twin of :func:`fold`, for folding parameters on the driver."""
    src, dst = diacritic_table()
    return text.translate(str.maketrans(src, dst)).lower()


def tokens(col: Column) -> Column:
    """Array of the tokens of ``col`` in order, as written."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def folded_tokens(col: Column) -> Column:
    """Array of the folded tokens of ``col`` in order; position i is token i.

    ASCII text is folded as a whole.  Other text is folded token by token, since
    some letters turn lower case by what stands beside them.
    """
    is_ascii = F.octet_length(col) == F.char_length(col)
    return F.when(is_ascii, tokens(F.lower(col))).otherwise(F.transform(tokens(col), fold))


def term_key(col: Column) -> Column:
    """A search term's folded tokens joined by one space ('' when it has none)."""
    return F.array_join(folded_tokens(col), " ")


def fold_term_py(term: str) -> list[str]:
    """Folded tokens of a search term, computed on the driver for a parameter."""
    import regex

    return [fold_py(t) for t in regex.findall(r"[\p{L}\p{N}\p{Co}]+", term)]


def highlight(text: Column, terms: Column, open_tag: str = "<b>", close_tag: str = "</b>") -> Column:
    """Wrap each token of ``text`` whose folded form is in the array ``terms``.

    The text is split into alternating token and separator runs, matching runs
    are wrapped, and the runs are joined again, so every other character is
    kept exactly as written.
    """
    runs = F.regexp_extract_all(text, F.lit(RUN_PATTERN), 0)
    wrapped = F.transform(
        runs,
        lambda r: F.when(
            F.array_contains(terms, fold(r)), F.concat(F.lit(open_tag), r, F.lit(close_tag))
        ).otherwise(r),
    )
    return F.array_join(wrapped, "")
