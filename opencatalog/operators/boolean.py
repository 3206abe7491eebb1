"""Boolean search expressions over the column postings.

Queries are built from Python objects rather than parsed from text::

    (Term("permit") & ~Term("denied")) | Near("water", "main", 3) | Term("hydrant", field="name")

``Term`` matches rows with a folded token in a field (any indexed field when
``field`` is None), ``Near`` two tokens at most ``distance`` positions apart
in the same field, and ``&``, ``|`` and ``~`` combine matches.  An
expression is evaluated over a postings table as set operations on row keys:
a term is a filter on ``term`` (row groups skipped when the postings are
stored sorted by term), AND is a semi join, OR a distinct union and NOT an
anti join against all row keys.  :meth:`Expr.predicate` gives the same
query as a per-row predicate over folded token arrays, used to cross-check
and to search tables that have no index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.functions.text import fold_term_py


class Expr:
    """A boolean search expression."""

    def __and__(self, other: Expr) -> Expr:
        return And(self, other)

    def __or__(self, other: Expr) -> Expr:
        return Or(self, other)

    def __invert__(self) -> Expr:
        return Not(self)

    def keys(self, postings: DataFrame, all_keys: DataFrame, key: list[str]) -> DataFrame:
        raise NotImplementedError

    def predicate(self, fields: dict[str, Column]) -> Column:
        raise NotImplementedError


def _one_token(text: str) -> str:
    toks = fold_term_py(text)
    if len(toks) != 1:
        raise ValueError(f"a search term must be one token: {text!r}")
    return toks[0]


@dataclass(frozen=True)
class Term(Expr):
    text: str
    field: str | None = None

    def keys(self, postings, all_keys, key):
        hits = postings.filter(F.col("term") == _one_token(self.text))
        if self.field:
            hits = hits.filter(F.col("field") == self.field)
        return hits.select(*key).distinct()

    def predicate(self, fields):
        t = F.lit(_one_token(self.text))
        cols = [fields[self.field]] if self.field else list(fields.values())
        return F.coalesce(F.exists(F.array(*[F.array_contains(c, t) for c in cols]), lambda x: x), F.lit(False))


@dataclass(frozen=True)
class Near(Expr):
    left: str
    right: str
    distance: int = 10
    field: str | None = None

    def keys(self, postings, all_keys, key):
        a, b = _one_token(self.left), _one_token(self.right)
        pa = postings.filter(F.col("term") == a).select(*key, "field", F.col("positions").alias("_pa"))
        pb = postings.filter(F.col("term") == b).select(*key, "field", F.col("positions").alias("_pb"))
        if self.field:
            pa, pb = pa.filter(F.col("field") == self.field), pb.filter(F.col("field") == self.field)
        close = F.exists("_pa", lambda x: F.exists("_pb", lambda y: (F.abs(x - y) <= self.distance) & (x != y)))
        return pa.join(pb, [*key, "field"]).filter(close).select(*key).distinct()

    def predicate(self, fields):
        a, b = _one_token(self.left), _one_token(self.right)
        cols = [fields[self.field]] if self.field else list(fields.values())

        def near_in(c: Column) -> Column:
            idx = F.sequence(F.lit(0), F.size(c) - 1)
            pos_a = F.filter(idx, lambda i: F.get(c, i) == a)
            pos_b = F.filter(idx, lambda i: F.get(c, i) == b)
            found = F.exists(pos_a, lambda x: F.exists(pos_b, lambda y: (F.abs(x - y) <= self.distance) & (x != y)))
            return F.when(F.size(c) > 0, found).otherwise(F.lit(False))

        return F.coalesce(F.exists(F.array(*[near_in(c) for c in cols]), lambda x: x), F.lit(False))


@dataclass(frozen=True)
class And(Expr):
    left: Expr
    right: Expr

    def keys(self, postings, all_keys, key):
        return self.left.keys(postings, all_keys, key).join(self.right.keys(postings, all_keys, key), key, "left_semi")

    def predicate(self, fields):
        return self.left.predicate(fields) & self.right.predicate(fields)


@dataclass(frozen=True)
class Or(Expr):
    left: Expr
    right: Expr

    def keys(self, postings, all_keys, key):
        return self.left.keys(postings, all_keys, key).unionByName(self.right.keys(postings, all_keys, key)).distinct()

    def predicate(self, fields):
        return self.left.predicate(fields) | self.right.predicate(fields)


@dataclass(frozen=True)
class Not(Expr):
    inner: Expr

    def keys(self, postings, all_keys, key):
        return all_keys.select(*key).join(self.inner.keys(postings, all_keys, key), key, "left_anti")

    def predicate(self, fields):
        return ~self.inner.predicate(fields)


def search_index(expr: Expr, postings: DataFrame, all_keys: DataFrame, key: list[str]) -> DataFrame:
    """Row keys matching ``expr``, evaluated over a postings table."""
    return expr.keys(postings, all_keys, key)


def search_rows(expr: Expr, rows: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """Row keys matching ``expr``, evaluated row by row over folded token arrays."""
    from opencatalog.functions.text import folded_tokens

    toks = {f: F.coalesce(folded_tokens(F.col(f)), F.array().cast("array<string>")) for f in fields}
    return rows.filter(expr.predicate(toks)).select(*key)
