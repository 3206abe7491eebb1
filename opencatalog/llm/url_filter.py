"""Judging URLs by rules and by a list of unwanted addresses.

The list may be long, so its canonical URLs are first folded into a blocked
Bloom filter, whose size follows the list's length.  Only URLs that the filter
may know go on to an exact join with the list, which removes the filter's false
positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Listed URLs for each block of four 64-bit words: about one other URL in 200 passes.
KEYS_PER_BLOCK = 16
# A filter of up to this many blocks (40 MB) is sent to every executor; a larger one is joined by its blocks.
SENT_BLOCKS = 1 << 20
WORDS = ("w0", "w1", "w2", "w3")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of one page: no scheme, ``www.``, fragment, tracking parameters or last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[^=]*|ref)(=|$)") & (p != "")), "&")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(kept == "", page).otherwise(F.concat(page, F.lit("?"), kept))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column, word: int) -> Column:
    """The two bits that a key sets in one word of its block."""
    drawn = F.xxhash64(key, F.lit("bits"))
    bit = [F.shiftrightunsigned(drawn, 12 * word + 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in (0, 1)]
    one = F.lit(1).cast("bigint")
    return F.call_function("shiftleft", one, bit[0]).bitwiseOR(F.call_function("shiftleft", one, bit[1]))


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """(block, w0, w1, w2, w3): those of ``blocks`` blocks in which ``keys`` set bits."""
    k = F.col(key)
    masks = keys.select(_block(k, blocks).alias("block"), *[_bits(k, i).alias(w) for i, w in enumerate(WORDS)])
    return masks.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) of every row of ``pages``.

    The longest rule that fits decides; without one, a URL whose canonical
    form is that of a URL in ``listed`` (column url) is blocked and any other
    allowed.  A null URL or one without ``://`` has an empty host and path and
    is allowed.  Repeated rows are judged each; an empty list blocks nothing.
    Columns of ``pages`` other than page_id and url are ignored.
    """
    names = {r: r.host + r.path for r in rules}
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(names[r]), names[r])):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, names[r]).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    own = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        canonical_url(F.col("url")).alias("address"),
    ).select("*", rule.alias("rule"), verdict.alias("ruled"))
    known = listed.select(canonical_url(F.col("url")).alias("address")).filter(F.col("address") != "").distinct()

    k = F.col("address")
    passes = F.lit(True)
    for i, w in enumerate(WORDS):
        passes = passes & (F.col(w).bitwiseAND(_bits(k, i)) == _bits(k, i))
    blocks = known.count() // KEYS_PER_BLOCK + 1
    listed_bits = bloom_filter(known, "address", blocks)
    tried = own.withColumn("block", _block(k, blocks)).join(
        F.broadcast(listed_bits) if blocks <= SENT_BLOCKS else listed_bits, "block", "left"
    )
    tried = tried.withColumn("possible", F.coalesce(passes & F.col("ruled").isNull(), F.lit(False)))
    hits = tried.filter("possible").join(known.withColumn("listed", F.lit(True)), "address", "left")
    rest = tried.filter(~F.col("possible")).withColumn("listed", F.lit(False))
    columns = ["page_id", "host", "path", "rule", "ruled", "listed"]
    listed_now = F.coalesce("listed", F.lit(False))
    return hits.select(columns).unionByName(rest.select(columns)).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(listed_now, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("ruled").isNull(), listed_now).alias("listed"),
    )
