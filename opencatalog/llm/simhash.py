"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Two fingerprints link when at most three of their 64 bits differ.  To find such
pairs without comparing all, a fingerprint is cut into three segments, each
read as a word of the perfect binary Golay code of length 23.  A segment has one
nearest codeword (its home, at most 3 bits away) and up to six codewords within
4 bits (near).  If two segments differ in one bit at most, the home of either
is near the other.  Three errors over three segments leave either

- every segment with one error at most, so that all three codewords meet, or
- one segment without errors and another with one at most.

Each case is a key made of exact segments and codeword numbers.  One side of
the join takes homes where the other takes near codewords, so that a fingerprint
needs some seventy keys of over thirty bits.  Every meeting is verified by
counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.storage import stored
from opencatalog.operators.graph import component_labels

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# (first bit, bits) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
SHINGLES_AT_ONCE = 1 << 16
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text: bit i is set if over half the shingles' hashes have it; 0 without words."""
    # bytes.split() splits at blanks and the five control characters from tab to carriage return.
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        some = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, n - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed 64-bit number."""
    source = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits bigint")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def near_errors() -> np.ndarray:
    """By syndrome, the up to six errors of 4 bits at most that lead to a codeword, lightest first; else -1."""
    found: list[list[int]] = [[] for _ in range(2048)]
    errors = [sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)]
    for error, syndrome in zip(errors, _syndrome(np.array(errors)).tolist()):
        found[syndrome].append(error)
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def _keys(bits: np.ndarray, errors: np.ndarray, first_side: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of each fingerprint's keys on one side of the join."""
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    # A codeword's upper twelve bits tell it apart from all others.
    near = []
    for part in parts:
        error = errors[_syndrome(part)]
        near.append(np.where(error >= 0, (part[:, None] ^ error) >> 11, -1))
    home = [x[:, :1] for x in near]
    a, b, c = (near[0], home[1], home[2]) if first_side else (home[0], near[1], near[2])
    a, b, c = a[:, :, None, None], b[:, None, :, None], c[:, None, None, :]
    tables = [np.where((a < 0) | (b < 0) | (c < 0), -1, a << 24 | b << 12 | c).reshape(len(bits), -1)]
    for exact in range(3):
        for other in range(3):
            if other != exact:
                word = home[other] if first_side else near[other]
                kind = (1 + 3 * exact + other) << 40
                tables.append(np.where(word < 0, -1, kind | parts[exact][:, None] << 12 | word))
    keys = np.concatenate(tables, axis=1)
    row, column = np.nonzero(keys >= 0)
    return row, keys[row, column]


def _keyed(fingerprints: DataFrame, first_side: bool, name: str) -> DataFrame:
    errors = near_errors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = _keys(bits.view(np.uint64), errors, first_side)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits[row])], names=["key", name])

    return fingerprints.select("bits").mapInArrow(run, f"key bigint, {name} bigint")


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): pairs of different ``bits`` with ``max_bits`` differing bits at most (3 is the most possible)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find up to 3 differing bits")
    # A fingerprint's keys take far more room than its table's size suggests, so neither side may be broadcast.
    met = _keyed(fingerprints, True, "src").join(_keyed(fingerprints, False, "dst").hint("merge"), "key")
    return met.filter(
        (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    ).select("src", "dst").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    The fingerprint has 16 lowercase hex digits; component_id is the smallest
    doc_id that links lead to.  Exact copies share a fingerprint and are
    compared once.  Null and empty texts have fingerprint zero and link like
    any other; a group whose doc_ids are all null has a null component_id.
    Columns of ``docs`` other than doc_id and text are ignored.
    """
    marked = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    labels = component_labels(linked_fingerprints(distinct, max_bits))
    grouped = distinct.join(labels.hint("merge"), F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component_id", "bits").alias("root")
    )
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(firsts.hint("merge"), "root").select("bits", "component_id")
    return marked.join(components.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
