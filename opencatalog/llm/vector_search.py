"""Nearest neighbours by inner product, with multi-index hashing of learned binary codes.

Vectors get one more component that brings them all to one length, so that the
largest inner product is the smallest angle.  Rotations learned on a sample turn
each into a code of 256 bits; the share of differing bits follows the angle.

A code is split into substrings of 16 bits, each indexed by its values.  Two codes
that differ in at most r bits agree, in some substring, up to that substring's
part of r (pigeonhole), so probing the values around a query's substrings
retrieves every code within the radius.  Those are ranked by their original
vectors.  The radius starts small, so that vectors with close neighbours meet few
others, and grows until a vector nearer than the last one found would hardly lie
beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opencatalog.llm.vectors import as_matrix, fitting_sample, is_usable

BITS = 256
SUBSTRINGS = 16
NEIGHBOURS = 20
# Vectors and queries met by one task.  Larger blocks mean fewer copies of each in the shuffle.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
# Standard deviations of the number of differing bits by which the radius exceeds what is expected.
MARGIN = 1.0
# The first radii tried: equal substrings, then one differing bit in each, then what unrelated neighbours need.
FIRST_RADII = (SUBSTRINGS - 1, 2 * SUBSTRINGS - 1, BITS * 3 // 8)


def learn_rotations(sample: np.ndarray, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Directions as columns, one per bit: rotations of the principal axes that lose least when reduced to signs."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :64]
    projected, random = sample @ axes, np.random.default_rng(seed)
    found = []
    for _ in range(math.ceil(BITS / axes.shape[1])):
        turn, _ = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))
        for _ in range(rounds):
            signs = np.where(projected @ turn > 0, 1.0, -1.0)
            u, _, v = np.linalg.svd(projected.T @ signs)
            turn = u @ v
        found.append(axes @ turn)
    return np.concatenate(found, axis=1)[:, :BITS]


def _extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component more, all of length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
    return np.concatenate([scaled, rest], axis=1)


def _codes(extended: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(extended @ rotations > 0, axis=1).view(np.uint64)


def substring_radii(radius: int) -> list[int]:
    """Each substring's part: a code beyond all of them differs in more than ``radius`` bits (-1: no probe)."""
    least, more = divmod(radius + 1, SUBSTRINGS)
    return [least - (i >= more) for i in range(SUBSTRINGS)]


class CodeIndex:
    """The substrings of a block's codes, each with its values and where they occur."""

    # The value itself and those that differ from it in one bit.
    AROUND = np.concatenate([[0], 1 << np.arange(16)]).astype(np.uint32)
    NUMBERS = np.arange(SUBSTRINGS, dtype=np.uint32) << 16

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = codes.view(np.uint16).reshape(-1, SUBSTRINGS)
        self.values = [np.unique(part, return_inverse=True) for part in parts.T]
        # Every substring's number and value in order, to be looked up.
        keys = (parts | self.NUMBERS).ravel()
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], order // SUBSTRINGS

    def probe(self, code: np.ndarray, radii: list[int]) -> np.ndarray:
        """Rows of which some substring differs from the code's in at most that substring's part of the radius."""
        own = code.view(np.uint16)
        if max(radii) <= 1:
            around = (own | self.NUMBERS)[:, None] ^ self.AROUND
            sought = around[np.array([0] + [1] * 16) <= np.array(radii)[:, None]]
            first, end = np.searchsorted(self.keys, sought), np.searchsorted(self.keys, sought, "right")
            return np.unique(np.concatenate([self.rows[i:j] for i, j in zip(first, end) if i < j] or [self.rows[:0]]))
        # So many values lie around that comparing the stored ones takes less.
        probed = np.zeros(len(self.codes), bool)
        for (values, where), part, most in zip(self.values, own, radii):
            probed |= (np.bitwise_count(values ^ part) <= most)[where]
        return np.flatnonzero(probed)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from ``code`` in at most ``radius`` bits."""
        rows = self.probe(code, substring_radii(radius))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def search_block(queries: pa.Table, block: pa.Table, longest: float, neighbours: int) -> pa.Table:
    """(query_id, vec_id, score): each query's nearest vectors in one block, its own row left out."""
    vectors, ids = as_matrix(block["embedding"]), block["vec_id"].to_numpy()
    asked, asked_ids = as_matrix(queries["embedding"]), queries["vec_id"].to_numpy()
    to_codes = lambda t: np.frombuffer(b"".join(t["code"].to_pylist()), np.uint64).reshape(len(t), -1)
    index, codes = CodeIndex(to_codes(block)), to_codes(queries)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, query_id, code in zip(asked, asked_ids, codes):
        length, radius = np.linalg.norm(query), FIRST_RADII[0]
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ query
            if radius >= BITS:
                break
            if len(rows) < neighbours:
                radius = next((r for r in FIRST_RADII if r > radius), min(BITS, radius + BITS // 16))
                continue
            last = np.partition(scores, -neighbours)[-neighbours]
            share = math.acos(max(-1.0, min(1.0, last / (length * longest)))) / math.pi
            needed = math.ceil(BITS * share + MARGIN * math.sqrt(BITS * share * (1 - share)))
            if needed <= radius:
                break
            radius = min(BITS, needed)
        best = np.lexsort((ids[rows], -scores))[:neighbours]
        out.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries``, the nearest rows of ``vectors`` found.

    Both have vec_id and embedding.  Nearness is the largest inner product, in
    double precision; ties go to the smaller vec_id, and a query never finds
    rows of its own vec_id.  Null, zero and non-finite vectors, rows without
    vec_id, and vectors of another length than most take no part.  With fewer
    candidates than ``neighbours``, all are returned.  A repeated query vec_id
    asks once, with the smallest of its vectors.  Every row is indexed;
    only the rotations are fitted on a bounded sample.
    """
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    part = is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    number = F.col("vec_id").cast("bigint").alias("vec_id")
    known = vectors.filter(part).select(number, "embedding")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    sizes = known.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    known = known.filter(F.size("embedding") == most["size"])
    longest = most["longest"]
    rotations = learn_rotations(_extended(fitting_sample(known, most["n"]), longest))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _codes(_extended(as_matrix(batch.column("embedding")), longest), rotations)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=[*batch.schema.names, "code"])

    def encode_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = as_matrix(batch.column("embedding"))
            units = asked / np.linalg.norm(asked, axis=1, keepdims=True)
            codes = _codes(np.concatenate([units, np.zeros((len(units), 1))], axis=1), rotations)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=[*batch.schema.names, "code"])

    fields = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, code binary"
    asked = queries.filter(part & (F.size("embedding") == most["size"])).groupBy(number).agg(F.min("embedding").alias("embedding"))
    blocks = math.ceil(most["n"] / BLOCK_ROWS)
    query_blocks = math.ceil(max(1, asked.count()) / BLOCK_QUERIES)
    bucket = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = known.mapInArrow(encode, fields).withColumn("block", bucket(blocks)).withColumn("asked", every(query_blocks))
    probes = asked.mapInArrow(encode_queries, fields).withColumn("asked", bucket(query_blocks)).withColumn("block", every(blocks))
    found = probes.groupBy("asked", "block").cogroup(index.groupBy("asked", "block")).applyInArrow(
        lambda q, b: search_block(q, b, longest, neighbours), "query_id bigint, vec_id bigint, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= neighbours).select(
        F.col("query_id").cast(kind), "rank", F.col("vec_id").cast(kind), "score"
    )
