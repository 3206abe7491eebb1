"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a distance epsilon of
each other.  Vectors are sorted by their cells in a grid of that width on the
leading principal axes, and cut into blocks.  Two blocks are joined only when
the boxes around them come within epsilon; the join halves their sequences
again and again, skips halves that are provably too far apart, and compares
what is left in double precision.

A pair of blocks returns link counts and one edge per linked vector, never the
pairs themselves, so a large group of near copies costs arithmetic but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.storage import stored
from opencatalog.llm.vectors import as_matrix, fitting_sample, is_usable
from opencatalog.operators.graph import component_labels

MIN_COSINE = 0.98
AXES = 6
# Blocks meet by the grid cells that they cover on this many of the leading axes.
MEETING_AXES = 2
BLOCK_ROWS = 512
# Intervals of this many vectors are compared without further halving.
LEAF_ROWS = 64


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """The leading axes as columns; orthonormal, so that projecting never lengthens a distance."""
    units = _units(sample)
    _, axes = np.linalg.eigh(np.cov(units.T).reshape(units.shape[1], -1) if len(units) > 1 else np.eye(units.shape[1]))
    return axes[:, ::-1][:, :AXES]


def _sorted_blocks(distinct: DataFrame, axes: dict[int, np.ndarray], width: float) -> DataFrame:
    """``distinct`` in grid order with the number of each row's block and its position on the leading axes."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                at = _units(as_matrix(part.column("embedding"))) @ axes[int(size)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(at.tolist(), pa.list_(pa.float64())),
                     pa.array(np.floor(at / width).astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    names=[*part.schema.names, "position", "cell"],
                )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            blocks = []
            for key in zip(batch.column("label").to_pylist(), batch.column("size").to_pylist()):
                if rows == BLOCK_ROWS or key != last:
                    block, rows, last = block + 1, 0, key
                rows += 1
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())],
                                             names=[*batch.schema.names, "block"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInArrow(place, f"{fields}, position array<double>, cell array<int>")
    keys = ["label", "size", "cell"]
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys, "id").mapInArrow(
        number, f"{fields}, position array<double>, cell array<int>, block bigint"
    )


def _near_intervals(position: np.ndarray, first: tuple[int, int], second: tuple[int, int], width: float):
    """Pairs of short intervals, one from each sequence, whose boxes come within ``width``."""
    waiting = [(first, second)]
    while waiting:
        a, b = waiting.pop()
        if a != b:
            p, q = position[a[0] : a[1]], position[b[0] : b[1]]
            gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
            if gap @ gap > width * width:
                continue
        if max(a[1] - a[0], b[1] - b[0]) <= LEAF_ROWS:
            yield a, b
            continue
        if a == b:
            m = (a[0] + a[1]) // 2
            waiting += [((a[0], m), (a[0], m)), ((a[0], m), (m, a[1])), ((m, a[1]), (m, a[1]))]
        elif a[1] - a[0] >= b[1] - b[0]:
            m = (a[0] + a[1]) // 2
            waiting += [((a[0], m), b), ((m, a[1]), b)]
        else:
            m = (b[0] + b[1]) // 2
            waiting += [(a, (b[0], m)), (a, (m, b[1]))]


def join_blocks(left: pa.Table, right: pa.Table, same: bool, min_cosine: float, width: float) -> pa.Table:
    """(id, n_links, root): for each linked vector, its links in these blocks and one vector of its group."""
    both = left if same else pa.concat_tables([left, right])
    units, position = _units(as_matrix(both["embedding"])), as_matrix(both["position"])
    copies, n = both["copies"].to_numpy(), len(left)
    start, end = [], []
    for a, b in _near_intervals(position, (0, n), (0, n) if same else (n, len(both)), width):
        i, j = np.nonzero(units[a[0] : a[1]] @ units[b[0] : b[1]].T >= min_cosine)
        i, j = i + a[0], j + b[0]
        start.append(i[i < j])
        end.append(j[i < j])
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (start, end))
    links = np.bincount(i, copies[j], len(both)) + np.bincount(j, copies[i], len(both))
    root = np.arange(len(both))
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = np.flatnonzero(links)
    ids = both["id"].to_numpy()
    return pa.table({"id": ids[linked], "n_links": links[linked].astype(np.int64), "root": ids[root[linked]]})


def near_blocks(boxes: DataFrame, width: float) -> DataFrame:
    """(block, other): blocks of one label and size whose boxes (low, high) come within ``width``, each pair once.

    A block is listed under every grid cell that it covers and looks for others
    there and in the cells next to it, so distant blocks never meet.
    """
    cell = lambda side, i: F.floor(F.col(side)[i] / width)
    cells = [f"cell{i}" for i in range(MEETING_AXES)]
    here, there = boxes, boxes.select("label", "size", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    for i, name in enumerate(cells):
        here = here.withColumn(name, F.explode(F.sequence(cell("low", i), cell("high", i))))
        there = there.withColumn(name, F.explode(F.sequence(cell("low2", i) - 1, cell("high2", i) + 1)))
    gaps = [F.greatest(F.lit(0.0), F.col("low")[i] - F.col("high2")[i], F.col("low2")[i] - F.col("high")[i]) for i in range(AXES)]
    near = (F.col("block") <= F.col("other")) & (sum(g * g for g in gaps) <= width * width)
    # Of all cells that two blocks share, the first one gives the pair.
    for i, name in enumerate(cells):
        near = near & (F.col(name) == F.greatest(cell("low", i), cell("low2", i) - 1))
    return here.join(there, ["label", "size", *cells]).filter(near).select("block", "other")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``min_cosine``.  n_links counts the other vectors linked directly,
    component_id is the smallest vec_id that links lead to, and the row that
    bears it is kept.  Null, zero and non-finite vectors, and rows without a
    label or vec_id, link with nothing; so do vectors of different lengths.
    Equal vectors are compared once and counted each; different vectors of one
    vec_id are taken for one, with the links of all.  Columns other than
    vec_id, embedding and label are ignored.
    """
    kind = vectors.schema["vec_id"].dataType
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    usable = is_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = stored(
        rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")),
        "distinct_vectors",
    )
    sizes = {r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()}
    axes = {s: _principal_axes(fitting_sample(distinct.filter(F.col("size") == s), n)) for s, n in sizes.items()}
    # Rounding must not part vectors that lie just within reach.
    width = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-6
    blocks = stored(_sorted_blocks(distinct, axes, width), "vector_blocks")

    every = range(AXES)
    boxes = blocks.groupBy("label", "size", "block").agg(
        F.array(*[F.min(F.get("position", F.lit(i))) for i in every]).alias("low"),
        F.array(*[F.max(F.get("position", F.lit(i))) for i in every]).alias("high"),
    )
    pairs = near_blocks(boxes, width)

    def join(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return join_blocks(left, right, key[0] == key[1], min_cosine, width)

    members = blocks.select("block", "id", "copies", "embedding", "position")
    first = members.join(pairs, "block")
    # Named anew, so that the two sides of the same table can be told apart.
    again = members.select(F.col("block").alias("other"), *[F.col(c).alias(c) for c in members.columns[1:]])
    second = again.join(pairs.filter("block < other"), "other")
    found = stored(
        first.groupBy("block", "other").cogroup(second.select([F.col(c).alias(c) for c in first.columns]).groupBy("block", "other"))
        .applyInArrow(join, "id bigint, n_links bigint, root bigint"),
        "vector_links",
    )
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    results = (
        distinct.select("label", "embedding", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked = rows.filter(usable).join(results, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("vec_id").cast(kind), "n_links", F.col("component_id").cast(kind), F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
