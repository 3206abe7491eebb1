"""Best-fit packing of documents into token sequences, after dominance reduction.

How well documents fit together depends only on their lengths, and lengths run
from 1 to the sequence capacity.  So the plan is made from the number of pieces
of each length, however many documents there are:

1. Reduction by dominance (Martello and Toth): a set of lengths that is at
   least as good as every other set around its largest piece is fixed for as
   many sequences as its pieces allow, and leaves the instance.
2. Best fit, longest pieces first, places what remains.

Each piece then looks up its place by its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opencatalog.llm.bpe import Encoder, in_portions, shared_vocabulary
from opencatalog.llm.storage import stored

CAPACITY = 2048
END_OF_DOCUMENT = np.array([0], "<u4").tobytes()


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens, cut only beyond ``capacity``.

    A document is its token ids followed by id 0, so a null or empty text is
    one piece of one token.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    source = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            first = 0
            for texts in in_portions(x.as_py() for x in batch.column(1)):
                row, piece, length, crc = [], [], [], []
                for i, ids in enumerate(encoder.encode(texts), first):
                    ids += END_OF_DOCUMENT
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        row.append(i)
                        piece.append(k)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                first += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array([k * capacity for k in piece], pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _fix_dominating(left: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take dominating sets out of ``left`` (pieces by length): (sequences, [(length, pieces in each)]).

    With ``room`` beside a piece, a set dominates when its partners can stand
    in for any others that would fit there:

    - none fits: the piece alone;
    - one piece fills the room exactly;
    - the two smallest do not fit together: the largest that fits;
    - the three smallest do not fit together, and the largest that fits is no
      shorter than the best pair: that largest.

    Taking pieces away never breaks such a condition, so a set holds for as
    many sequences as it has pieces for.
    """
    fixed = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            room = capacity - longest
            left[longest] -= 1
            fitting = np.flatnonzero(left[: room + 1])
            few = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
            if len(fitting) == 0:
                partner = 0
            elif fitting[-1] == room or len(few) < 2 or few[0] + few[1] > room:
                partner = int(fitting[-1])
            elif (len(few) < 3 or few.sum() > room) and fitting[-1] >= _best_pair(left, fitting, room):
                partner = int(fitting[-1])
            else:
                left[longest] += 1
                break
            left[longest] += 1
            if partner == longest:
                n = int(left[longest]) // 2
                fixed.append((n, [(longest, 2)]))
                left[longest] -= 2 * n
            else:
                n = int(min(left[longest], left[partner]) if partner else left[longest])
                fixed.append((n, [(longest, 1)] + ([(partner, 1)] if partner else [])))
                left[longest] -= n
                if partner:
                    left[partner] -= n
    return fixed


def _best_pair(left: np.ndarray, fitting: np.ndarray, room: int) -> int:
    """The greatest sum, within ``room``, of two pieces of the lengths ``fitting``."""
    other = np.searchsorted(fitting, room - fitting, "right") - 1
    usable = other >= 0
    a, b = fitting[usable], fitting[other[usable]]
    alone = (a == b) & (left[a] < 2)
    lower = other[usable] - 1
    b = np.where(alone, np.where(lower >= 0, fitting[np.maximum(lower, 0)], -room), b)
    return int((a + b).max(initial=0))


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Place the pieces in ``left``, longest first, where they leave the least room; alike sequences go together."""
    by_room: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)

    def put(sequences: int, room: int, content: list[tuple[int, int]]) -> None:
        if sequences:
            by_room[room].append((sequences, content))
            is_open[room] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            tightest = int(np.argmax(is_open[length:])) + length
            if is_open[tightest]:
                sequences, content = by_room[tightest].pop()
                is_open[tightest] = bool(by_room[tightest])
            else:
                tightest, sequences, content = capacity, n, []
            most = tightest // length
            full = min(sequences, n // most)
            put(full, tightest - most * length, [*content, (length, most)])
            n -= full * most
            sequences -= full
            if sequences and n:
                put(1, tightest - n * length, [*content, (length, n)])
                n, sequences = 0, sequences - 1
            if content:
                put(sequences, tightest, content)
    return [x for group in by_room for x in group]


def plan_sequences(pieces_by_length: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places by length: rows of (length, first rank, pieces in each sequence, first sequence, first offset).

    Sorted by length and first rank.  The number of rows depends on the
    capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in pieces_by_length.items():
        left[length] = n
    used, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for sequences, content in _fix_dominating(left, capacity) + _best_fit(left, capacity):
        offset = 0
        for length, each in content:
            places.append((length, int(used[length]), each, sequence, offset))
            used[length] += sequences * each
            offset += length * each
        sequence += sequences
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0 among those of one length.

    A length that very many pieces share is dealt out by a hash; each share
    is ranked by itself and starts after the shares before it.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "share").agg(F.count("*").alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("own", F.row_number().over(own)).join(starts, ["length", "share"])
        .withColumn("rank", F.col("first") + F.col("own") - 1)
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens, as few as the plan finds.

    One row per piece: doc_id, piece (from 0), start (its document's tokens
    before it), length, ids_crc32, sequence_id and offset (its place there,
    gapless from 0).  Null and empty texts are one token; rows with equal or
    null doc_id are packed each on its own; an empty table gives no rows.
    Columns of ``docs`` other than doc_id and text are ignored.
    """
    pieces = stored(token_pieces(docs, capacity, vocabulary), "token_pieces")
    # At most `capacity` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        by = places.value
        at = np.searchsorted(by[:, 0] << 48 | by[:, 1], length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        _, first, each, sequence, offset = by[at].T
        behind = rank.to_numpy() - first
        return pd.DataFrame(
            {"sequence_id": sequence + behind // each, "offset": offset + behind % each * length.to_numpy()}
        )

    return _ranked(pieces).withColumn("place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
