"""Toxicity of whole texts, read through a noisy channel.

Abusive words are often disguised: digits and signs for letters, blanks between
letters, letters repeated.  A disguised word is a lattice of the letters that each
sign may stand for, and each gap between spaced letters is either nothing or a
word break; a Viterbi search finds the reading that is likeliest under a
character language model counted over all documents.  The restored words are
then scored by a linear model of words and word beginnings, which is fitted on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.linear import fit_logistic, logistic

# At most about this many labelled documents are fitted on.
FIT_DOCUMENTS = 5_000
# Words and word beginnings that the model weighs: those that tell the labels apart best.
FEATURES = 600
BEGINNINGS = (4, 5, 6)
# Buckets of the language model's letter counts, which bound its size for any alphabet.
BUCKETS = 1 << 18
# Stands for any third letter; no code point is as high.
ANY = 1 << 21
REMEMBERED_WORDS = 500_000

# Letters that a sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou", "#": "h",
}
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_=+~`/\\"
# Single letters or signs for them, each apart from the next.
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+])(?:[ .\-_*]+(?:[^\W_]|[@$!|+])(?![^\W_])){2,}")
GAP = re.compile(r"[ .\-_*]+")
# A word may be written in so many chunks, longer than single letters.
CHUNKS = (2, 3, 4)
REPEATED = re.compile(r"([^\W\d_])\1")
MIXED = re.compile(r"[^\W\d_]")
# Log-probability that a writer puts a sign for a letter, or repeats one.
DISGUISE_COST = -1.0


def _letter_table() -> np.ndarray:
    """By code point, itself for letters and 0 for everything else."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(1 << 16)], np.int64)


def _bucket(first: np.ndarray | int, second: np.ndarray | int, third: np.ndarray | int) -> np.ndarray | int:
    return (first * 1_000_003 ^ second * 8_191 ^ third * 131) & (BUCKETS - 1)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket of three successive letters, or of two and ``ANY``, occurs in all texts.

    0 stands for a word's edge.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = _letter_table(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                points = np.frombuffer((text.as_py() or "").lower().encode("utf-32-le"), "<u4")
                c = np.concatenate([[0, 0], letters[np.minimum(points, (1 << 16) - 1)], [0]])
                inner = (c[1:-1] > 0) | (c[2:] > 0)
                first, second, third = c[:-2][inner], c[1:-1][inner], c[2:][inner]
                both = np.concatenate([_bucket(first, second, third), _bucket(first, second, ANY)])
                total += np.bincount(both, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = counts.toArrow(), np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


class Channel:
    """Restores disguised words by the letter counts of the corpus."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.steps: dict[str, float] = {}

    def _step(self, state: str, letter: str) -> float:
        """Log-probability of a letter, or a blank for a word's edge, after two others."""
        value = self.steps.get(state + letter)
        if value is None:
            a, b, c = (ord(x) if x.isalpha() else 0 for x in state + letter)
            # Letters never seen together get a small share.
            value = math.log((self.counts[_bucket(a, b, c)] + 0.05) / (self.counts[_bucket(a, b, ANY)] + 2))
            self.steps[state + letter] = value
        return value

    def restore(self, word: str) -> str:
        """The likeliest reading of a word in lower case; blanks in it are read as nothing or as word breaks."""
        # By the last two letters: the value, and the letters read so far as (those before, letter).
        best: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        before = ""
        for sign in word:
            options = [(x, DISGUISE_COST) for x in DISGUISES.get(sign, "")] or [(sign, 0.0)]
            again = sign == before and sign.isalpha()
            reached: dict[str, tuple[float, tuple | None]] = {}
            for state, (value, read) in best.items():
                ways = [(state[1] + x, value + c + self._step(state, x), (read, x)) for x, c in options]
                if again:
                    ways.append((state, value + DISGUISE_COST, read))
                elif sign == " ":
                    ways.append((state, value, read))
                for to, new, letters in ways:
                    if to not in reached or reached[to][0] < new:
                        reached[to] = (new, letters)
            best, before = reached, sign
        read = max(((v + self._step(s, " "), s, r) for s, (v, r) in best.items()), key=lambda x: x[:2])[2]
        letters = []
        while read:
            read, letter = read
            letters.append(letter)
        return "".join(reversed(letters))


class Reader:
    """The hashed features of texts, after their disguised words are restored."""

    def __init__(self, counts: np.ndarray, wanted: frozenset[int] | None = None):
        self.channel, self.wanted = Channel(counts), wanted
        self.known: dict[str, tuple[int, ...]] = {}
        self.beginnings: dict[str, bool] = {}

    def _features(self, word: str) -> tuple[int, ...]:
        core = word.strip(EDGES)
        readings = {core}
        bare = word.rstrip(EDGES)
        if MIXED.search(word) and (any(x in DISGUISES for x in bare) or REPEATED.search(core)):
            readings.add(self.channel.restore(bare))
        names = {r for r in readings if len(r) > 2}
        names |= {f"{r[:n]}^" for r in names for n in BEGINNINGS if len(r) >= n}
        found = {zlib.crc32(x.encode()) for x in names}
        return tuple(found if self.wanted is None else found & self.wanted)

    def _joined(self, parts: list[str]) -> set[str]:
        """Words written in chunks, if they tell anything and are likelier than the chunks as words."""
        found: set[str] = set()
        if not self.wanted:
            return found
        parts = [x.strip(EDGES) for x in parts]
        short = [i for i, x in enumerate(parts) if 0 < len(x) < BEGINNINGS[0]]
        for n in CHUNKS:
            joined = list(map("".join, zip(*(parts[i:] for i in range(n)))))
            # From four letters on, the first chunk has the word's beginning itself.
            places = {i for i in short if i < len(joined) and self._begins(joined[i][: BEGINNINGS[0]])}
            if not self.wanted.isdisjoint(map(zlib.crc32, map(str.encode, joined))):
                places.update(i for i, x in enumerate(joined) if zlib.crc32(x.encode()) in self.wanted)
            for i in places:
                if " " not in self.channel.restore(" ".join(parts[i : i + n])):
                    found.add(joined[i])
        return found

    def _begins(self, letters: str) -> bool:
        """Whether words that begin so tell anything."""
        tells = self.beginnings.get(letters)
        if tells is None:
            tells = self.beginnings[letters] = zlib.crc32(f"{letters}^".encode()) in self.wanted
        return tells

    def features(self, text: str | None) -> set[int]:
        """Features of a whole text; with ``wanted``, only those."""
        text = (text or "").lower()
        parts = text.split()
        words = set(parts)
        for m in SPACED.finditer(text):
            words.update(self.channel.restore(GAP.sub(" ", m[0])).split())
        words.update(self._joined(parts))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.beginnings.clear()
        known, found = self.known, set()
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._features(word)
            if ids:
                found.update(ids)
        return found


def is_held_out(doc_id: Column) -> Column:
    """Documents that no label is learned from: a fifth, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


class ToxicityModel:
    """Weights of hashed features, with the letter counts that texts are restored by."""

    def __init__(self, counts: np.ndarray, features: np.ndarray, weights: np.ndarray):
        self.counts, self.weights = counts, dict(zip(features.tolist(), weights[:-1].tolist()))
        self.constant = float(weights[-1])

    def score(self, docs: DataFrame) -> Column:
        """The probability that a text is toxic, as a column of its ``text``."""
        shared = docs.sparkSession.sparkContext.broadcast((self.counts, self.weights, self.constant))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            counts, weights, constant = shared.value
            reader = Reader(counts, frozenset(weights))
            for texts in batches:
                sums = [constant + sum(weights[f] for f in sorted(reader.features(t))) for t in texts]
                yield pd.Series(logistic(np.array(sums, float)))

        return score(docs["text"])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fifth, ``FIT_DOCUMENTS`` of them at most (by expectation).

    Without a label of either kind every text scores as the labels there are, or 0.
    """
    counts = letter_counts(docs)
    usable = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, FIT_DOCUMENTS / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            features = [sorted(reader.features(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(features, pa.list_(pa.int64()))], names=["toxic", "features"]
            )

    # The sample's size is bounded, so it may go to every executor.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    found = sample.mapInArrow(read, "toxic int, features array<bigint>").toArrow()
    toxic = found["toxic"].to_numpy().astype(float)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(counts, np.zeros(0, np.int64), np.array([20.0 if len(toxic) and toxic[0] else -20.0]))
    lists = found["features"].combine_chunks()
    features = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    names, column = np.unique(features, return_inverse=True)
    there = np.bincount(column, minlength=len(names))
    in_toxic = np.bincount(column, toxic[row], len(names))
    # How far a feature's share of toxic documents lies above the share of all, against chance.
    rate = toxic.mean()
    surplus = (in_toxic - there * rate) / np.sqrt(there * rate * (1 - rate) + 1)
    best = np.sort(np.argsort(-surplus, kind="stable")[:FEATURES])
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    kept = place[column] >= 0
    rows = np.zeros((len(toxic), len(best)))
    rows[row[kept], place[column[kept]]] = 1
    return ToxicityModel(counts, names[best], fit_logistic(rows, toxic, penalty=0.3))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``; predicted is 1 from a score of 0.5.

    ``labels`` has doc_id and toxic (0 or 1).  Only texts are scored: no label,
    id, language or source takes part.  Null and empty texts score as texts
    without any telling word.  Repeated rows are scored each; an empty table
    gives no rows.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    model = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
