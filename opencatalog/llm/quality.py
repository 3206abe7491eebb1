"""Text quality from weak labels.

Several heuristic labellers look at the words of a text for one fault each; they
say good, bad or, on texts too short to tell, nothing.  They overlap and err, so expectation-maximisation estimates how often
each labeller says what about good and about bad texts, from how often each
combination of their votes occurs over all documents.  The posterior label of a
combination then trains a linear scorer on hashed word shapes, which judges
every text, also those on which the labellers are silent or disagree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.linear import fit_logistic, logistic

# At most about this many documents are fitted on; votes are counted over all.
FIT_DOCUMENTS = 8_000
SHAPES = 256
REMEMBERED_WORDS = 500_000
LABELLERS = ("capitals", "litter", "bars", "stutter", "echo", "monotony", "plain_words")
BAD, GOOD, SILENT = 0, 1, 2

_RUNS = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "9"), (re.compile(r"([^a9])\1+"), r"\1\1"))


def shape(word: str) -> str:
    """A word's outline: A for capitals, a for other letters, 9 for digits, signs as they are, twice if repeated."""
    letters = "A" if len(word) > 1 and word.isupper() else "a"
    for pattern, short in _RUNS:
        word = pattern.sub(short, word)
    return word.replace("a", letters)[:8]


class Outline:
    """Hashed shape shares and votes of texts."""

    def __init__(self):
        self.known: dict[str, tuple[int, int]] = {}

    def _look(self, word: str) -> tuple[int, int]:
        """The bucket of a word's shape, and its kind: 0 plain, 1 capitals, 2 with signs after it, 3 a bar, 4 other."""
        s = shape(word)
        if s == "|":
            kind = 3
        elif re.search(r"([^\w\s])\1$", s):
            kind = 2
        elif s.startswith("A"):
            kind = 1
        else:
            kind = 0 if s.rstrip(".,;:!?") in ("a", "a'a", "a-a") else 4
        return zlib.crc32(s.encode()) % (SHAPES - 2), kind

    def read(self, text: str | None) -> tuple[np.ndarray, int]:
        """(features, votes): votes has a digit to base 3 for each labeller."""
        words = (text or "").split()
        features = np.zeros(SHAPES)
        if not words:
            return features, sum(SILENT * 3**i for i in range(len(LABELLERS)))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, kinds, buckets = self.known, [0] * 5, Counter()
        times = Counter(words)
        for word, n in times.items():
            found = known.get(word)
            if found is None:
                found = known[word] = self._look(word)
            buckets[found[0]] += n
            kinds[found[1]] += n
        total = len(words)
        same = sum(map(eq, words, words[1:])) / total
        echo = sum(map(eq, words, words[2:])) / total
        common = times.most_common(1)[0][1] / total
        for bucket, n in buckets.items():
            features[bucket] = (n / total) ** 0.5
        features[-2], features[-1] = same**0.5, common if total >= 20 else 0.0
        plain, capitals, litter, bars, _ = (k / total for k in kinds)

        def vote(share: float, good_below: float, bad_from: float, least: int = 3) -> int:
            return SILENT if total < least else BAD if share >= bad_from else GOOD if share < good_below else SILENT

        votes = (
            vote(capitals + (litter if text.isupper() else 0), 0.1, 0.4),
            vote(litter, 0.05, 0.25),
            vote(bars, 0.05, 0.2),
            vote(same, 0.1, 0.3),
            vote(echo, 0.1, 0.3),
            vote(common, 0.15, 0.3, least=20),
            vote(1 - plain, 0.2, 0.5),
        )
        return features, sum(v * 3**i for i, v in enumerate(votes))


def estimate_labellers(combinations: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(posterior, rates) by expectation-maximisation.

    ``combinations`` has a row of votes for each of the ``counts``.  posterior
    is each combination's probability of being good; rates[class, labeller,
    vote] says how often a labeller gives a vote to bad (0) and good (1) texts.
    """
    votes = np.eye(3)[combinations]
    said_bad, said_good = votes[:, :, BAD].sum(axis=1), votes[:, :, GOOD].sum(axis=1)
    # One complaint weighs more than one approval, since most labellers know one fault only.
    good = np.where(said_bad > 0, 0.02, np.where(said_good > 0, 0.95, 0.5))
    rates = np.zeros((2, combinations.shape[1], 3))
    for _ in range(rounds):
        share = np.stack([(1 - good) * counts, good * counts])
        rates = np.einsum("cn,nlv->clv", share, votes) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (share.sum(axis=1) + 1) / (counts.sum() + 2)
        # What a labeller doesn't say tells nothing.
        heard = votes.copy()
        heard[:, :, SILENT] = 0
        logs = np.log(prior)[:, None] + np.einsum("clv,nlv->cn", np.log(rates), heard)
        new = logistic(logs[1] - logs[0])
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good, rates


class QualityModel:
    """A linear scorer on hashed shapes, with what was estimated about the labellers."""

    def __init__(self, weights: np.ndarray, rates: np.ndarray):
        self.weights, self.rates = weights, rates

    def score(self, docs: DataFrame) -> Column:
        """The probability that a text is good, as a column of its ``text``."""
        weights = self.weights

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            outline = Outline()
            for texts in batches:
                yield pd.Series([float(logistic(outline.read(t)[0] @ weights[:-1] + weights[-1])) for t in texts], dtype=float)

        return score(docs["text"])


def learn_quality(docs: DataFrame) -> QualityModel:
    """Estimate the labellers over all documents and fit the scorer on a bounded sample of them."""
    share = min(1.0, FIT_DOCUMENTS / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outline, seen = Outline(), Counter()
        for batch in batches:
            votes, features = [], []
            for text, fit in zip(batch.column(0), batch.column(1).to_pylist()):
                found, vote = outline.read(text.as_py())
                seen[vote] += 1
                if fit:
                    votes.append(vote)
                    features.append(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes, pa.int64()), pa.array([0] * len(votes), pa.int64()),
                 pa.array(features, pa.list_(pa.float64()))], names=["votes", "n", "features"],
            )
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64()),
             pa.array([None] * len(seen), pa.list_(pa.float64()))], names=["votes", "n", "features"],
        )

    # Sampled documents keep their features; all others are counted by their votes.
    read_once = docs.select("text", chosen.alias("fit")).mapInArrow(read, "votes bigint, n bigint, features array<double>")
    summed = read_once.groupBy("votes", "features").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).toArrow()
    is_count = summed["features"].is_null().to_numpy()
    votes = summed["votes"].to_numpy()
    digits = lambda v: v[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    if not is_count.any():
        return QualityModel(np.append(np.zeros(SHAPES), 1.0), np.full((2, len(LABELLERS), 3), 1 / 3))
    posterior, rates = estimate_labellers(digits(votes[is_count]), summed["n"].to_numpy()[is_count])
    known = dict(zip(votes[is_count].tolist(), posterior.tolist()))
    sample = summed.filter(pa.array(~is_count))
    rows = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, SHAPES)
    labels = np.array([known[v] for v in sample["votes"].to_pylist()])
    return QualityModel(fit_logistic(rows, labels, penalty=0.05), rates)


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, score, good) of every row of ``docs``; good from a score of 0.5.

    Texts without words give no sign of bad quality, so null and empty texts
    score by the constant alone.  Repeated rows are scored each; an empty table
    gives no rows.  Columns of ``docs`` other than doc_id and text are ignored.
    """
    scored = docs.select("doc_id", learn_quality(docs).score(docs).alias("score"))
    return scored.withColumn("good", F.col("score") >= 0.5)
