"""Byte-pair encoding of whole texts, and decoding back to token text.

A word's adjacent token pairs are the leaves of a segment tree that holds each
pair's merge rank.  The root names the leftmost pair of the lowest rank; a
merge changes three leaves and the nodes above them, until the root holds no
mergeable pair.  Words of similar length share one array, so a merge step
runs over thousands of words at once.  Texts repeat their words, so each
batch of texts encodes a word only when it is not remembered yet.

The vocabulary file has the JSON format of the ``tokenizers`` library (a BPE
model with word-end suffix over byte-level letters).  Ids equal those of the
library with ``add_special_tokens=False``; decoded texts equal its
``decode(ids, skip_special_tokens=False)`` for a file without a decoder:
token texts joined by one space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "word_bpe_49k.json"
# Words remembered by a task; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000
# Characters of text encoded at once, which bounds what a task holds.
CHARS_AT_ONCE = 2_000_000
# No mergeable pair; above every rank shifted by the depth of a tree for up to 4096 letters.
_NONE = np.int32(2**31 - 1)
# str.split() also splits at these four separators, which are no white space to the vocabulary's pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[^\\S\x1c-\x1f]+")


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's content; ``path`` defaults to the file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """Merge rules as sorted arrays, and the merging of words by segment trees."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [(vocab[a] << 16 | vocab[b], r, vocab[a + b]) for r, (a, b) in enumerate(model["merges"])]
        self.result = np.array([m for _, _, m in pairs], np.int32)
        pairs.sort()
        self.keys = np.array([k for k, _, _ in pairs] + [2**32 - 1], np.uint32)
        self.ranks = np.array([r for _, r, _ in pairs] + [0], np.int32)
        self.by_pair = {k: (r, m) for k, r, m in pairs}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.uint32) << 16 | right.astype(np.uint32)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        depth = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        out: list[bytes] = [b""] * len(words)
        for d in np.unique(depth):
            rows = np.flatnonzero(depth == d)
            if len(rows) < 8 or d > 12:
                for r in rows:
                    out[r] = self._merge_one(words[r], int(d))
                continue
            step = max(8, (1 << 20) >> int(d))
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                for r, ids in zip(part, self._merge_many([words[i] for i in part], sizes[part], int(d))):
                    out[r] = ids
        return out

    def _merge_many(self, words: list[bytes], sizes: np.ndarray, depth: int) -> list[bytes]:
        n, width = len(words), 1 << depth
        place = np.arange(width, dtype=np.int32)
        filled = place < sizes[:, None]
        # Column `width` takes what would fall beyond either end of a word.
        token = np.zeros((n, width + 1), np.int32)
        token[:, :width][filled] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        token[np.arange(n), sizes - 1] = self.final[np.fromiter((w[-1] for w in words), np.int64, n)]
        after = np.full((n, width + 1), width, np.int32)
        after[:, : width - 1] = np.where(filled[:, 1:], place[1:], width)
        before = np.empty((n, width + 1), np.int32)
        before[:, 0], before[:, 1:] = width, place
        tree = np.full((n, 2 * width), _NONE, np.int32)
        pair = filled[:, 1:]
        rank = self._rank(token[:, : width - 1][pair], token[:, 1:width][pair])
        tree[:, width : 2 * width - 1][pair] = np.where(
            rank < _NONE, rank << depth | np.broadcast_to(place[:-1], pair.shape)[pair], _NONE
        )
        for level in range(depth - 1, -1, -1):
            lo, hi = 1 << level, 2 << level
            np.minimum(tree[:, 2 * lo : 2 * hi : 2], tree[:, 2 * lo + 1 : 2 * hi : 2], out=tree[:, lo:hi])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        # Flat views; `row` and `top` are where a word's row starts in them.
        tokens, afters, befores, nodes = token.reshape(-1), after.reshape(-1), before.reshape(-1), tree.reshape(-1)
        row, top = rows * (width + 1), rows * (2 * width)
        while len(row):
            root = nodes[top + 1]
            i = root & (width - 1)
            merged = self.result[root >> depth]
            gone = afters[row + i]
            right, left = afters[row + gone], befores[row + i]
            tokens[row + i] = merged
            tokens[row + gone] = -1
            afters[row + i] = right
            befores[row + right] = i
            rank = self._rank(
                np.concatenate([merged, tokens[row + left]]), np.concatenate([tokens[row + right], merged])
            )
            at_left = np.where(left < width, left, gone)
            at = np.concatenate([i, at_left])
            usable = (np.concatenate([right, left]) < width) & (rank < _NONE)
            leaf = np.concatenate([top, top]) + width
            nodes[top + width + gone] = _NONE
            nodes[leaf + at] = np.where(usable, rank << depth | at, _NONE)
            start, node = np.concatenate([top, top, top]), np.concatenate([gone, at]) + width
            for _ in range(depth):
                node >>= 1
                below = start + 2 * node
                nodes[start + node] = np.minimum(nodes[below], nodes[below + 1])
            going = nodes[top + 1] < _NONE
            row, top = row[going], top[going]
        kept = filled & (token[:, :width] >= 0)
        ids = token[:, :width][kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_one(self, word: bytes, depth: int) -> bytes:
        """The same for a single long word, where arrays of one row would only cost time."""
        n, width, none = len(word), 1 << depth, 1 << 62
        token = [int(self.inner[b]) for b in word[:-1]] + [int(self.final[word[-1]])]
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        tree = [none] * (2 * width)

        def leaf(i: int) -> int:
            if i < 0 or after[i] >= n:
                return none
            found = self.by_pair.get(token[i] << 16 | token[after[i]])
            return found[0] << depth | i if found else none

        for i in range(n - 1):
            tree[width + i] = leaf(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            i = tree[1] & (width - 1)
            token[i] = int(self.result[tree[1] >> depth])
            gone = after[i]
            token[gone] = -1
            after[i] = after[gone]
            before[after[i]] = i
            for at, value in ((gone, none), (i, leaf(i)), (before[i], leaf(before[i]))):
                if at < 0:
                    continue
                node = width + at
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in token if t >= 0], "<u4").tobytes()


class Encoder:
    """Encodes and decodes texts by the vocabulary in ``content``."""

    def __init__(self, content: str):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.merges = Merges(spec["model"])
        self.normalize = Tokenizer.from_str(content).normalizer.normalize_str
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ").findall
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        size = max([*spec["model"]["vocab"].values(), *special.values()]) + 1
        self.tokens = [""] * size
        for text, i in [*spec["model"]["vocab"].items(), *special.items()]:
            self.tokens[i] = text
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {" ": b" "}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that hold no white space."""
        if self.at_special and self.at_special.search(" ".join(words)):
            parts = {w: [p for p in self.at_special.split(w) if p] for w in words if self.at_special.search(w)}
            plain = {p for ps in parts.values() for p in ps if p not in self.special}
            self._learn_plain([*plain.union(words).difference(parts)])
            self.known.update({w: b"".join(self.special.get(p) or self.known[p] for p in ps) for w, ps in parts.items()})
        else:
            self._learn_plain(words)

    def _learn_plain(self, words: list[str]) -> None:
        if not words:
            return
        # One pass over all words; the blanks between them come back as pieces of their own.
        split = self.pieces(self.normalize(" ".join(words)))
        new = [p for p in set(split) if p not in self.parts]
        self.parts.update(zip(new, self.merges.merge([p.encode() for p in new])))
        self.parts[" "] = b" "
        ids, start = list(map(self.parts.__getitem__, split)), 0
        blanks = [i for i, p in enumerate(split) if p == " "]
        for w, end in zip(words, [*blanks, len(split)]):
            self.known[w] = ids[start] if end == start + 1 else b"".join(ids[start:end])
            start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.parts = {}, {" ": b" "}
        split = [_WHITE.split(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        new = set().union(*split).difference(self.known)
        new.discard("")
        self._learn(list(new))
        self.known[""] = b""
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Token texts joined by one space; special tokens are kept."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def in_portions(texts: Iterable[str | None], limit: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Lists of successive texts (null: empty) of about ``limit`` characters together, one text at least."""
    part, size = [], 0
    for t in texts:
        part.append(t or "")
        size += len(part[-1]) + 50
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def shared_vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary as a broadcast value; its size is that of one file, whatever the corpus."""
    return spark.sparkContext.broadcast(vocabulary_text(path))


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit) and decoded text.

    Null and empty texts have no tokens and decode to the empty text.  Rows
    with equal or null doc_id are encoded each on its own; columns of
    ``docs`` other than doc_id and text are ignored.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    source = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            start = 0
            for texts in in_portions(x.as_py() for x in batch.column(1)):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )
                start += len(texts)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary, decoded string")
