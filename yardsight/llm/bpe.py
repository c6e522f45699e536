"""Byte-pair encoding and decoding of whole texts, many words at a time.

A text is split into words, and each distinct word of a group of texts is encoded once.
The symbols of all these words lie in one flat array.  Every round looks up the rank of
each pair of neighbours by binary search over the sorted pair keys and merges, in every
word at once, the pair with the word's lowest rank, until no word has a known pair left.
The ids equal those of the ``tokenizers`` library for the same byte-level file.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_CHARS = 2_000_000   # texts encoded together, and the longest part of a text split at once

# How byte-level encoders of this family split text before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as Unicode has it; a plain \s also takes the separators 1C to 1F.
SPACE = r"\p{White_Space}"
NO_PAIR = np.iinfo(np.int32).max


class BytePairCoder:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} isn't a plain byte-level BPE file")
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Printable bytes stand for themselves, the others for characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        byte = {chr(b): b for b in shown}
        byte |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.base = max([*vocab.values(), *self.special.values()]) + 1
        self.first = np.zeros(256, np.int64)
        for char, b in byte.items():
            self.first[b] = vocab[char]
        self.pieces = [b""] * self.base
        for token, n in vocab.items():
            self.pieces[n] = bytes(byte[c] for c in token)
        for token, n in self.special.items():
            self.pieces[n] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        spaced = WORDS.replace(r"\S", r"\P{White_Space}").replace(r"\s", SPACE)
        self.words = regex.compile(spaced)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # Between two words no split looks past a single space.
        self.gap = regex.compile(r"(?<=\S) (?=\S)")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; NO_PAIR where none is known.  The id -1 ends a word."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n = int(sizes.sum())
        # One more place, before the first and after the last symbol of every word.
        symbol = np.append(self.first[np.frombuffer(b"".join(words), np.uint8)], -1)
        word = np.repeat(np.arange(len(words)), sizes)
        after, before = np.append(np.arange(1, n + 1), n), np.arange(-1, n)
        ends = np.cumsum(sizes)
        after[ends[sizes > 0] - 1] = n
        before[(ends - sizes)[sizes > 0]] = n
        rank = np.append(self.rank(symbol[:n], symbol[after[:n]]), NO_PAIR)
        alive = np.ones(n, bool)
        while len(at := np.flatnonzero(rank != NO_PAIR)):
            starts = np.flatnonzero(np.diff(word[at], prepend=-1))
            lowest = np.minimum.reduceat(rank[at], starts)
            left = at[rank[at] == np.repeat(lowest, np.diff(starts, append=len(at)))]
            # Equal symbols in a row pair up from the left.
            linked = np.append(False, after[left[:-1]] == left[1:])
            run = np.maximum.accumulate(np.where(linked, 0, np.arange(len(left))))
            left = left[(np.arange(len(left)) - run) % 2 == 0]
            right = after[left]
            symbol[left] = self.merged[rank[left]]
            alive[right], rank[right] = False, NO_PAIR
            after[left] = after[right]
            before[after[left]] = left
            for changed in (left, before[left]):
                rank[changed] = self.rank(symbol[changed], symbol[after[changed]])
            rank[n] = NO_PAIR
        return symbol[:n][alive].astype("<u4"), np.bincount(word[alive], minlength=len(words))

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The text's words, a long text's in several lists."""
        start = 0
        for mark in [*self.marks.finditer(text), None]:
            end = mark.start() if mark else len(text)
            while end - start > GROUP_CHARS and (cut := self.gap.search(text, start + GROUP_CHARS, end)):
                yield self.words.findall(text[start:cut.start()])
                start = cut.start()
            yield self.words.findall(text[start:end])
            if mark:
                yield [mark[0]]
                start = mark.end()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        number: dict[str, int] = defaultdict(count().__next__)
        used = [np.concatenate([np.fromiter(map(number.__getitem__, part), np.int64, len(part))
                                for part in self._parts(text)]) for text in texts]
        marks = [(number[m], i) for m, i in self.special.items() if m in number]
        ids, sizes = self.merge([b"" if w in self.special else w.encode() for w in number])
        starts = np.cumsum(sizes) - sizes
        for n, i in marks:
            starts[n], sizes[n], ids = len(ids), 1, np.append(ids, np.uint32(i))
        found = []
        for words in used:
            take = sizes[words]
            shift = starts[words] - (np.cumsum(take) - take)
            found.append(ids[np.arange(int(take.sum())) + np.repeat(shift, take)].astype("<u4"))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included; broken characters become U+FFFD."""
        return b"".join([self.pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and ids: the whole text's ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can open.  A
    null or empty text has no ids.  Every row gives one row, also those that repeat or
    have no id.  No rows give no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(tokenizer)
        for batch in batches:
            first, held, texts = 0, 0, []
            for n, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= GROUP_CHARS or n == batch.num_rows:
                    ids = [i.tobytes() for i in coder.encode(texts)]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:n], pa.array(ids, pa.binary())],
                                                     names=["doc_id", "ids"])
                    first, held, texts = n, 0, []

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(coded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds the ``text`` of the ids that ``encode_texts`` gives; null ids give a null text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(tokenizer)
        for batch in batches:
            texts = [None if i is None else coder.decode(np.frombuffer(i, "<u4")) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
