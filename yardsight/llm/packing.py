"""Packing documents into fixed-length training sequences.

Every document becomes its token ids followed by one separator id and is spread
over sequences of at most ``capacity`` tokens.

Chunks of ``capacity`` tokens fill a sequence alone.  The tails that remain are
balanced by Karmarkar-Karp multiway differencing: each tail starts as a partial
partition of its own, and the two partitions with the largest imbalance are merged
again and again, the fullest window of one with the emptiest of the other, until
one partition of near-equal windows remains.  If a window then exceeds the
capacity, the window count rises and the tails are balanced anew.  Every
``SPARE``-th tail is kept out of this and cut to fill the room left in the windows.

A task packs the documents of its own input split, ``GROUP_TOKENS`` at a time, so
nothing is shuffled, no key can be hot, and a task that runs again gives the same
sequences.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 1024
SEPARATOR = 0
SPARE = 8                # one tail in so many is cut to fill up windows
GROUP_TOKENS = 100_000   # tokens packed together, or one document if it is longer

PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# How byte-level encoders of this family split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

class ByteLevelEncoder:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library.

    ``tiktoken`` merges the bytes, with the ranks of that file: it gives the same ids
    in a fifth of the time.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Printable bytes stand for themselves, the others for characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        byte = {chr(b): b for b in shown}
        byte |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.merges = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.merges.encode_to_numpy(text, disallowed_special=()).astype("<u4")


def balance(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Multiway differencing: per window its total and the positions of its pieces."""
    # A partition lists its filled windows, fullest first; the others are empty.
    heap = [(-size, n, [(size, n)]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone_a, alone_b = max(windows - len(b), 0), max(windows - len(a), 0)
        merged = a[:alone_a] + b[:alone_b]
        merged += [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[alone_a:], reversed(b[alone_b:]))]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], count, merged))
        count += 1
    return [(total, _leaves(tree)) for total, tree in heap[0][2]] if heap else []


def _leaves(tree) -> list[int]:
    found, left = [], [tree]
    while left:
        node = left.pop()
        if isinstance(node, tuple):
            left.extend(node)
        else:
            found.append(node)
    return sorted(found)


def near_equal_windows(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Positions of the pieces in each window; no window exceeds ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        filled = balance(sizes, windows)
        if all(total <= capacity for total, _ in filled):
            return [members for _, members in filled]
        windows += 1


Piece = tuple[int, int, int]   # position of the document, first token, length


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of pieces of documents with these token counts."""
    whole, tails, spare = [], [], []
    for n, tokens in enumerate(lengths):
        cut = tokens - tokens % capacity
        whole += [[(n, start, capacity)] for start in range(0, cut, capacity)]
        if tokens > cut:
            (spare if n % SPARE == SPARE - 1 else tails).append((n, cut, tokens - cut))
    windows = [[tails[k] for k in members] for members in near_equal_windows([t[2] for t in tails], capacity)]
    room = capacity - sum(p[2] for p in windows[0]) if windows else 0
    at = 0
    for n, start, length in spare:
        while length:
            while at < len(windows) and not room:
                at += 1
                room = capacity - sum(p[2] for p in windows[at]) if at < len(windows) else 0
            if at == len(windows):
                windows.append([])
                room = capacity
            part = min(room, length)
            windows[at].append((n, start, part))
            start, length, room = start + part, length - part, room - part
    return whole + windows


def pack_documents(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can open.
    ``start`` counts the document's ids before the piece, ``offset`` those of the
    sequence; ``ids_crc32`` is the checksum of the piece's ids as little-endian
    unsigned 32-bit integers; ``doc_tokens`` includes the separator.

    A null text counts as empty and gives the separator alone.  Rows that repeat an
    id, or have none, are packed as documents of their own.  No rows give no rows.
    """
    def run(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer)
        end = np.array([SEPARATOR], "<u4")
        sequence = TaskContext.get().partitionId() << 36
        ids, coded, held = [], [], 0
        for batch in found:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                coded.append(np.concatenate([encoder.encode(text.as_py() or ""), end]))
                held += len(coded[-1])
                if held >= GROUP_TOKENS:
                    rows = _rows(ids, coded, sequence, capacity)
                    sequence = rows.column(5)[-1].as_py() + 1
                    yield rows
                    ids, coded, held = [], [], 0
        if ids:
            yield _rows(ids, coded, sequence, capacity)

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(run, PACKED)


def _rows(ids: list, coded: list[np.ndarray], sequence: int, capacity: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for window in pack([len(c) for c in coded], capacity):
        offset = 0
        for n, start, length in window:
            piece = coded[n][start:start + length]
            for column, value in zip(columns, (ids[n], start, length, zlib.crc32(piece), len(coded[n]),
                                               sequence, offset)):
                column.append(value)
            offset += length
        sequence += 1
    names = [field.split()[0] for field in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
